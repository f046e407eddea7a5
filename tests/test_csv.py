"""Test CSV reading and writing against Python's csv module.

All files, including the malformed ones, are synthetic.
"""

import csv
import io
import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from pathlib import Path

from tests.support import (
    assert_same_rows,
    create_df,
    read_records,
    to_sorted_rows,
    write_tables,
)
from tillbook.feed import jobs
from tillbook.feed.files import COLUMNS
from tillbook.functions.cells import MISSING_TOKENS
from tillbook.sources.csv import read_csv, read_folder, write_csv
from tillbook.sources.store import TableStore

HEADER = ",".join(COLUMNS)

csv.field_size_limit(10_000_000)


def parse(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def read_valid_records(data_dir):
    for file in read_records(data_dir, "feed_files"):
        header, _, body = (file["content"] or "").removeprefix("\ufeff").partition("\n")
        if header.removesuffix("\r") == HEADER:
            for record in parse(body):
                if len(record) <= len(COLUMNS):
                    fields = record + [""] * (len(COLUMNS) - len(record))
                    yield file["file_id"], [
                        None if f in MISSING_TOKENS else f for f in fields
                    ]


def reference_parse_price(text):
    match = re.fullmatch(
        r"(?:\$|₹|Rs\.)?(-?(?:[0-9]+|[0-9]*\.[0-9]+))", re.sub("[ ,]", "", text)
    )
    price = match and Decimal(match[1]).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return price if match and abs(price) < 10**8 else None


def read_saved_records(folder):
    files = [parse(path.read_bytes().decode()) for path in Path(folder).glob("*.csv")]
    return {tuple(file[0]) for file in files}, [
        record for file in files for record in file[1:]
    ]


def test_csv_scan_matches_reference(spark, data_dir):
    expected = []
    for file_id, (*fields, rating, description) in read_valid_records(data_dir):
        is_number = re.fullmatch(r"[0-9]+(\.[0-9]+)?", rating or "")
        expected.append(
            (file_id, *fields, float(rating) if is_number else None, description)
        )
    assert_same_rows(jobs.csv_scan(spark, data_dir), expected)


def test_cleaning_matches_reference_and_writes_standard_csv(spark, data_dir, tmp_path):
    complete_rows = {
        tuple(fields)
        for _, fields in read_valid_records(data_dir)
        if None not in fields
    }
    expected = [
        (*fields, 1, reference_parse_price(fields[4])) for fields in complete_rows
    ]
    assert_same_rows(jobs.clean_product_csv(spark, data_dir, str(tmp_path)), expected)

    headers, saved_rows = read_saved_records(
        TableStore(spark, str(tmp_path)).folders("cleaned")[0]
    )
    assert headers == {(*COLUMNS, "quantity", "total_amount")}
    assert_same_rows([record[: len(COLUMNS)] for record in saved_rows], complete_rows)


def test_cleaning_directory_reports_quarantined_rows_and_missing_values(
    spark, tmp_path
):
    valid_line = "007,lamp,Home,Lumora,$5,4,fine"
    files = {
        "a.csv": f"\ufeff{HEADER}\r\n{valid_line}\r\n\r\n{valid_line},\r\n008,NA,Home\r\n",
        "b.csv": f"{HEADER}\n{valid_line}",
        "c.csv": "code;item\n1;lamp\n",
        "notes.txt": "not a feed",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())

    for _ in range(2):
        cleaned_df = jobs.clean_product_csv(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        assert to_sorted_rows(cleaned_df) == [(*valid_line.split(","), 1, Decimal(5))]
    store = TableStore(spark, str(tmp_path / "out"))
    assert to_sorted_rows(store.read("quarantine").drop("file_id")) == [
        ("a.csv", "too_many_fields", HEADER, f"{valid_line},"),
        ("c.csv", "other_layout", "code;item", '"1;lamp"'),
    ]
    null_counts = to_sorted_rows(store.read("missing_values").filter("null_count > 0"))
    assert null_counts == sorted(
        (name, 1, "before") for name in set(COLUMNS) - {"sku", "category"}
    )


def test_cleaning_preserves_long_fields_and_special_characters(spark, tmp_path):
    # Synthetic descriptions that stress-test the CSV reader and writer.
    fragments = ['"', ",", "\n", "\r\n", " ", "\\", "#", "\t", "\0", "a"]
    descriptions = [
        'say "hi",\r\n' * 20_000,
        *fragments,
        *map("".join, product(fragments, repeat=3)),
    ]
    quoted = ['"' + text.replace('"', '""') + '"' for text in descriptions]
    content = "\n".join(
        [HEADER, *(f"1,a,b,c,2,3,{field}" for field in [*quoted, '12" pipe'])]
    )
    cleaned_df = jobs.clean_product_csv(
        spark, write_tables(tmp_path, feed_files=[(1, "a", content)])
    )
    assert_same_rows(cleaned_df.select("description"), zip([*descriptions, '12" pipe']))


def test_read_folder_matches_reference(spark, awkward_dir, tmp_path):
    contents = [
        file["content"] or "" for file in read_records(awkward_dir, "feed_files")
    ]
    long_field = '"' + 'say ""hi"",\r\n' * 100_000 + '"'
    contents += [
        f'"a\nb",c\r\n1,{long_field}\r\n2,{long_field},3\r\n,\r\n12" pipe, x \r\n'
    ]
    expected = []
    for index, content in enumerate(contents):
        name = f"{index} +%.csv"
        (tmp_path / name).write_bytes(content.encode())
        records = parse(content.removeprefix("\ufeff"))
        expected += [(name, records[0], record) for record in records[1:]]
    actual_df = read_folder(spark, str(tmp_path)).filter("fields IS NOT NULL")
    assert_same_rows(actual_df.select("file_name", "header", "fields"), expected)


def test_header_and_price_column_are_configurable(spark, tmp_path):
    (tmp_path / "a.csv").write_text("title,unit.price\nlamp,$5\nlamp,$5\nNA,6\n")
    options = {"columns": ["title", "unit.price"], "price_column": "unit.price"}
    cleaned_df = jobs.clean_product_csv(spark, str(tmp_path), **options)
    assert to_sorted_rows(cleaned_df) == [("lamp", "$5", 1, 5)]


def test_clean_any_csv_matches_reference(spark, data_dir):
    def to_csv_line(fields):
        return ",".join('"' + field.replace('"', '""') + '"' for field in fields)

    expected = set()
    for file in read_records(data_dir, "feed_files"):
        header, *records = parse((file["content"] or "").removeprefix("\ufeff")) or [[]]
        for record in records:
            if len(record) == len(header) and set(record).isdisjoint(MISSING_TOKENS):
                price = (
                    record[header.index("final_price")]
                    if "final_price" in header
                    else ""
                )
                expected.add(
                    (
                        to_csv_line(header),
                        to_csv_line(record),
                        1,
                        reference_parse_price(price),
                    )
                )
    assert_same_rows(jobs.clean_any_csv(spark, data_dir), expected)


def test_each_layout_is_written_and_profiled_separately(spark, tmp_path):
    contents = [
        'title,quantity,cost\n" a\n""b""",9,$2\nNA,9,3\nc,9,4,5',
        "x,X,cost,cost\n1,2,3,4",
    ]
    files = [(file_id, f"{file_id}.csv", text) for file_id, text in enumerate(contents)]
    output_dir = str(tmp_path / "out")
    for name, feed_files in (("old", [(0, "gone.csv", "a\n1")]), ("new", files)):
        data_dir = write_tables(tmp_path / name, feed_files=feed_files)
        jobs.clean_any_csv(spark, data_dir, output_dir, "cost")

    store = TableStore(spark, output_dir)
    saved_tables = [
        read_saved_records(*store.folders(name))
        for name in store.names
        if "cleaned/" in name
    ]
    assert sorted(saved_tables, key=lambda table: table[1]) == [
        (
            {("title", "cost", "quantity", "total_amount")},
            [[' a\n"b"', "$2", "1", "2.00"]],
        ),
        (
            {("x", "X.1", "cost", "cost.1", "quantity", "total_amount")},
            [[*"12341", "3.00"]],
        ),
    ]
    assert to_sorted_rows(store.read("quarantine").select("raw_text")) == [("c,9,4,5",)]
    profile_df = (
        store.read("profile")
        .filter("n_columns = 3")
        .drop("layout", "header", "n_columns")
    )
    assert to_sorted_rows(profile_df) == [
        (1, "title", "string", 2, 1, 1, 0),
        (2, "quantity", "bigint", 2, 0, 1, 0),
        (3, "cost", "string", 2, 0, 1, 0),
    ]


def test_read_csv_ignores_missing_tokens_when_inferring_schema(spark, tmp_path):
    text = 'id,unit.price,in stock,note\n1,NA,True,"a, ""b""\nc"\nn/a,.5,false, x \n'
    (tmp_path / "products.csv").write_text(text)
    inferred_df = read_csv(spark, str(tmp_path))
    assert dict(inferred_df.dtypes) == {
        "id": "bigint",
        "unit.price": "double",
        "in stock": "boolean",
        "note": "string",
    }
    assert to_sorted_rows(inferred_df) == [
        (1, None, True, 'a, "b"\nc'),
        (None, 0.5, False, " x "),
    ]

    explicit_schema_df = read_csv(
        spark, str(tmp_path), "`unit.price` decimal(4,2), id string"
    )
    assert explicit_schema_df.dtypes == [
        ("unit.price", "decimal(4,2)"),
        ("id", "string"),
    ]
    assert to_sorted_rows(explicit_schema_df) == [(Decimal("0.5"), None), (None, "1")]


def test_csv_round_trip(spark, tmp_path):
    rows = [(1, " padded "), (2, 'a "b", c'), (3, "one\ntwo"), (4, "back\\"), (5, None)]
    write_csv(create_df(spark, "id bigint, note string", rows), str(tmp_path / "out"))
    assert to_sorted_rows(read_csv(spark, str(tmp_path / "out"))) == rows
