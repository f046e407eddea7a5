"""Test benchmark contamination detection against a brute-force n-gram search."""

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_document_rows,
    documents,
    plain_words,
    generate_text,
)
from tests.support import assert_same_rows, create_df
from tillbook.llm import decontamination
from tillbook.llm.tables import SCHEMAS

ITEM = " ".join(f"item{n}" for n in range(20))
THIRTEEN, TWELVE = (" ".join(ITEM.split()[:n]) for n in (13, 12))
ITEMS = [
    (9, ITEM),
    (9, ITEM),
    (10, f"other start {ITEM}"),
    (11, "Short, ÉCOLE item!"),
    (12, "lone"),
    (13, None),
    (14, " ... "),
    (None, "item without id"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    ITEM.upper().replace(" ", ",\n"),
    f"{generate_text(1, 247)} {THIRTEEN}",
    f"{generate_text(2, 248)} {THIRTEEN}",
    f"{TWELVE} {generate_text(3, 5)}",
    "short ÉCOLE item, short école item, short ÉCOLE",
    "lone alone lone",
    "an item without id",
    f"{THIRTEEN} {generate_text(4, 50_000)} {ITEM}",
]
ROWS = [
    *enumerate(TEXTS),
    (8, TEXTS[8]),
    (8, "same id"),
    (None, "lone"),
    (None, "clean"),
]


def reference_contamination(text):
    words = plain_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in ITEMS:
        item_words = plain_words(item_text)
        n = min(len(item_words), 13)
        ngrams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_item_ids.add(str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids - {"None"}),
        0 < len(matched_positions) >= len(words) / 20,
    )


@pytest.fixture
def benchmark(spark):
    return create_df(spark, SCHEMAS["benchmark"], ITEMS)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2000])
def test_contamination_matches_brute_force(
    spark, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    report = decontamination.measure_contamination(documents(spark, ROWS), benchmark)
    assert_same_rows(
        report.drop("spans"),
        [(doc_id, *reference_contamination(text)) for doc_id, text in ROWS],
    )


def test_report_reads_each_text_once(spark, benchmark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, ROWS).select("doc_id", "text")
    decontamination.measure_contamination(
        docs.mapInArrow(count_rows, docs.schema), benchmark
    ).collect()
    assert rows_read.value == len(ROWS)


@pytest.mark.parametrize("n_rows", [0, 2])
@pytest.mark.parametrize("items", [[], [(1, "a b"), (2, "a b c"), (3, "a b x y")]])
def test_report_preserves_duplicate_rows(spark, items, n_rows):
    rows = [(1, "x A b c"), (None, None), (2, ""), (None, "a")] * n_rows
    expected_matches = (
        (3, ["1", "2"], [(1, 3), (1, 4)], True) if items else (0, [], [], False)
    )
    clean_rows = [
        (doc_id, n_words, 0, [], [], False)
        for doc_id, n_words in [(None, 0), (2, 0), (None, 1)]
    ]
    report = decontamination.measure_contamination(
        documents(spark, rows), create_df(spark, SCHEMAS["benchmark"], items)
    )
    assert_same_rows(
        report.collect(), [(1, 4, *expected_matches), *clean_rows] * n_rows
    )


def test_removes_documents_with_at_least_five_percent_overlap(spark, benchmark):
    expected_rows = [row for row in ROWS if not reference_contamination(row[1])[-1]]
    assert (9, TEXTS[9]) not in expected_rows and (10, TEXTS[10]) in expected_rows
    assert_same_rows(
        decontamination.remove_contaminated_documents(
            documents(spark, ROWS), benchmark
        ),
        to_document_rows(expected_rows),
    )


def test_removes_contaminated_spans_and_preserves_other_text(spark, benchmark):
    rows = [
        (1, f'"Before: {ITEM.upper()}.\nAfter, lone end.'),
        (2, "Clean  text."),
        (3, None),
    ]
    cleaned_df = decontamination.remove_contaminated_spans(
        documents(spark, [*rows, (4, "lone")]), benchmark
    )
    assert_same_rows(
        cleaned_df, to_document_rows([(1, '"Before: After, end.'), *rows[1:], (4, "")])
    )
