"""Clean CSV files whose schemas are not known in advance.

Files with the same column names in the same order share a layout. Records are cleaned and profiled
as arrays of fields, so one query plan covers all layouts; only the writes run per layout.
"""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    col,
    count_if,
    get,
    lit,
    posexplode,
    sha2,
    size,
    substring,
    when,
)

from tillbook.feed.files import TOO_MANY_FIELDS
from tillbook.functions.cells import MISSING_TOKENS, parse_price
from tillbook.functions.money import round_to_cents
from tillbook.operators.profiling import narrowest_type
from tillbook.plans.concurrency import run_concurrently
from tillbook.plans.lineage import materialize
from tillbook.sources.csv import to_csv_record
from tillbook.sources.store import TableStore

ADDED_COLUMNS = ("quantity", "total_amount")


def clean_layouts(
    store: TableStore, records: DataFrame, price_column: str
) -> DataFrame:
    """Drop each layout's incomplete and duplicate records, and compute single-unit totals.

    Writes ``cleaned/<layout>`` as CSV for each layout with remaining records, replacing all cleaned
    tables from earlier runs. Also writes ``quarantine`` (records with too many fields) and
    ``profile`` (the shape, column types and missing-value counts of each layout).

    Returns:
        Each cleaned record's ``header`` and ``record`` as quoted text, ``quantity``, and
        ``total_amount``, which is null if the first ``price_column`` is absent or unparseable.
    """
    layout_hash = substring(sha2(to_csv_record("header"), 256), 1, 16).alias("layout")
    malformed = records.filter("size(fields) > size(header)").select(
        "file_id",
        "file_name",
        lit(TOO_MANY_FIELDS).alias("problem"),
        "header_text",
        "raw_text",
    )
    price = parse_price(
        get("fields", (array_position("header", price_column) - 1).cast("int"))
    )
    complete = (
        records.filter(_is_complete())
        .select("header", "fields")
        .distinct()
        .select(layout_hash, "*", lit(1).alias("quantity"))
        .withColumn("total_amount", round_to_cents(price * col("quantity"), 12))
    )
    cleaned, *_ = run_concurrently(
        store.spark,
        # Sort for data skipping, so writing one layout does not scan the rows of the others.
        partial(materialize, complete.sortWithinPartitions("layout")),
        partial(store.replace, "quarantine", malformed),
        partial(
            store.replace, "profile", _profile_columns(records).select(layout_hash, "*")
        ),
    )

    def write_layout(name: str, header: list[str]) -> None:
        df = cleaned.filter(col("layout") == name).select(
            *_layout_columns(header), *ADDED_COLUMNS
        )
        store.replace(f"cleaned/{name}", df, file_format="csv")

    for table in store.names:
        if table.startswith("cleaned/"):
            store.drop(table)
    layouts = cleaned.select("layout", "header").distinct().collect()
    run_concurrently(store.spark, *(partial(write_layout, *row) for row in layouts))
    store.commit()
    return cleaned.select(
        to_csv_record("header").alias("header"),
        to_csv_record("fields").alias("record"),
        *ADDED_COLUMNS,
    )


def _is_complete() -> Column:
    has_missing = arrays_overlap("fields", lit(list(MISSING_TOKENS)))
    return (size("fields") == size("header")) & ~has_missing


def _profile_columns(records: DataFrame) -> DataFrame:
    raw_value = get("fields", col("index"))
    is_complete = col("is_complete")
    value = when(~raw_value.isin(*MISSING_TOKENS), raw_value)
    return (
        records.filter("fields IS NOT NULL AND size(fields) <= size(header)")
        .withColumn("is_complete", _is_complete())
        .select("*", posexplode("header").alias("index", "column_name"))
        .groupBy("header", (col("index") + 1).alias("position"), "column_name")
        .agg(
            narrowest_type(value).alias("data_type"),
            F.count("*").alias("n_rows"),
            size("header").alias("n_columns"),
            count_if(value.isNull()).alias("missing_before"),
            count_if(is_complete).alias("complete_rows"),
            count_if(value.isNull() & is_complete).alias("missing_after"),
        )
    )


def _layout_columns(header: list[str]) -> list[Column]:
    """Return a layout's fields as named columns.

    Duplicate names, compared case-insensitively, get the suffixes ``.1``, ``.2`` and so on.
    """
    used_names, columns = set(ADDED_COLUMNS), []
    for index, name in enumerate(header):
        if name not in ADDED_COLUMNS:
            aliases = (f"{name}.{n}" if n else name for n in count())
            unique_name = next(
                alias for alias in aliases if alias and alias.lower() not in used_names
            )
            used_names.add(unique_name.lower())
            columns.append(col("fields")[index].alias(unique_name))
    return columns
