"""Read and clean sellers' CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, size, when

from tillbook.functions.cells import parse_number, quoted
from tillbook.operators.cleaning import clean_records, replace_missing_with_null
from tillbook.operators.profiling import null_counts
from tillbook.operators.relational import union_all
from tillbook.plans.concurrency import run_concurrently
from tillbook.plans.lineage import materialize
from tillbook.sources.csv import to_csv_record, read_folder, split_files
from tillbook.sources.files import Folder
from tillbook.sources.store import TableStore
from tillbook.sources.tables import load_table

COLUMNS = (
    "sku",
    "product_name",
    "category",
    "brand",
    "final_price",
    "rating",
    "description",
)

EMPTY_FILE = "empty_file"
OTHER_LAYOUT = "other_layout"
TOO_MANY_FIELDS = "too_many_fields"


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records from the ``feed_files`` table in ``data_dir``, falling back to its CSV files."""
    if Folder(spark, data_dir).exists("feed_files.parquet"):
        return materialize(split_files(load_table(spark, data_dir, "feed_files")))
    return read_folder(spark, data_dir)


def scan_files(
    store: TableStore, records: DataFrame, columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Return valid records from files whose header matches ``columns``, with missing values as null.

    ``rating``, if present, is parsed as a number. Invalid files and records are written to the
    ``quarantine`` table.
    """
    valid, invalid = _split_valid_invalid(records, columns)
    store.replace("quarantine", invalid)
    store.commit()
    normalized = replace_missing_with_null(valid)
    if "rating" not in columns:
        return normalized
    return normalized.withColumn("rating", parse_number(col("rating")))


def clean_files(
    store: TableStore,
    records: DataFrame,
    columns: Sequence[str] = COLUMNS,
    price_column: str = "final_price",
) -> DataFrame:
    """Write the complete, deduplicated records with their totals to CSV and return the saved data.

    Writes the tables ``cleaned``, ``quarantine`` and ``missing_values``. The last counts the
    missing values in each column before and after cleaning.
    """
    if price_column not in columns:
        raise ValueError(
            f"The price column {price_column!r} is not among {list(columns)}"
        )
    valid, invalid = _split_valid_invalid(records, columns)
    quoted_columns = list(map(quoted, columns))
    complete = clean_records(valid.select(quoted_columns), price_column)
    cleaned, _ = run_concurrently(
        store.spark,
        lambda: store.replace("cleaned", complete, file_format="csv"),
        lambda: store.replace("quarantine", invalid),
    )
    missing_counts = union_all(
        null_counts(df.select(quoted_columns)).withColumn("stage", lit(stage))
        for stage, df in (("before", valid), ("after", cleaned))
    )
    store.replace("missing_values", missing_counts)
    store.commit()
    return cleaned


def _split_valid_invalid(
    records: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split records into valid rows, padded with nulls if short, and invalid rows as raw text."""
    validated = records.withColumn(
        "problem",
        when(col("header_text") == "", EMPTY_FILE)
        .when(col("header_text") != ",".join(columns), OTHER_LAYOUT)
        .when(size("fields") > len(columns), TOO_MANY_FIELDS),
    )
    valid = validated.filter("problem IS NULL AND fields IS NOT NULL").select(
        "file_id",
        *(get("fields", index).alias(name) for index, name in enumerate(columns)),
    )
    raw_text = coalesce("raw_text", to_csv_record("fields")).alias("raw_text")
    invalid = validated.filter("problem IS NOT NULL")
    return valid, invalid.select(
        "file_id", "file_name", "problem", "header_text", raw_text
    )
