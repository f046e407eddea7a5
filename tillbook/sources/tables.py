"""Schemas and readers for input tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import TABLES


def _incoming_schema(columns_ddl: str) -> str:
    """Build a raw insert schema, adding row and batch IDs, omitted columns and the send time."""
    return f"row_id bigint, batch_id bigint, {columns_ddl}, omitted array<string>, sent_at timestamp_ntz"


_INCOMING_ITEMS_SCHEMA = _incoming_schema(
    "item_id bigint, order_id bigint, product_id bigint, quantity bigint, "
    "unit_price decimal(18,2), discount_pct decimal(18,2)"
)

# Explicit schemas avoid reading file footers for schema inference and are required for streaming.
INPUT_SCHEMAS = {
    **{spec.export_name: spec.schema for spec in TABLES.values()},
    "incoming_customers": _incoming_schema(
        "customer_id bigint, first_name string, last_name string, email string, city string, "
        "state string, join_date string, is_premium boolean"
    ),
    "incoming_products": _incoming_schema(
        "product_id bigint, product_name string, category string, brand string, "
        "unit_price decimal(18,2), stock_qty bigint"
    ),
    "incoming_orders": _incoming_schema(
        "order_id bigint, customer_id bigint, order_date string, status string, "
        "total_amount decimal(18,2)"
    ),
    "incoming_order_items": _INCOMING_ITEMS_SCHEMA,
    "extra_order_items": _INCOMING_ITEMS_SCHEMA,
    "order_status_changes": (
        "change_id bigint, order_id bigint, status string, changed_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "stock_adjustments": (
        "adjustment_id bigint, product_id bigint, qty_change int, reason string, "
        "adjusted_at timestamp_ntz"
    ),
    "product_feed": (
        "record_no bigint, product_id bigint, product_name string, category string, brand string, "
        "seller string, final_price string, rating string, review_count string, in_stock string, "
        "listed_on string, description string"
    ),
    "feed_files": "file_id bigint, file_name string, content string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read one input table as a stream that picks up newly added files."""
    # The file source rejects a path to a single file; a one-option glob matches files and dirs.
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
