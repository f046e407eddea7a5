"""Entry points for the streaming jobs.

Each job processes all available input files, stops, and returns its output table. Rerunning with
the same ``output_dir`` resumes from the checkpoint. To keep a stream running, build it as these
functions do and call ``start("1 minute")`` instead of ``catch_up()``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.lineage import new_checkpoint_path
from tillbook.sources.shop import Shop
from tillbook.sources.tables import stream_table
from tillbook.streaming import feed, orders, status, stock


def stream_order_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate incoming orders, quarantining invalid rows."""
    location = output_dir or new_checkpoint_path(spark, "order_intake")
    orders_df = stream_table(spark, data_dir, "incoming_orders")
    return (
        orders.build_intake_stream(orders_df, Shop(spark, data_dir), location)
        .catch_up()
        .read(orders.ACCEPTED)
    )


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate units and gross amount of incoming order items by hour and category."""
    location = output_dir or new_checkpoint_path(spark, "hourly_demand")
    items_df = stream_table(spark, data_dir, "incoming_order_items")
    stream = orders.hourly_demand(items_df, Shop(spark, data_dir).products, location)
    return stream.catch_up().read(orders.HOURLY_DEMAND)


def stream_orders_with_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join incoming orders to their items sent within ten minutes of the order."""
    location = output_dir or new_checkpoint_path(spark, "order_pairs")
    orders_df = stream_table(spark, data_dir, "incoming_orders")
    items_df = stream_table(spark, data_dir, "incoming_order_items")
    return orders.orders_with_items(
        orders.build_pairing_stream(orders_df, items_df, location).catch_up()
    )


def stream_revenue_by_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update order counts and revenue per status from incoming status changes."""
    location = output_dir or new_checkpoint_path(spark, "live_revenue")
    changes_df = stream_table(spark, data_dir, "order_status_changes")
    stream = status.live_revenue(changes_df, Shop(spark, data_dir).orders, location)
    return stream.catch_up().read(status.REVENUE)


def stream_overdue_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on orders that are still open five days after they were shipped."""
    location = output_dir or new_checkpoint_path(spark, "overdue_shipments")
    changes_df = stream_table(spark, data_dir, "order_status_changes")
    return status.get_active_alerts(
        status.build_overdue_alert_stream(changes_df, location).catch_up()
    )


def stream_stock_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update product stock levels from incoming adjustments and flag negative stock."""
    location = output_dir or new_checkpoint_path(spark, "stock_levels")
    adjustments_df = stream_table(spark, data_dir, "stock_adjustments")
    stream = stock.stock_levels(
        adjustments_df, Shop(spark, data_dir).products, location
    )
    return stream.catch_up().read(stock.STOCK_LEVELS)


def stream_clean_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append complete, deduplicated feed records to the output, adding quantity and total."""
    location = output_dir or new_checkpoint_path(spark, "cleaned_feed")
    return feed.build_cleaning_stream(
        stream_table(spark, data_dir, "product_feed"), location
    ).catch_up()
