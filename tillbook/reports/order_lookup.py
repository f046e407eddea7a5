"""A partitioned copy of the orders for lookups by status and date without a full scan."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, year

from tillbook.plans.layout import cluster_by_range
from tillbook.reports.filtering import orders_since, orders_with_status
from tillbook.schema import ORDER_STATUSES, ORDERS
from tillbook.sources.store import TableStore

TABLE = "orders_by_status"


def write_orders(store: TableStore, orders: DataFrame) -> None:
    """Write the orders partitioned by status and year, sorted by date within each partition."""
    output_df = orders.withColumns(
        {
            "status_folder": _status_partition(col("status")),
            "order_year": year("order_date"),
        }
    )
    partition_cols = ["status_folder", "order_year"]
    store.replace(
        TABLE,
        cluster_by_range(output_df, *partition_cols, "order_date", "order_id"),
        partition_cols,
    )
    store.commit()


def find_orders(store: TableStore, status: str, start: date) -> DataFrame:
    """Return orders with the given status placed on or after ``start``.

    Partition pruning skips other statuses and earlier years, and file statistics skip dates
    before ``start`` within the first year.
    """
    candidates = store.read(TABLE).filter(
        (col("status_folder") == _status_partition(lit(status)))
        & (col("order_year") >= start.year)
    )
    return orders_since(orders_with_status(candidates, status), start).select(
        ORDERS.columns
    )


def _status_partition(status: Column) -> Column:
    """Map unknown statuses to one shared partition, since arbitrary strings are not path-safe."""
    return when(status.isin(*ORDER_STATUSES), status).otherwise("Other")
