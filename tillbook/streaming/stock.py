"""Streaming pipeline for stock adjustments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillbook.sources.store import TableStore
from tillbook.streaming.repeats import deduplicate_stream
from tillbook.streaming.sinks import TableStream

STOCK_LEVELS = "stock_levels"


def stock_levels(
    adjustments_df: DataFrame, products_df: DataFrame, location: str
) -> TableStream:
    """Maintain ``stock_levels``: each product's initial stock plus its deduplicated adjustments.

    The first micro-batch writes all products; later ones upsert only the adjusted products.
    """
    valid_df = adjustments_df.select(
        "adjustment_id", "product_id", "qty_change"
    ).dropna()

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        deltas_df = batch_df.groupBy("product_id").agg(
            count("*").alias("n_new"), F.sum("qty_change").alias("change")
        )
        if STOCK_LEVELS in store.names:
            levels_df = store.read_keys(STOCK_LEVELS, batch_df).join(
                deltas_df, "product_id"
            )
        else:
            initial_df = products_df.selectExpr(
                "*", "0 AS n_adjustments", "0 AS net_change"
            )
            levels_df = initial_df.join(deltas_df, "product_id", "left").fillna(
                0, ["n_new", "change"]
            )
        adjusted_df = levels_df.selectExpr(
            "product_id",
            "n_adjustments + n_new AS n_adjustments",
            "net_change + change AS net_change",
            "stock_qty + change AS stock_qty",
            "stock_qty + change < 0 AS below_zero",
        )
        store.upsert(STOCK_LEVELS, adjusted_df, "product_id")

    return TableStream(
        deduplicate_stream(valid_df, "adjustment_id"),
        location,
        STOCK_LEVELS,
        process_batch,
    )
