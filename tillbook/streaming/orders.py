"""Streaming pipelines for incoming orders and order items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, min_by, struct

from tillbook.functions.money import gross_amount, round_to_cents
from tillbook.integrity import validation
from tillbook.integrity.rules import satisfies_rules, cast_to_schema, with_defaults
from tillbook.operators.relational import union_all
from tillbook.plans.concurrency import run_concurrently
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import semi_join, anti_join, lookup
from tillbook.schema import ORDER_ITEMS, ORDERS
from tillbook.sources.shop import Shop
from tillbook.sources.store import TableStore
from tillbook.streaming.repeats import deduplicate_stream
from tillbook.streaming.sinks import TableStream

ACCEPTED = "accepted_orders"
REJECTED = "rejected_orders"
HOURLY_DEMAND = "hourly_demand"
PAIRS = "order_item_pairs"

_SEEN_ORDERS = "seen_orders"
_SEEN_ITEMS = "seen_items"


def build_intake_stream(orders_df: DataFrame, shop: Shop, location: str) -> TableStream:
    """Route valid orders to ``accepted_orders`` and invalid rows to ``rejected_orders``.

    Keeps the valid row with the lowest ``row_id`` per order, even if rows arrive out of order.
    Validation uses the snapshot ``shop`` was opened with; restart the stream to see later commits.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        # Micro-batches are small, so filter the stored tables to the batch's keys during the scan.
        parent_dfs = {"customer_id": semi_join(shop.customers, batch_df, "customer_id")}
        existing_df = semi_join(shop.with_archive(ORDERS), batch_df, "order_id")
        validated_df = materialize(
            validation.validate(batch_df, ORDERS, parent_dfs, existing_df)
        )
        store.append(REJECTED, validation.get_invalid_rows(validated_df))

        valid_df = cast_to_schema(
            validation.get_valid_rows(validated_df), ORDERS, "row_id"
        )
        deduped_df = (
            valid_df.groupBy("order_id")
            .agg(min_by(struct(*valid_df.columns), "row_id").alias("first"))
            .select("first.*")
        )
        if ACCEPTED in store.names:
            accepted_df = store.read_keys(ACCEPTED, batch_df).selectExpr(
                "order_id", "row_id AS standing"
            )
            deduped_df = deduped_df.join(accepted_df, "order_id", "left")
            deduped_df = deduped_df.filter(
                "standing IS NULL OR row_id < standing"
            ).drop("standing")
        store.upsert(ACCEPTED, deduped_df, "order_id")

    return TableStream(
        with_defaults(orders_df, ORDERS), location, ACCEPTED, process_batch
    )


def hourly_demand(
    items_df: DataFrame, products_df: DataFrame, location: str
) -> TableStream:
    """Maintain ``hourly_demand``: item count, units and gross amount by hour and category."""
    dedup_keys = ["item_id", "product_id", "quantity", "unit_price", "sent_at"]
    valid_df = items_df.filter(
        satisfies_rules(ORDER_ITEMS, dedup_keys) & isnotnull("sent_at")
    )
    # date_trunc converts through the session time zone and would shift hours in a DST gap.
    hour_start = expr(
        "CAST(date(sent_at) AS timestamp_ntz) + make_dt_interval(0, hour(sent_at))"
    )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        demand_df = lookup(
            batch_df, products_df.select("product_id", "category"), "product_id"
        ).select(
            hour_start.alias("hour_start"),
            "category",
            lit(1).alias("n_items"),
            col("quantity").alias("units"),
            gross_amount().alias("gross_amount"),
        )
        if HOURLY_DEMAND in store.names:
            demand_df = demand_df.unionByName(store.read(HOURLY_DEMAND))
        totals_df = demand_df.groupBy("hour_start", "category").agg(
            F.sum("n_items").alias("n_items"),
            F.sum("units").alias("units"),
            round_to_cents(F.sum("gross_amount")).alias("gross_amount"),
        )
        store.replace(HOURLY_DEMAND, totals_df)

    deduped_df = deduplicate_stream(valid_df.select(dedup_keys), *dedup_keys)
    return TableStream(deduped_df, location, HOURLY_DEMAND, process_batch)


def build_pairing_stream(
    orders_df: DataFrame, items_df: DataFrame, location: str, max_gap_seconds: int = 600
) -> TableStream:
    """Join orders to items with the same batch and order ID sent within ``max_gap_seconds``.

    Either side may arrive arbitrarily late, so both are retained indefinitely. They are stored in
    tables because a stateful stream-stream join cannot split a skewed order across tasks.
    Rows are bucketed by time into ``max_gap_seconds`` intervals and joined only to the same or
    adjacent buckets, so each micro-batch reads only the stored rows around its own bucket range.
    """
    keys = ["batch_id", "order_id", "sent_at"]
    max_gap = f"INTERVAL {max_gap_seconds} SECONDS"
    time_bucket = f"(sent_at - TIMESTAMP_NTZ '1970-01-01') DIV {max_gap} AS slot"
    events_df = union_all(
        [
            orders_df.selectExpr("row_id AS order_row_id", *keys, time_bucket),
            items_df.selectExpr(
                "row_id AS item_row_id", *keys, time_bucket, "product_id", "quantity"
            ),
        ]
    ).dropna(subset=keys)

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        new_orders_df = batch_df.filter("order_row_id IS NOT NULL").select(
            "order_row_id", *keys, "slot"
        )
        new_items_df = batch_df.filter("item_row_id IS NOT NULL").drop("order_row_id")
        pair_dfs = [_join_within_gap(new_orders_df, new_items_df, max_gap)]
        if PAIRS in store.names:
            bounds = batch_df.selectExpr("min(slot) - 1", "max(slot) + 1").first()
            in_range = col("slot").between(*bounds)
            pair_dfs.append(
                _join_within_gap(
                    new_orders_df, store.read(_SEEN_ITEMS).filter(in_range), max_gap
                )
            )
            pair_dfs.append(
                _join_within_gap(
                    store.read(_SEEN_ORDERS).filter(in_range), new_items_df, max_gap
                )
            )
        run_concurrently(
            store.spark,
            lambda: store.append(PAIRS, union_all(pair_dfs)),
            lambda: store.append(_SEEN_ORDERS, new_orders_df),
            lambda: store.append(_SEEN_ITEMS, new_items_df),
        )

    return TableStream(events_df, location, PAIRS, process_batch)


def orders_with_items(store: TableStore) -> DataFrame:
    """Return the order-item pairs matched so far, plus unmatched orders with null item columns."""
    pairs_df = store.read(PAIRS)
    orders_df = store.read(_SEEN_ORDERS).select("order_row_id", "order_id")
    return union_all([pairs_df, anti_join(orders_df, pairs_df, "order_row_id")])


def _join_within_gap(
    orders_df: DataFrame, items_df: DataFrame, max_gap: str
) -> DataFrame:
    exploded_orders_df = orders_df.withColumnRenamed(
        "sent_at", "order_sent_at"
    ).withColumn("slot", expr("explode(sequence(slot - 1, slot + 1))"))
    # Both sides come directly from a scan, so Spark can split skewed partitions on either side.
    return (
        items_df.join(exploded_orders_df, ["batch_id", "order_id", "slot"])
        .filter(f"abs(sent_at - order_sent_at) <= {max_gap}")
        .select("order_row_id", "item_row_id", "order_id", "product_id", "quantity")
    )
