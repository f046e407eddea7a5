"""Apply a status change log to orders and revenue totals, handling late, duplicate and invalid rows.

An order takes its status from the change with the latest ``changed_at``, with ties broken by the
highest ``change_id``. The result is therefore independent of arrival order.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, isnull, lit, when

from tillbook.changes.delivery import Delivery
from tillbook.functions.money import round_to_cents
from tillbook.operators.relational import last_per_key, upsert, union_all
from tillbook.plans.concurrency import run_concurrently
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import lookup
from tillbook.reports.aggregation import revenue_by
from tillbook.schema import ORDER_STATUSES, ORDERS
from tillbook.sources.store import TableStore

LATEST_CHANGES = "latest_status_changes"


def get_newer_changes(
    store: TableStore, table: str, orders: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the orders with a valid change newer than the last one recorded in ``table``.

    Each row includes the new ``status``, ``previous_status``, ``changed_at`` and ``change_id``.
    """
    valid_changes = changes.filter(_rejection_reason().isNull())
    latest_changes = last_per_key(
        valid_changes.select("order_id", "changed_at", "change_id", "status"),
        ["order_id"],
        ["changed_at", "change_id"],
    )
    updates = lookup(
        orders.withColumnRenamed("status", "previous_status"),
        latest_changes,
        "order_id",
    )
    if table not in store.names:
        return updates
    applied_changes = store.read_keys(table, valid_changes).selectExpr(
        "order_id",
        "struct(changed_at, change_id) AS known_change",
        "status AS known_status",
    )
    return (
        lookup(updates, applied_changes, "order_id", "left")
        .filter("known_change IS NULL OR struct(changed_at, change_id) > known_change")
        .withColumn("previous_status", coalesce("known_status", "previous_status"))
        .select(updates.columns)
    )


def merge_status_changes(delivery: Delivery, changes: DataFrame) -> DataFrame:
    """Update each stored order to the status of its latest valid change.

    The applied change is recorded, so a late-arriving row in a later delivery cannot overwrite
    it. Invalid changes are written to the ``unusable_changes`` log with a ``reason``.

    Returns:
        The orders after the merge, with their ``previous_status`` and the applied ``changed_at``.
    """
    shop = delivery.shop
    if not delivery.applied:
        orders = shop.orders
        updates = delivery.write_log(
            "moved", get_newer_changes(shop, LATEST_CHANGES, orders, changes)
        )
        run_concurrently(
            shop.spark,
            lambda: delivery.write_log(
                "unusable_changes", unusable_changes(changes, orders)
            ),
            lambda: shop.upsert(LATEST_CHANGES, updates, "order_id"),
            lambda: shop.rewrite(ORDERS, upsert(orders, updates, "order_id")),
        )
        delivery.commit()
    transitions = delivery.log("moved").select(
        "order_id", "previous_status", "changed_at"
    )
    return lookup(shop.orders, transitions, "order_id", "left").withColumn(
        "previous_status", coalesce("previous_status", "status")
    )


def unusable_changes(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Return changes with a null timestamp, unknown status or unknown order, with a ``reason``."""
    validated = changes.withColumn("reason", _rejection_reason())
    invalid = validated.filter("reason IS NOT NULL")
    unmatched = lookup(
        validated.filter("reason IS NULL"), orders, "order_id", "left_anti"
    )
    return invalid.unionByName(unmatched.withColumn("reason", lit("unknown_order")))


class RevenueSummary:
    """An incrementally maintained table of order count and revenue per status.

    Args:
        orders: The orders before any change. Must be the same every time the summary is opened.
        per: Additional order columns to group by, such as ``order_date``.
    """

    def __init__(
        self, store: TableStore, name: str, orders: DataFrame, per: Sequence[str] = ()
    ):
        self._store = store
        self._name = name
        self._orders = orders
        self._per = list(per)
        if name not in store.names:
            store.replace(name, revenue_by(orders, *per, "status"))
            store.commit()

    def read(self) -> DataFrame:
        return self._store.read(self._name)

    def apply(self, changes: DataFrame) -> None:
        """Move each changed order from its old status group to its new one. The caller must commit.

        Changes that were already applied, or are older than an applied change, are ignored.
        """
        state_table = f"{self._name}_{LATEST_CHANGES}"
        updates = get_newer_changes(self._store, state_table, self._orders, changes)
        updates = self._store.upsert(state_table, updates, "order_id")
        deltas = [
            updates.selectExpr(
                *self._per,
                f"{status_column} AS status",
                f"{sign}1 AS order_count",
                f"{sign}total_amount AS total_revenue",
            )
            for status_column, sign in (("previous_status", "-"), ("status", "+"))
        ]
        totals = (
            union_all([self.read(), *deltas])
            .groupBy(*self._per, "status")
            .agg(
                F.sum("order_count").alias("order_count"),
                round_to_cents(F.sum("total_revenue"), 22).alias("total_revenue"),
            )
        )
        self._store.replace(self._name, totals.filter("order_count > 0"))

    def catch_up(self, changes: DataFrame, increments: int) -> None:
        """Apply the unprocessed rows of a file scan in equal-length ``received_at`` intervals.

        A high-water mark is tracked per file, so a late-arriving file is processed in full
        regardless of how old its rows are.
        """
        if increments < 1:
            raise ValueError("Catching up takes at least one increment")
        received_at = col("received_at")
        watermark_table = f"{self._name}_files"
        file_key = [
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        ]
        changes = changes.withColumn("file", concat_ws(" ", *file_key))
        if watermark_table in self._store.names:
            changes = lookup(changes, self._store.read(watermark_table), "file", "left")
            changes = materialize(
                changes.filter("(received_at <= received_through) IS NOT TRUE")
            )
        earliest, latest = changes.agg(F.min(received_at), F.max(received_at)).first()
        if earliest is None:
            return
        starts = {
            earliest + (latest - earliest) * step / increments
            for step in range(increments)
        }
        for start, end in pairwise([*sorted(starts), latest]):
            batch = changes.filter(
                received_at.between(
                    _timestamp_ntz_literal(start), _timestamp_ntz_literal(end)
                )
            )
            watermarks = batch.groupBy("file").agg(
                F.max(received_at).alias("received_through")
            )
            run_concurrently(
                self._store.spark,
                partial(self.apply, batch),
                partial(self._store.upsert, watermark_table, watermarks, "file"),
            )
            self._store.commit()


def _rejection_reason() -> Column:
    """Return the reason a change fails row-level validation, or null if it passes."""
    is_valid_status = expr(f"(status IN {ORDER_STATUSES}) IS TRUE")
    return when(isnull("changed_at"), "no_time").when(
        ~is_valid_status, "unknown_status"
    )


def _timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Build a ``timestamp_ntz`` literal, since a plain ``datetime`` literal gets a time zone."""
    return lit(str(timestamp)).cast("timestamp_ntz")
