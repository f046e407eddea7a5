"""Streaming pipelines for order status changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from tillbook.changes.order_status import RevenueSummary
from tillbook.operators.relational import upsert
from tillbook.plans.concurrency import run_concurrently
from tillbook.schema import CANCELLED, DELIVERED, SHIPPED
from tillbook.sources.store import TableStore
from tillbook.streaming.sinks import TableStream

REVENUE = "revenue_by_status"
OVERDUE = "overdue_shipments"

_NOT_YET_DUE = "shipments_not_yet_due"
_LATEST_EVENT_TIME = "latest_status_change"


def live_revenue(
    changes_df: DataFrame, orders_df: DataFrame, location: str
) -> TableStream:
    """Maintain ``revenue_by_status``: order count and total amount by current status."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        RevenueSummary(store, REVENUE, orders_df).apply(batch_df)

    return TableStream(changes_df, location, REVENUE, process_batch)


def build_overdue_alert_stream(
    changes_df: DataFrame, location: str, sla_hours: int = 120
) -> TableStream:
    """Maintain ``overdue_shipments``: shipped orders not delivered or cancelled within the SLA.

    Deadlines are checked against the latest event time, not processing time. State holds each
    order's earliest ship and close times, so a late event can correct or retract an alert. Each
    micro-batch writes only the alerts that it raises, corrects or marks as ``withdrawn``.
    """
    milestones_df = (
        changes_df.dropna(subset=["order_id", "changed_at"])
        .groupBy("order_id")
        .agg(
            expr(f"min(IF(status = '{SHIPPED}', changed_at, NULL)) AS shipped_at"),
            expr(
                f"min(IF(status IN {DELIVERED, CANCELLED}, changed_at, NULL)) AS closed_at"
            ),
            F.max("changed_at").alias("last_change"),
        )
    )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        prev_event_time = lit(store.progress.get(_LATEST_EVENT_TIME)).cast(
            "timestamp_ntz"
        )
        max_event_time = batch_df.agg(
            greatest(F.max("last_change"), prev_event_time).cast("string")
        ).first()[0]
        store.progress[_LATEST_EVENT_TIME] = max_event_time

        due_at = f"shipped_at + INTERVAL {sla_hours} HOURS AS due_at"
        shipments_df = batch_df.selectExpr(
            "order_id", "shipped_at", due_at, "closed_at"
        )
        if OVERDUE in store.names:
            shipments_df = upsert(store.read(_NOT_YET_DUE), shipments_df, "order_id")
        is_late = expr(
            "due_at IS NOT NULL AND (closed_at IS NULL OR closed_at > due_at)"
        )
        is_due = col("due_at") < lit(max_event_time).cast("timestamp_ntz")
        alerts_df = shipments_df.filter(is_late & is_due).withColumn(
            "withdrawn", lit(False)
        )
        if OVERDUE in store.names:
            retracted_df = store.read_keys(
                OVERDUE, shipments_df.filter(~is_late)
            ).filter("NOT withdrawn")
            alerts_df = alerts_df.union(retracted_df.withColumn("withdrawn", lit(True)))
        run_concurrently(
            store.spark,
            lambda: store.upsert(OVERDUE, alerts_df, "order_id"),
            lambda: store.replace(_NOT_YET_DUE, shipments_df.filter(is_late & ~is_due)),
        )

    return TableStream(milestones_df, location, OVERDUE, process_batch)


def get_active_alerts(store: TableStore) -> DataFrame:
    """Return the alerts from :func:`build_overdue_alert_stream` that have not been withdrawn."""
    return store.read(OVERDUE).filter("NOT withdrawn").drop("withdrawn")
