"""Consistency checks for order status histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    explode,
    expr,
    when,
)

from tillbook.schema import CANCELLED, DELIVERED, ORDER_STATUSES, SHIPPED

# SQL predicate for each problem. `reached` maps each status to when the order first reached it.
PROBLEMS = {
    "delivered_before_shipped": f"reached['{DELIVERED}'] < reached['{SHIPPED}']",
    "shipped_after_cancelled": f"reached['{CANCELLED}'] < reached['{SHIPPED}']",
    "delivered_and_cancelled": (
        f"reached['{DELIVERED}'] IS NOT NULL AND reached['{CANCELLED}'] IS NOT NULL"
    ),
    "status_set_twice": "set_twice",
}


def find_inconsistent_histories(status_changes: DataFrame) -> DataFrame:
    """Return one row per ``order_id`` and ``problem``, ignoring duplicate log entries."""
    problem_exprs = [
        when(expr(predicate), problem) for problem, predicate in PROBLEMS.items()
    ]
    return (
        status_changes.dropna(subset=["order_id", "changed_at"])
        .filter(col("status").isin(*ORDER_STATUSES))
        .groupBy("order_id", "status")
        .agg(
            F.min("changed_at").alias("first_at"),
            expr("min(change_id) < max(change_id) AS set_twice"),
        )
        .groupBy("order_id")
        .agg(
            expr("map_from_entries(collect_list(struct(status, first_at))) AS reached"),
            bool_or("set_twice").alias("set_twice"),
        )
        .select(
            "order_id", explode(array_compact(array(problem_exprs))).alias("problem")
        )
    )
