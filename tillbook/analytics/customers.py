"""Customer analytics: location counts, RFM scores, cohort retention and purchase intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lit,
    median,
    min_by,
    months_between,
    trunc,
    unix_date,
    when,
)

from tillbook.functions.money import round_to_cents
from tillbook.functions.text import fold_case_and_accents
from tillbook.operators.running import running_total
from tillbook.plans.lineage import materialize_counted
from tillbook.reports.filtering import exclude_cancelled

SCORE_LEVELS = 5


def count_customers_by_location(customers: DataFrame) -> DataFrame:
    """Count customers, premium customers and spellings by state/city, ignoring case and accents."""
    return (
        customers.groupBy("state", "city")
        .agg(count("*").alias("n_customers"), count_if("is_premium").alias("n_premium"))
        .withColumns(
            {
                "state_key": fold_case_and_accents(col("state")),
                "city_key": fold_case_and_accents(col("city")),
            }
        )
        .groupBy("state_key", "city_key")
        .agg(
            F.sum("n_customers").alias("n_customers"),
            F.sum("n_premium").alias("n_premium"),
            count("*").alias("n_spellings"),
        )
    )


def summarize_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return last order date, order count and spend per known buyer, excluding cancelled orders."""
    return (
        exclude_cancelled(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("order_count"),
            F.sum("total_amount").alias("total_spent"),
        )
        .join(customers.select("customer_id"), "customer_id")
    )


def compute_rfm_scores(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is a quintile based on the fraction of buyers with a strictly lower value, so ties
    get the same score. The exact thresholds are computed first, so scoring a buyer only requires
    a comparison with four constants.
    """
    buyers, n_buyers = materialize_counted(summarize_buyers(orders, customers))
    measures = {
        "recency_score": unix_date("last_order"),
        "frequency_score": col("order_count"),
        "spend_score": col("total_spent"),
    }
    value_counts = (
        buyers.withColumns(measures)
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .agg(count("*").alias("n_tied"))
    )
    score = expr(f"1 + {SCORE_LEVELS} * (through - n_tied) DIV {max(n_buyers, 1)}")
    thresholds = (
        running_total(value_counts, "n_tied", ["value"], "through", per="measure")
        .groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        candidate_scores = [
            when(measures[name] >= threshold.lowest, threshold.score)
            for threshold in thresholds
            if threshold.measure == name
        ]
        return array_max(array(lit(1), *candidate_scores))

    return buyers.withColumns({name: build_score_column(name) for name in measures})


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by signup month and months since signup."""
    customer_cohorts = customers.select(
        "customer_id", trunc("join_date", "month").alias("cohort_month")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    return (
        exclude_cancelled(orders)
        .groupBy("customer_id", trunc("order_date", "month").alias("order_month"))
        .agg(F.sum("total_amount").alias("spent"))
        .join(customer_cohorts, "customer_id")
        .withColumn(
            "months_since", months_between("order_month", "cohort_month").cast("int")
        )
        .filter("months_since >= 0")
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("active_customers"),
            round_to_cents(F.sum("spent"), 22).alias("revenue"),
        )
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def compute_purchase_intervals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize the days between consecutive order dates for each repeat customer.

    Orders are deduplicated by customer and date first, so even a high-volume account's window
    partition has at most one row per calendar day.
    """
    previous_order_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        exclude_cancelled(orders)
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("gap", datediff("order_date", previous_order_date))
        .filter("gap IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            expr("count(*) + 1 AS n_order_days"),
            min_by("gap", "order_date").alias("first_gap_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
        .join(customers.select("customer_id"), "customer_id")
    )
