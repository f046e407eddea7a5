"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, lit, stddev_pop, struct, unix_date

from tillbook.analytics.customers import summarize_buyers
from tillbook.plans.lineage import materialize

RFM_FEATURES = ("recency_days", "order_count", "total_spent")


def segment_buyers(
    orders: DataFrame, customers: DataFrame, n_segments: int, seed: int = 1
) -> DataFrame:
    """Return each buyer's RFM features and zero-based ``segment``.

    The features are long-tailed and on different scales, so they are log-transformed and
    standardized before clustering. Recency is relative to the latest order across all buyers.
    """
    summaries = materialize(summarize_buyers(orders, customers))
    latest_order_day = summaries.agg(F.max(unix_date("last_order"))).first()[0]
    recency = lit(latest_order_day).cast("int") - unix_date("last_order")
    buyers = summaries.withColumn("recency_days", recency).select(
        "customer_id", *RFM_FEATURES
    )
    if latest_order_day is None:
        return buyers.withColumn("segment", lit(0))

    log_features = [expr(f"log1p(greatest({feature}, 0))") for feature in RFM_FEATURES]
    stats = buyers.agg(
        *[struct(avg(col), stddev_pop(col)) for col in log_features]
    ).first()
    standardized = [
        (col - mean) / (stddev or 1) for col, (mean, stddev) in zip(log_features, stats)
    ]
    buyer_features = buyers.withColumn("features", array_to_vector(array(standardized)))
    # Use the row solver: the block solver fails when there are fewer distinct buyers than segments.
    kmeans = KMeans(
        k=n_segments,
        predictionCol="segment",
        maxIter=100,
        tol=0.01,
        seed=seed,
        solver="row",
    )
    return kmeans.fit(buyer_features).transform(buyer_features).drop("features")
