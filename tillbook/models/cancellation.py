"""Predict order cancellation risk with logistic regression."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillbook.plans.lineage import materialize_counted
from tillbook.plans.skew import lookup
from tillbook.schema import CANCELLED, DELIVERED

# Account age thresholds in days. New customers cancel more often, so each one becomes a feature.
ACCOUNT_AGES = (30, 60, 90, 180)

# All features are available at order time and have low cardinality.
FEATURES = (
    "floor(10 * log1p(greatest(total_amount, 0))) / 10",
    "is_premium IS TRUE",
    "join_date IS NULL",
    *(f"(datediff(order_date, join_date) < {days}) IS TRUE" for days in ACCOUNT_AGES),
)


def predict_cancellation_risk(
    orders: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Predict ``cancel_probability`` for each order placed on or after ``cutoff``.

    The model is trained on earlier delivered or cancelled orders; if there are none, every order
    gets 0.5. Orders with identical features and label are aggregated into one weighted example, so
    training scans the orders once and the solver iterates over only a few thousand rows.
    """
    feature_array = expr(
        f"array({', '.join(f'double({feature})' for feature in FEATURES)})"
    )
    order_features = lookup(orders, customers, "customer_id", "left").withColumn(
        "values", feature_array
    )
    is_before_cutoff = col("order_date") < cutoff
    examples, n_examples = materialize_counted(
        order_features.filter(
            is_before_cutoff & col("status").isin(DELIVERED, CANCELLED)
        )
        .groupBy("values", expr(f"double(status = '{CANCELLED}') AS label"))
        .count()
    )
    orders_to_score = order_features.filter(~is_before_cutoff)
    if not n_examples:
        return orders_to_score.select("order_id", lit(0.5).alias("cancel_probability"))

    features = {"features": array_to_vector(col("values"))}
    regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
    model = regression.fit(examples.withColumns(features))
    probability = vector_to_array(col("probability"))[1].alias("cancel_probability")
    return model.transform(orders_to_score.withColumns(features)).select(
        "order_id", probability
    )
