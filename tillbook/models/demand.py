"""Forecast daily demand per category as a recent level times a day-of-week seasonal factor."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    expr,
    lit,
    percentile,
    when,
)

from tillbook.plans.lineage import materialize

# Lookback window for estimating the level, in days. Covers a whole number of weeks.
LEVEL_DAYS = 56

# Daily values are capped at this quantile within their category. Days with no sales are excluded
# from the quantile; otherwise every sale in a slow-moving category would count as an outlier.
CAP_QUANTILE = 0.95

# Prior weight, in order lines, for shrinking a category's seasonality toward the shop-wide pattern.
PRIOR_LINES = 5000


def forecast_demand(lines: DataFrame, last_day: date, horizon_days: int) -> DataFrame:
    """Return daily ``forecast_units`` and ``actual_units`` per category after ``last_day``.

    Only sold order lines up to and including ``last_day`` are used for fitting. Outlier days are
    capped so that bulk orders and flash sales do not distort the level or the seasonality.
    """
    day_offset = datediff("order_date", lit(last_day)).alias("day")
    daily_sales = materialize(
        lines.groupBy("category", day_offset).agg(
            F.sum("quantity").alias("units"), count("*").alias("n_lines")
        )
    )
    daily_series = (
        _weekday_factors(daily_sales.filter("day <= 0"))
        .withColumn("day", expr(f"explode(sequence({1 - LEVEL_DAYS}, {horizon_days}))"))
        .filter("pmod(day, 7) = weekday")
        .join(daily_sales, ["category", "day"], "left")
        .fillna(0, "units")
    )
    return (
        daily_series.withColumn(
            "adjusted", expr("IF(day <= 0, greatest(units, 0) / factor, NULL)")
        )
        .withColumn("adjusted", _cap_at_quantile("adjusted"))
        .withColumn(
            "level", expr("avg(adjusted * factor) OVER (PARTITION BY category)")
        )
        .filter("day > 0")
        .select(
            "category",
            date_add(lit(last_day), "day").alias("order_date"),
            col("units").alias("actual_units"),
            expr("level * factor AS forecast_units"),
        )
    )


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Compute a positive seasonal ``factor`` per category and ``weekday``; 1 is an average day."""
    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("weekday")
    return (
        history.withColumn("n_lines", _cap_at_quantile("n_lines"))
        .withColumn("weekday", expr("explode(sequence(0, 6))"))
        .groupBy("category", "weekday")
        .agg(expr("sum(IF(pmod(day, 7) = weekday, n_lines, 0)) AS own_lines"))
        .withColumn("shop_lines", 1 + F.sum("own_lines").over(weekday_window))
        .withColumn(
            "shop_share", col("shop_lines") / F.sum("shop_lines").over(category_window)
        )
        .withColumn("weight", col("own_lines") + PRIOR_LINES * col("shop_share"))
        .withColumn("factor", col("weight") / avg("weight").over(category_window))
        .select("category", "weekday", "factor")
    )


def _cap_at_quantile(col_name: str) -> Column:
    positive_values = when(col(col_name) > 0, col(col_name))
    cap = percentile(positive_values, CAP_QUANTILE).over(Window.partitionBy("category"))
    return when(col(col_name) > cap, cap).otherwise(col(col_name))
