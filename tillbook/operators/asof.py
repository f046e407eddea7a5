"""As-of join: match each row to the latest version on or before its date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, expr, lead, trunc


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, on: str, since: str, days: DataFrame
) -> DataFrame:
    """Left join each row to the version of its key that was in effect on its date.

    Sorting rows and versions together would send a hot key to a single task. Instead, each version
    is exploded into the quarters it overlaps, so a row is compared with at most 93 versions for its
    key and quarter. The join has its own shuffles, so Spark can split skewed partitions.

    Args:
        on: The date column of ``df``.
        since: The effective date column of ``versions``. A key has at most one version per day.
        days: A table that is cheaper to scan than ``df`` and has all its dates in column ``on``.
    """
    quarters = days.agg(collect_set(trunc(on, "quarter"))).scalar()
    overlaps = (
        "start -> start >= trunc(_since, 'quarter') AND (start < _until) IS NOT FALSE"
    )
    versions_by_quarter = (
        versions.withColumn(
            "_until", lead(since).over(Window.partitionBy(key).orderBy(since))
        )
        # Add these columns after the window to avoid shuffling them with every version.
        .withColumns({"_since": col(since), "_quarters": quarters})
        .withColumn("_quarter", expr(f"explode(filter(_quarters, {overlaps}))"))
        .withColumnRenamed(key, "_key")
    )
    join_condition = expr(
        f"{key} = _key AND trunc(_row.{on}, 'quarter') = _quarter "
        f"AND _row.{on} >= _since AND (_row.{on} < _until) IS NOT FALSE"
    )
    joined = df.alias("_row").join(versions_by_quarter, join_condition, "left")
    return joined.drop("_key", "_since", "_until", "_quarters", "_quarter")
