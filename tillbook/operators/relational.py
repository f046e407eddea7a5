"""Unions, upserts, outer joins and per-key row selection."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct
from pyspark.sql.types import StructType

from tillbook.plans.skew import anti_join, lookup


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike ``createDataFrame([])``."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames and deduplicate the rows, treating nulls as equal."""
    return union_all(dfs).distinct()


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return ``target`` with ``updates`` inserted, replacing any rows with the same key."""
    unchanged = lookup(target, updates.select(key), key, "left_anti").select(
        target.columns
    )
    return unchanged.union(updates.select(target.columns))


def join_children(
    parents: DataFrame, children: DataFrame, key: str, how: str
) -> DataFrame:
    """Perform a one-to-many ``inner``, ``left``, ``right`` or ``full`` join of parents to children.

    ``key`` must be unique in ``parents``. Spark cannot split a skewed key on the null-supplying
    side of an outer join. Children are therefore joined to their parents, which can be split, and
    unmatched parents are appended afterwards.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"Unknown kind of join: {how!r}")
    joined = lookup(
        children, parents, key, "left" if how in ("right", "full") else "inner"
    )
    if how in ("left", "full"):
        joined = union_all([joined, anti_join(parents, children, key)])
    return joined.select(*parents.columns, *children.drop(key).columns)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by`` with nulls first.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    last_row = F.max(struct(*order_by, *value_cols)).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*").select(df.columns)


def top_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order_by``, with their 1-based ``position``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    position = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)
