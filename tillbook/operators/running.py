"""Running totals and ranks that never sort a whole table or a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tillbook.plans.lineage import materialize
from tillbook.plans.skew import lookup


def running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    output_col: str,
    per: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value_col`` up to and including each row.

    Rows are range-partitioned into evenly sized blocks. Each block computes a local running total
    and adds the total of the preceding blocks as an offset.

    Args:
        value_col: The column to sum. Must not contain nulls.
        order_by: An ordering without ties, so a partition boundary can fall between any two rows.
        per: An optional grouping column without nulls. The sum restarts for each group.
    """
    blocks = materialize(
        df.withColumn("_group", col(per) if per else lit(0))
        .repartitionByRange("_group", *order_by)
        .withColumn("_block", spark_partition_id())
    )
    preceding_blocks = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group that spans a partition boundary needs an offset, so there is at most one offset
    # row per shuffle partition, regardless of data size.
    offsets = (
        blocks.groupBy("_group", "_block")
        .agg(F.sum(value_col).alias("_total"))
        .select(
            "_group", "_block", F.sum("_total").over(preceding_blocks).alias("_carried")
        )
        .filter(isnotnull("_carried"))
    )
    within_block = (
        Window.partitionBy("_group", "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks.join(broadcast(offsets), ["_group", "_block"], "left")
        .withColumn(
            output_col, F.sum(value_col).over(within_block) + zeroifnull("_carried")
        )
        .select(*df.columns, output_col)
    )


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, the descending SQL ``RANK`` of ``value_col``, which must be non-null."""
    counts = df.groupBy(value_col).agg(count("*").alias("_ties"))
    ranks = running_total(counts, "_ties", [desc(value_col)], "_through").select(
        value_col, expr("_through - _ties + 1").alias(output_col)
    )
    return lookup(df, ranks, value_col).select(*df.columns, output_col)


def exact_median(df: DataFrame, value_col: str, per: str) -> DataFrame:
    """Compute each group's exact ``median``, ignoring nulls. ``per`` must not contain nulls."""
    counts = (
        df.dropna(subset=value_col)
        .groupBy(per, value_col)
        .agg(count("*").alias("_ties"))
    )
    cumulative_counts = running_total(counts, "_ties", [value_col], "_through", per=per)
    group_sizes = cumulative_counts.groupBy(per).agg(F.sum("_ties").alias("_size"))
    return (
        lookup(cumulative_counts, group_sizes, per)
        .filter("_size BETWEEN 2 * (_through - _ties) AND 2 * _through")
        .groupBy(per)
        .agg(avg(value_col).alias("median"))
    )
