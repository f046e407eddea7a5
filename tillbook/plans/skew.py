"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from tillbook.functions.cells import quoted

# After excluding this many top keys, no remaining key has more than 1/10,000 of the rows.
HOT_KEYS = 10_000

# Sorting this many narrow rows takes well under 100 MB.
ROWS_PER_TASK = 500_000

# A narrow table of up to this many rows fits Spark's default broadcast threshold.
FEW_ROWS = 100_000

_UNBOUNDED_PARTITIONS = 1 << 30


def lookup(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``other``, which has few rows per key.

    Spark broadcasts ``other`` if its measured size is small enough. Otherwise, adaptive query
    execution (AQE) splits skewed partitions, but only if the join has its own shuffle on both
    sides. It skips the optimization if ``other`` was just aggregated by the join key, or if the
    next step relies on the join's partitioning. This function prevents both cases, so skewed
    partitions can always be split. Filters on the result are still pushed down to both scans.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Returns:
        The columns of ``rows``, then for ``inner`` and ``left`` the non-key columns of ``other``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    joined_df = rows.join(_hide_partitioning(other), keys, how)
    right_cols = [
        name for name in other.columns if name not in keys and how in ("inner", "left")
    ]
    return _hide_partitioning(
        joined_df.selectExpr(*map(quoted, rows.columns + right_cols))
    )


def shuffle_hash_lookup(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Run an inner :func:`lookup` as a hash join built on ``other``, to avoid sorting ``rows``.

    Args:
        other: A narrow table with few rows per key, much smaller than ``rows``. Counted eagerly.
    """
    # Skip the hint for small tables, since it would prevent a broadcast join.
    return lookup(
        rows, other.hint("shuffle_hash") if other.count() > FEW_ROWS else other, key
    )


def skew_aware_lookup(
    rows: DataFrame, other: DataFrame, key: str, count: str
) -> DataFrame:
    """Inner join, using a broadcast for the hottest keys regardless of session settings.

    AQE detects skew by compressed partition size, so it misses hot keys whose rows are nearly
    identical. Use this instead of :func:`lookup` for such data.

    Args:
        other: One fixed-width row per key, with a ``count`` column giving the key's frequency in
            ``rows``. It is read twice.
    """
    hot_df = broadcast(other.orderBy(desc(count), key).limit(HOT_KEYS))
    return rows.join(hot_df, key).unionByName(
        lookup(rows.join(hot_df, key, "left_anti"), other, key)
    )


def semi_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return rows whose key exists in ``other``. Both sides may be skewed."""
    return lookup(rows, other.selectExpr(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return rows whose key is null or missing from ``other``. Both sides may be skewed."""
    return lookup(rows, other.selectExpr(*keys).distinct(), keys, "left_anti")


def flag_match(rows: DataFrame, other: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's key exists in ``other``."""
    flags_df = other.selectExpr(key, f"true AS {flag_col}").distinct()
    return lookup(rows, flags_df, key, "left").fillna(False, flag_col)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, however small the input is."""
    # Without an explicit partition count, AQE would coalesce the small partitions again.
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def plan_shuffle(rows: DataFrame, key: str) -> tuple[int, list]:
    """Return the partition count for a shuffle by ``key`` and the keys too big for one partition.

    The count is at least the session's shuffle partition setting, and high enough to average at
    most :data:`ROWS_PER_TASK` rows per partition. The hot keys are never null. They are estimated
    with a fixed-size sketch, so use them for load balancing only, not to determine results.
    """
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_keys = expr(f"approx_top_k({quoted(key)}, {HOT_KEYS}, {HOT_KEYS})")
    row_count, key_counts = (
        rows.filter(col(key).isNotNull()).agg(F.count("*"), top_keys).first()
    )
    num_partitions = max(min_partitions, math.ceil(row_count / ROWS_PER_TASK))
    return num_partitions, [
        value
        for value, count in key_counts
        if count > math.ceil(row_count / num_partitions)
    ]


def _hide_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner with a no-op coalesce."""
    return rows.coalesce(_UNBOUNDED_PARTITIONS)
