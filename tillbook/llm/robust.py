"""Per-group minimum covariance determinant (MCD) estimation using DataFrame aggregations.

A concentration step (C-step; Rousseeuw and Van Driessen, 1999) replaces an estimate with the mean
and covariance of its nearest points, which lowers the determinant. Each step is a single pass over
the data: moments are summed into narrow distance bins, which are then accumulated in ascending
order until they cover the support fraction. No task ever collects or sorts a group's points.

Each estimate is a row of ``mean{i}`` values and the covariance's Cholesky factor ``root{i}_{j}``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    percentile,
)

from tillbook.plans.lineage import materialize, materialize_counted
from tillbook.plans.skew import lookup

SUPPORT = 0.75

# Convergence tolerance: stop once no group's log determinant decreases by more than this.
TOLERANCE = 0.005

# Target partition size and broadcast threshold, in rows. Each estimate takes a few hundred bytes.
_ESTIMATES_PER_TASK = 20_000
_BINS_PER_DOUBLING = 64

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class Estimates:
    """A materialized table of estimates, with ``group`` and ``n_points``, and its row count."""

    table: DataFrame
    n_rows: int
    n_dimensions: int

    def distances(self, points: DataFrame) -> DataFrame:
        """Join points to their group's estimates and add the squared Mahalanobis ``distance2``."""
        can_broadcast = self.n_rows <= _ESTIMATES_PER_TASK
        joined = lookup(
            points, broadcast(self.table) if can_broadcast else self.table, "group"
        )
        dims = range(self.n_dimensions)
        for i in dims:
            cross_terms = "".join(f" - root{i}_{j} * z{j}" for j in range(i))
            joined = joined.selectExpr(
                "*", f"(x[{i}] - mean{i}{cross_terms}) / root{i}_{i} AS z{i}"
            )
        return joined.withColumn(
            "distance2", expr(" + ".join(f"z{i} * z{i}" for i in dims))
        )


def fit_mcd(
    points: DataFrame, scale_floors: Sequence[float], support: float = SUPPORT
) -> Estimates:
    """Estimate each group's mean and covariance from its most concentrated ``support`` fraction.

    C-steps run from two initializations at once, the medians and the means. The estimate with the
    lower determinant is returned.

    Args:
        points: Rows with a ``group`` and ``x``, an array of finite numbers. Both must be non-null.
        scale_floors: A positive standard deviation per feature. Its square is added to the variance
            so that a near-constant feature does not turn every point that differs into an outlier.
    """
    initial, n_rows = materialize_counted(_initial_estimates(points, scale_floors))
    estimates = Estimates(initial, n_rows, len(scale_floors))
    while n_rows:
        updated = _concentration_step(
            estimates.distances(points), scale_floors, support
        )
        table = materialize(updated.coalesce(math.ceil(n_rows / _ESTIMATES_PER_TASK)))
        estimates = Estimates(table, n_rows, len(scale_floors))
        if table.filter(col("log_det") < col("log_det_before") - TOLERANCE).isEmpty():
            break
    best = expr("min_by(struct(*), struct(log_det, start))").alias("best")
    table = estimates.table.groupBy("group").agg(best).select("best.*")
    return Estimates(table, n_rows // 2, len(scale_floors))


def chi_squared_cdf(x: float, dof: int) -> float:
    """Compute the chi-squared CDF by the incomplete gamma recurrence over half-integer orders."""
    half_x = x / 2
    probability = math.erf(math.sqrt(half_x)) if dof % 2 else 1.0
    for k in range(dof % 2, dof, 2):
        probability -= half_x ** (k / 2) * math.exp(-half_x) / math.gamma(k / 2 + 1)
    return probability


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        if chi_squared_cdf(middle, dof) < probability:
            low = middle
        else:
            high = middle
    return high


def _lower_triangle_indices(n: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n) for j in range(i + 1)]


def _initial_estimates(points: DataFrame, scale_floors: Sequence[float]) -> DataFrame:
    dims = range(len(scale_floors))
    # Quantize to a quarter of the scale floor so exact quartiles need only a small frequency table.
    quantized = [
        F.round(col("x")[i] * 4 / scale_floors[i]) * scale_floors[i] / 4 for i in dims
    ]
    group_stats = points.groupBy("group").agg(
        count("*").alias("n_points"),
        *(percentile(quantized[i], [0.25, 0.5, 0.75]).alias(f"q{i}") for i in dims),
        *(expr(f"avg(x[{i}]) AS average{i}") for i in dims),
        *(expr(f"stddev_pop(x[{i}]) AS deviation{i}") for i in dims),
    )
    scales = [
        f"IF(start = 0, (q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, deviation{i})"
        for i in dims
    ]
    return group_stats.withColumn("start", explode(lit([0, 1]))).selectExpr(
        "group",
        "start",
        "n_points",
        "double('inf') AS log_det",
        *(f"IF(start = 0, q{i}[1], average{i}) AS mean{i}" for i in dims),
        *(f"hypot({scales[i]}, {scale_floors[i]}) AS root{i}_{i}" for i in dims),
        *(f"0D AS root{i}_{j}" for i in dims for j in range(i)),
    )


def _concentration_step(
    distances: DataFrame, scale_floors: Sequence[float], support: float
) -> DataFrame:
    n = len(scale_floors)
    group_cols = ["group", "start", "n_points", "log_det"]
    moments = {f"mean{i}": f"x[{i}]" for i in range(n)}
    moments |= {
        f"product{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _lower_triangle_indices(n)
    }
    distance_bin = floor(_BINS_PER_DOUBLING * log2(1 + col("distance2"))).alias("shell")
    bins = distances.groupBy(*group_cols, distance_bin).agg(
        count("*").alias("n"),
        *(expr(f"sum({term}) AS {name}") for name, term in moments.items()),
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy(*group_cols[:2]).orderBy("shell")
    ) - col("n")
    n_remaining = ceil(col("n_points") * support) - n_preceding
    support_moments = (
        bins.withColumn("share", least(n_remaining / col("n"), lit(1.0)))
        .filter("share > 0")
        .groupBy(*group_cols)
        .agg(
            *(
                expr(f"sum(share * {name}) / sum(share * n) AS {name}")
                for name in moments
            )
        )
        .withColumnRenamed("log_det", "log_det_before")
    )
    # Consistency correction: trimming a normal distribution shrinks its covariance by a known factor.
    correction = support / chi_squared_cdf(chi_squared_quantile(support, n), n + 2)
    return _with_cholesky_factor(support_moments, scale_floors, correction).drop(
        *list(moments)[n:]
    )


def _with_cholesky_factor(
    moments: DataFrame, scale_floors: Sequence[float], correction: float
) -> DataFrame:
    """Add the covariance's Cholesky factor, computed column by column, and ``log_det``."""

    def residual(i: int, j: int) -> str:
        cross_terms = "".join(f" - root{i}_{k} * root{j}_{k}" for k in range(j))
        return f"({correction}D * (product{i}_{j} - mean{i} * mean{j}){cross_terms})"

    dims = range(len(scale_floors))
    for j in dims:
        pivot = f"sqrt(greatest({residual(j, j)}, 0) + {scale_floors[j] ** 2}D)"
        off_diagonal = (
            f"{residual(i, j)} / {pivot} AS root{i}_{j}" for i in dims[j + 1 :]
        )
        moments = moments.selectExpr("*", f"{pivot} AS root{j}_{j}", *off_diagonal)
    return moments.withColumn(
        "log_det", expr(" + ".join(f"2 * ln(root{i}_{i})" for i in dims))
    )
