"""Table profiling. Each metric is computed in one pass, regardless of the number of columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    every,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from tillbook.functions.cells import is_missing, null_if_missing, quoted
from tillbook.operators.relational import union_all

# Regular expressions for inferring the type of a string column, narrowest type first.
TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]{1,18}\z",
    "double": r"\A-?(?:[0-9]+|[0-9]*\.[0-9]+)\z",
    "boolean": r"\A(?i:true|false)\z",
}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def shape(table: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return table.agg(
        count("*").alias("n_rows"), lit(len(table.columns)).alias("n_columns")
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, with its ``table_name`` and ``row_count``."""
    return union_all(
        table.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in tables.items()
    )


def column_names(table: DataFrame) -> DataFrame:
    """Return each column's 1-based ``position`` and ``column_name`` without reading any data."""
    names = table.sparkSession.range(1).select(posexplode(lit(table.columns)))
    return names.selectExpr("pos + 1 AS position", "col AS column_name")


def column_types(table: DataFrame) -> DataFrame:
    """Return each column's ``data_type``, inferred from non-missing values for string columns."""
    return _aggregate_per_column(
        table, lambda field: {"data_type": _inferred_type(field)}
    )


def narrowest_type(column: Column) -> Column:
    """Build an aggregate that names the narrowest type matching all non-null strings."""
    candidate_types = [
        when(every(column.rlike(pattern)), name)
        for name, pattern in TYPE_PATTERNS.items()
    ]
    return coalesce(*candidate_types, lit("string"))


def with_inferred_types(table: DataFrame) -> DataFrame:
    """Cast each string column to the type inferred by :func:`column_types`."""
    types = column_types(table).collect()
    return table.select(
        [col(quoted(name)).cast(dtype).alias(name) for name, dtype in types]
    )


def null_counts(table: DataFrame) -> DataFrame:
    """Count the missing values in each column, as ``null_count``."""
    return _aggregate_per_column(
        table, lambda field: {"null_count": count_if(is_missing(field))}
    )


def profile(table: DataFrame) -> DataFrame:
    """Report shape, inferred types and missing counts before and after dropping incomplete rows."""
    is_complete = ~is_missing(*table.schema)
    n_rows = count("*")
    n_complete = count_if(is_complete)
    return _aggregate_per_column(
        table,
        lambda field: {
            "position": lit(table.columns.index(field.name) + 1),
            "data_type": _inferred_type(field),
            "n_rows": n_rows,
            "n_columns": lit(len(table.columns)),
            "missing_before": count_if(is_missing(field)),
            "rows_after": n_complete,
            "missing_after": count_if(is_missing(field) & is_complete),
        },
    )


def cardinality(table: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count."""

    def build_metrics(field: StructField) -> dict[str, Column]:
        value = null_if_missing(field)
        sketch = hll_sketch_agg(value.cast("string"), SKETCH_BITS)
        return {"n_values": count(value), "n_distinct": hll_sketch_estimate(sketch)}

    return _aggregate_per_column(table, build_metrics)


def missing_patterns(table: DataFrame, per: str) -> DataFrame:
    """Return the count and share of each combination of missing columns, grouped by ``per``."""
    missing_cols = [when(is_missing(field), field.name) for field in table.schema]
    patterns = table.groupBy(
        null_if_missing(table.schema[per]).alias(per),
        concat_ws(",", *missing_cols).alias("missing_columns"),
    ).agg(count("*").alias("n_records"))
    # The window runs over one aggregated row per pattern, not over the input rows.
    total = F.sum("n_records").over(Window.partitionBy(per))
    return patterns.withColumn("share", col("n_records") / total)


def head(table: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, since DataFrames don't preserve file order."""
    return table.orderBy(order_by).limit(n)


def tail(table: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows by ``order_by``, in ascending order."""
    return table.orderBy(desc(order_by)).limit(n).orderBy(order_by)


def preview(table: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the head and tail rows, each with its ``side`` and ``position`` within that side."""
    sorted_rows = sort_array(collect_list(struct(order_by, struct("*").alias("row"))))
    return union_all(
        select_rows(table, order_by, n)
        .agg(sorted_rows.alias("rows"))
        .select(lit(side).alias("side"), posexplode("rows.row"))
        .selectExpr("side", "pos + 1 AS position", "col.*")
        for side, select_rows in (("head", head), ("tail", tail))
    )


def _aggregate_per_column(
    table: DataFrame, build_metrics: Callable[[StructField], Mapping[str, Column]]
) -> DataFrame:
    """Compute metrics for all columns in one aggregation, then unpivot to one row per column."""
    column_metrics = [
        struct(
            lit(field.name).alias("column_name"),
            *[metric.alias(name) for name, metric in build_metrics(field).items()],
        )
        for field in table.schema
    ]
    return table.agg(array(column_metrics).alias("columns")).select(inline("columns"))


def _inferred_type(field: StructField) -> Column:
    if not isinstance(field.dataType, StringType):
        return lit(field.dataType.simpleString())
    return narrowest_type(null_if_missing(field))
