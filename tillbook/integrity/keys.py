"""Key constraint checks, aggregated by key value.

Each check counts values across all relevant tables in a single aggregation. This takes one shuffle
and no join, and partial aggregation reduces a hot key to one row per task before the shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.operators.relational import union_all
from tillbook.schema import TableSpec


def count_occurrences(key_expr: str, alias: str, **tables: DataFrame) -> DataFrame:
    """Count rows in each table, grouped by the SQL expression ``key_expr`` named ``alias``."""
    tagged = union_all(
        df.selectExpr(f"{key_expr} AS {alias}", f"{index} AS source")
        for index, df in enumerate(tables.values())
    )
    count_exprs = [
        f"count_if(source = {index}) AS {table}" for index, table in enumerate(tables)
    ]
    return tagged.groupBy(alias).agg(*map(expr, count_exprs))


def find_primary_key_violations(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return incoming keys that are null, duplicated or already stored, with their row counts."""
    return (
        count_occurrences(key, "key_value", n_stored=stored, n_incoming=incoming)
        .selectExpr("key_value", "n_incoming AS n_rows", "n_stored > 0 AS is_stored")
        .filter("n_rows > 1 OR (n_rows = 1 AND (is_stored OR key_value IS NULL))")
    )


def find_unique_violations(
    stored: DataFrame, incoming: DataFrame, column: str
) -> DataFrame:
    """Return lowercased values of ``column`` that occur more than once across the two tables."""
    counts = count_occurrences(
        f"lower({column})", column, n_stored=stored, n_incoming=incoming
    )
    return counts.filter(f"{column} IS NOT NULL AND n_stored + n_incoming > 1")


def find_foreign_key_violations(
    spec: TableSpec,
    column: str,
    stored: Mapping[str, DataFrame],
    incoming: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the IDs in ``column`` that have no parent row, with row counts per input table.

    A stored row must reference a stored parent. An incoming row may also reference an incoming one.
    """
    counts = count_occurrences(
        column,
        "missing_id",
        stored_children=stored[spec.name],
        incoming_children=incoming[spec.name],
        stored_parents=stored[spec.parents[column]],
        incoming_parents=incoming[spec.parents[column]],
    )
    orphan_counts_sql = (
        f"stack(2, '{spec.export_name}', stored_children, "
        f"'{spec.incoming_name}', IF(incoming_parents = 0, incoming_children, 0))"
    )
    return (
        counts.filter("missing_id IS NOT NULL AND stored_parents = 0")
        .selectExpr("missing_id", f"{orphan_counts_sql} AS (table_name, n_rows)")
        .filter("n_rows > 0")
        .selectExpr("table_name", f"'{column}' AS column_name", "missing_id", "n_rows")
    )
