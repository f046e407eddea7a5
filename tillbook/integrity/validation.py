"""Flag rows that violate a table's constraints.

:func:`validate` adds a ``violation`` column holding the first failed ``rule`` and its
``column_name``, or null for a valid row. The ``mark_`` functions add further checks and never
overwrite an existing violation. No rows are dropped, so every input row can be accounted for.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillbook.functions.cells import quoted
from tillbook.integrity.rules import CHECK, NOT_NULL, TYPE, get_row_rules
from tillbook.plans.skew import lookup
from tillbook.schema import TableSpec

ROW_RULES = (NOT_NULL, TYPE, CHECK)
FOREIGN_KEY = "foreign_key"
PRIMARY_KEY = "primary_key"
UNIQUE = "unique"


@dataclass(frozen=True)
class UniqueKey:
    """A uniqueness constraint on a primary key or a case-insensitive text column."""

    rule: str
    column: str

    @property
    def value(self) -> str:
        """SQL expression for the normalized comparison key, aliased as ``_value``."""
        key_expr = f"lower({self.column})" if self.rule == UNIQUE else self.column
        return f"{key_expr} AS _value"


def secondary_keys(spec: TableSpec) -> list[UniqueKey]:
    """Return the table's unique keys, excluding the primary key."""
    return [UniqueKey(UNIQUE, field.name) for field in spec.fields if field.unique]


def unique_keys(spec: TableSpec) -> list[UniqueKey]:
    """Return the table's primary key followed by its other unique keys."""
    return [UniqueKey(PRIMARY_KEY, spec.key), *secondary_keys(spec)]


def validate(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame],
    stored: DataFrame | None = None,
) -> DataFrame:
    """Validate each row independently: NOT NULL, type, CHECK, foreign keys, then stored keys.

    Args:
        parents: Mapping from each foreign key column to check to its parent table.
        stored: The table's existing rows. If given, new rows must not duplicate their keys.
    """
    when_clauses = " ".join(
        f"WHEN {rule.broken_when} THEN {_violation_struct_sql(rule.kind, rule.column)}"
        for kind in ROW_RULES
        for rule in get_row_rules(spec, kind)
    )
    df = df.withColumn("violation", expr(f"CASE {when_clauses} END"))
    for column, parent in parents.items():
        df = mark_orphans(df, parent.select(column), column)
    for key in unique_keys(spec) if stored is not None else []:
        df = _mark_existing_keys(df, stored, key)
    return df


def mark_orphans(df: DataFrame, parent_keys: DataFrame, column: str) -> DataFrame:
    """Flag ``column`` on rows with no match in ``parent_keys``, which must be distinct."""
    parent_lookup = parent_keys.selectExpr("*", "true AS _found")
    joined = lookup(df, parent_lookup, parent_keys.columns, "left")
    return _mark_violation(joined, df.columns, "_found IS NULL", FOREIGN_KEY, column)


def mark_batch_duplicates(
    df: DataFrame, spec: TableSpec, raw_df: DataFrame
) -> DataFrame:
    """Flag all rows with a duplicate unique key within the same ``batch_id``.

    Args:
        raw_df: The same rows before validation, which are cheaper to rescan.
    """
    for key in unique_keys(spec):
        duplicate_keys = (
            raw_df.groupBy("batch_id", expr(key.value)).count().filter("count > 1")
        )
        joined = lookup(
            df.selectExpr("*", key.value),
            duplicate_keys,
            ["batch_id", "_value"],
            "left",
        )
        df = _mark_violation(joined, df.columns, "count > 1", key.rule, key.column)
    return df


def mark_later_duplicates(
    df: DataFrame, keys: Sequence[UniqueKey], order_by: str
) -> DataFrame:
    """Flag rows that duplicate a unique key of any row with a lower ``order_by`` value."""
    marked = df
    for key in keys:
        duplicate_keys = (
            df.groupBy(expr(key.value))
            .agg(F.min(order_by).alias("_first"), F.max(order_by).alias("_last"))
            .filter("_first < _last")
        )
        joined = lookup(
            marked.selectExpr("*", key.value), duplicate_keys, "_value", "left"
        )
        marked = _mark_violation(
            joined, df.columns, f"{order_by} > _first", key.rule, key.column
        )
    return marked


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return df.filter("violation IS NULL")


def get_invalid_rows(df: DataFrame) -> DataFrame:
    """Return invalid rows, with ``violation`` flattened into ``rule`` and ``column_name``."""
    return df.filter("violation IS NOT NULL").selectExpr(
        "* EXCEPT (violation)", "violation.*"
    )


def _mark_existing_keys(df: DataFrame, stored: DataFrame, key: UniqueKey) -> DataFrame:
    existing_keys = stored.selectExpr(key.value, "true AS _taken")
    if key.rule != PRIMARY_KEY:
        # Only the primary key is guaranteed to be unique in an export.
        existing_keys = existing_keys.distinct()
    joined = lookup(df.selectExpr("*", key.value), existing_keys, "_value", "left")
    return _mark_violation(joined, df.columns, "_taken", key.rule, key.column)


def _mark_violation(
    joined: DataFrame, columns: list[str], predicate: str, rule: str, column: str
) -> DataFrame:
    """Record a violation where the SQL ``predicate`` is true, and select only ``columns``."""
    data_columns = [quoted(name) for name in columns if name != "violation"]
    violation_expr = f"IF({predicate}, {_violation_struct_sql(rule, column)}, NULL)"
    return joined.selectExpr(
        *data_columns, f"coalesce(violation, {violation_expr}) AS violation"
    )


def _violation_struct_sql(rule: str, column: str) -> str:
    return f"named_struct('rule', '{rule}', 'column_name', '{column}')"
