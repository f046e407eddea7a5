"""Row-level rules: column defaults and NOT NULL, type and CHECK constraints."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when
from pyspark.sql.types import DateType

from tillbook.functions.cells import valid_date_sql
from tillbook.schema import Field, TableSpec

NOT_NULL = "not_null"
TYPE = "type"
CHECK = "check"


@dataclass(frozen=True)
class Rule:
    """A single-column constraint with a SQL predicate that is true for rows that violate it."""

    kind: str
    column: str
    problem: str
    broken_when: str


def get_row_rules(spec: TableSpec, kind: str | None = None) -> list[Rule]:
    """Return the table's row-level rules, optionally filtered by ``kind``."""
    rules = []
    for field in spec.fields:
        if field.required:
            rules.append(Rule(NOT_NULL, field.name, "missing", f"{field.name} IS NULL"))
        rules.append(_type_rule(field))
        if field.check:
            rules.append(Rule(CHECK, field.name, "not_allowed", f"NOT ({field.check})"))
    return [rule for rule in rules if kind in (None, rule.kind)]


def find_rule_violations(
    rows: DataFrame, rules: Sequence[Rule], *extra_columns: str
) -> DataFrame:
    """Return ``extra_columns``, ``rule``, ``column_name`` and ``problem`` for each violation."""
    violations_sql = ", ".join(
        f"IF({rule.broken_when}, named_struct('rule', '{rule.kind}', "
        f"'column_name', '{rule.column}', 'problem', '{rule.problem}'), NULL)"
        for rule in rules
    )
    # Most rows are valid, so filter first to avoid building an array for them.
    invalid_rows = rows.filter(_any_violation_sql(rules))
    return invalid_rows.selectExpr(
        *extra_columns, f"inline(array_compact(array({violations_sql})))"
    )


def satisfies_rules(spec: TableSpec, columns: Collection[str] | None = None) -> Column:
    """Check whether a row passes all row rules, or just those on ``columns``. Never returns null."""
    rules = [
        rule
        for rule in get_row_rules(spec)
        if columns is None or rule.column in columns
    ]
    return expr(f"({_any_violation_sql(rules)}) IS NOT TRUE")


def uses_default(column: str) -> Column:
    """Check whether the column was omitted rather than explicitly null. Never returns null."""
    return expr(f"{column} IS NULL AND array_contains(omitted, '{column}') IS TRUE")


def with_defaults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply defaults to columns listed in a row's ``omitted`` array or absent from ``rows``."""
    fill_exprs = {}
    for field in spec.fields:
        if field.default is None:
            continue
        default = lit(field.default).cast(field.data_type)
        if field.name not in rows.columns:
            fill_exprs[field.name] = default
        elif "omitted" in rows.columns:
            fill_exprs[field.name] = coalesce(
                field.name, when(uses_default(field.name), default)
            )
    return rows.withColumns(fill_exprs)


def cast_to_schema(rows: DataFrame, spec: TableSpec, *extra_columns: str) -> DataFrame:
    """Cast rows to the table schema and append ``extra_columns``. Expects valid rows."""
    cast_exprs = [
        f"try_cast({field.name} AS {field.data_type.simpleString()}) AS {field.name}"
        for field in spec.fields
    ]
    return rows.selectExpr(*cast_exprs, *extra_columns)


def _any_violation_sql(rules: Sequence[Rule]) -> str:
    return " OR ".join(f"({rule.broken_when})" for rule in rules)


def _type_rule(field: Field) -> Rule:
    name = field.name
    if field.max_length:
        return Rule(TYPE, name, "too_long", f"length({name}) > {field.max_length}")
    if isinstance(field.data_type, DateType):
        date_expr = valid_date_sql(f"string({name})")
        needs_parsing = f"typeof({name}) != 'date' AND {name} IS NOT NULL"
        return Rule(TYPE, name, "bad_date", f"{needs_parsing} AND {date_expr} IS NULL")
    cast_expr = f"try_cast({name} AS {field.data_type.simpleString()})"
    return Rule(
        TYPE, name, "out_of_range", f"{name} IS NOT NULL AND {cast_expr} IS NULL"
    )
