"""Entry points for the integrity checks. All jobs are read-only."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillbook.integrity import histories, keys, rules, validation
from tillbook.operators.relational import union_all
from tillbook.schema import CUSTOMERS, TABLES, TableSpec
from tillbook.sources.shop import Shop
from tillbook.sources.tables import load_table


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming primary keys that are null, duplicated or already stored."""
    shop = Shop(spark, data_dir)
    return _union_with_table_name(
        (
            spec.incoming_name,
            keys.find_primary_key_violations(shop.read(spec.name), df, spec.key),
        )
        for spec, df in _load_incoming_tables(spark, data_dir)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate email addresses across stored and incoming customers, ignoring case."""
    incoming = load_table(spark, data_dir, CUSTOMERS.incoming_name)
    return keys.find_unique_violations(
        Shop(spark, data_dir).customers, incoming, "email"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming nulls in required columns, except primary keys, after applying defaults."""
    return _check_row_rules(spark, data_dir, rules.NOT_NULL).drop("problem")


def check_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid prices, stock, statuses, totals, quantities and discounts in incoming rows."""
    return _check_row_rules(spark, data_dir, rules.CHECK).drop("problem")


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlong strings, invalid dates and out-of-range numbers in incoming rows."""
    return _check_row_rules(spark, data_dir, rules.TYPE)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to customers, orders and products that don't exist."""
    incoming = {spec.name: df for spec, df in _load_incoming_tables(spark, data_dir)}
    stored = Shop(spark, data_dir).tables
    return union_all(
        keys.find_foreign_key_violations(spec, column, stored, incoming)
        for spec in TABLES.values()
        for column in spec.parents
    )


def audit_shop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate a row-level, foreign key or unique email constraint.

    Each row is counted under the first constraint it violates. Among rows that share an email,
    the one with the lowest primary key is treated as the original.
    """
    shop = Shop(spark, data_dir)
    results = []
    for spec in TABLES.values():
        validated = validation.validate(
            shop.read(spec.name), spec, shop.parents_of(spec)
        )
        validated = validation.mark_later_duplicates(
            validated, validation.secondary_keys(spec), spec.key
        )
        results.append(
            (
                spec.name,
                validation.get_invalid_rows(validated).select("rule", "column_name"),
            )
        )
    group_columns = ["table_name", "rule", "column_name"]
    return (
        _union_with_table_name(results)
        .groupBy(group_columns)
        .agg(count("*").alias("n_rows"))
    )


def audit_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with an inconsistent status history, such as delivery before shipping."""
    return histories.find_inconsistent_histories(
        load_table(spark, data_dir, "order_status_changes")
    )


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per incoming row, each column with a default and whether the default was applied."""
    return _union_with_table_name(
        (
            spec.incoming_name,
            df.withColumn("defaulted", rules.uses_default(field.name))
            .transform(rules.with_defaults, spec)
            .select("row_id", "defaulted", field.name),
        )
        for spec, df in _load_incoming_tables(spark, data_dir)
        for field in spec.fields
        if field.default is not None
    )


def _check_row_rules(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    results = []
    for spec in TABLES.values():
        non_key_rules = [
            rule for rule in rules.get_row_rules(spec, kind) if rule.column != spec.key
        ]
        if non_key_rules:
            df = rules.with_defaults(
                load_table(spark, data_dir, spec.incoming_name), spec
            )
            violations = rules.find_rule_violations(df, non_key_rules, "row_id")
            results.append((spec.incoming_name, violations.drop("rule")))
    return _union_with_table_name(results)


def _load_incoming_tables(
    spark: SparkSession, data_dir: str
) -> list[tuple[TableSpec, DataFrame]]:
    return [
        (spec, load_table(spark, data_dir, spec.incoming_name))
        for spec in TABLES.values()
    ]


def _union_with_table_name(results: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in results
    )
