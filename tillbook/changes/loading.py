"""Bulk loads that validate rows individually and quarantine rejected rows."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tillbook.changes.delivery import Delivery
from tillbook.integrity import validation
from tillbook.integrity.rules import cast_to_schema, with_defaults
from tillbook.operators.profiling import row_counts
from tillbook.operators.relational import union_all
from tillbook.plans.concurrency import run_concurrently
from tillbook.plans.lineage import materialize
from tillbook.schema import TABLES, TableSpec

# Rejection reasons in order of precedence; a row's outcome is the first that applies.
REJECTION_OUTCOMES = ("invalid", "orphan", "already_stored", "repeated")


def load_export(delivery: Delivery, export: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite the four shop tables with the valid rows of an export.

    The export must have unique primary keys. Rejections cascade from parent rows to their
    children, and customers are deduplicated by email, keeping the lowest ID. Rejected rows are
    written to the ``rejected_<table>`` log with the violated rule.

    Returns:
        For each table, the ``row_count`` written and the ``rejected_count``.
    """
    shop = delivery.shop

    def get_rejections(spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
        validated = validation.validate(export[spec.name], spec, parents)
        return _find_rejections(validated, validation.secondary_keys(spec), spec.key)

    _load(delivery, export, get_rejections, shop.rewrite)
    loaded = row_counts(shop.tables)
    rejected = row_counts({name: delivery.log(f"rejected_{name}") for name in TABLES})
    return loaded.join(
        rejected.withColumnRenamed("row_count", "rejected_count"), "table_name"
    )


def load_incoming(delivery: Delivery, incoming: Mapping[str, DataFrame]) -> DataFrame:
    """Append valid incoming rows to the four shop tables.

    A child row may reference a parent inserted by the same load. Otherwise valid rows are
    deduplicated by primary key and by email, keeping the lowest ``row_id``. Rejected rows are
    written to the ``rejected_<table>`` log with their outcome and the violated rule.

    Returns:
        ``n_rows`` per table and outcome (``inserted`` or one of :data:`REJECTION_OUTCOMES`).
    """
    shop = delivery.shop
    sources = {
        name: with_defaults(incoming[name], spec) for name, spec in TABLES.items()
    }

    def get_rejections(spec: TableSpec, new_parents: dict[str, DataFrame]) -> DataFrame:
        parents = {
            column: existing.select(column).union(new_parents[column].select(column))
            for column, existing in shop.parents_of(spec).items()
        }
        validated = validation.validate(
            sources[spec.name], spec, parents, shop.with_archive(spec)
        )
        return _find_rejections(validated, validation.unique_keys(spec), "row_id")

    _load(delivery, sources, get_rejections, shop.insert)
    return union_all(
        _count_outcomes(name, incoming[name], delivery.log(f"rejected_{name}"))
        for name in TABLES
    )


def _load(
    delivery: Delivery,
    sources: Mapping[str, DataFrame],
    get_rejections: Callable[[TableSpec, dict[str, DataFrame]], DataFrame],
    write_table: Callable[[TableSpec, DataFrame], None],
) -> None:
    """Validate tables in dependency order, then write all tables and their logs concurrently.

    Args:
        get_rejections: Returns a table's rejections (see :func:`_find_rejections`), given its spec
            and the accepted rows of its parent tables.
    """
    if delivery.applied:
        return
    accepted, writes = {}, []

    def prepare_writes(spec: TableSpec) -> None:
        parents = {column: accepted[parent] for column, parent in spec.parents.items()}
        df = sources[spec.name]
        rejections = materialize(get_rejections(spec, parents))
        row_key = rejections.columns[0]
        accepted[spec.name] = cast_to_schema(
            df.join(rejections, row_key, "left_anti"), spec
        )
        rejected_rows = validation.get_invalid_rows(df.join(rejections, row_key))
        writes.append(partial(write_table, spec, accepted[spec.name]))
        writes.append(
            partial(delivery.write_log, f"rejected_{spec.name}", rejected_rows)
        )

    spark = delivery.shop.spark
    run_concurrently(
        spark,
        *(
            partial(prepare_writes, spec)
            for spec in TABLES.values()
            if not spec.parents
        ),
    )
    for spec in TABLES.values():
        if spec.parents:
            prepare_writes(spec)
    run_concurrently(spark, *writes)
    delivery.commit()


def _find_rejections(
    validated: DataFrame, unique_keys: list[validation.UniqueKey], row_key: str
) -> DataFrame:
    """Return the ``row_key``, ``outcome`` and ``violation`` of each rejected row.

    Non-key data columns are pruned to keep them out of the validation shuffles. Only valid rows
    are checked for duplicates.
    """
    rule = col("violation.rule")
    outcome = (
        when(rule.isin(*validation.ROW_RULES), "invalid")
        .when(rule == validation.FOREIGN_KEY, "orphan")
        .otherwise("already_stored")
    )
    projected = validated.select(
        row_key, *(key.column for key in unique_keys), "violation"
    )
    if unique_keys:
        projected = materialize(projected)
    rejections = projected.filter(rule.isNotNull()).select(
        row_key, outcome.alias("outcome"), "violation"
    )
    if not unique_keys:
        return rejections
    with_duplicate_flags = validation.mark_later_duplicates(
        validation.get_valid_rows(projected), unique_keys, row_key
    )
    duplicates = with_duplicate_flags.filter(rule.isNotNull()).select(
        row_key, lit("repeated"), "violation"
    )
    return rejections.union(duplicates)


def _count_outcomes(
    table_name: str, incoming: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count rows by outcome, treating incoming rows absent from the rejection log as inserted."""
    counts = [
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in REJECTION_OUTCOMES
    ]
    return (
        rejected.agg(
            lit(table_name).alias("table_name"), count("*").alias("n_rejected"), *counts
        )
        .withColumn("inserted", incoming.agg(count("*")).scalar() - col("n_rejected"))
        .unpivot("table_name", [*REJECTION_OUTCOMES, "inserted"], "outcome", "n_rows")
    )
