"""Atomic batch inserts into a single table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.changes.delivery import Delivery
from tillbook.integrity import validation
from tillbook.integrity.rules import cast_to_schema, with_defaults
from tillbook.plans.skew import anti_join, lookup
from tillbook.schema import TableSpec


@dataclass(frozen=True)
class InsertResult:
    """The result of a batch insert.

    Attributes:
        rows: All incoming rows, each with its first ``violation``, if any.
        refused_batches: Each rejected ``batch_id`` with a violated ``rule`` and ``column_name``.
    """

    spec: TableSpec
    rows: DataFrame
    refused_batches: DataFrame

    @property
    def inserted(self) -> DataFrame:
        """The inserted rows, cast to the table schema."""
        accepted = lookup(self.rows, self.refused_batches, "batch_id", "left_anti")
        return cast_to_schema(accepted, self.spec)

    @property
    def verdicts(self) -> DataFrame:
        """Per-row results: IDs, primary key, the rule in ``violation`` and an ``inserted`` flag."""
        return lookup(self.rows, self.refused_batches, "batch_id", "left").selectExpr(
            "row_id",
            "batch_id",
            self.spec.key,
            "violation.rule AS violation",
            "rule IS NULL AS inserted",
        )


def insert_batches(delivery: Delivery, spec: TableSpec, df: DataFrame) -> InsertResult:
    """Insert the batches in ``df``, identified by ``batch_id``, that satisfy all constraints.

    A batch is valid if none of its rows violates a row-level rule, references a missing parent, or
    duplicates a unique key in the existing data or within the batch. A valid batch is inserted
    unless it shares a unique key value with a valid batch that has a lower ID, so a resubmitted
    batch is rejected.
    """
    if delivery.applied:
        return InsertResult(spec, delivery.log("rows"), delivery.log("refused_batches"))

    shop = delivery.shop
    incoming = with_defaults(df, spec)
    validated = validation.validate(
        incoming, spec, shop.parents_of(spec), shop.with_archive(spec)
    )
    validated = delivery.write_log(
        "rows", validation.mark_batch_duplicates(validated, spec, incoming)
    )
    rejected = delivery.write_log(
        "refused_batches", _find_rejected_batches(validated, spec)
    )
    result = InsertResult(spec, validated, rejected)
    shop.insert(spec, result.inserted)
    delivery.commit()
    return result


def _find_rejected_batches(validated: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each rejected batch with the violation from its first invalid row."""
    invalid_rows = validation.get_invalid_rows(validated)
    valid_batches = anti_join(validated, invalid_rows, "batch_id")
    with_duplicate_flags = validation.mark_later_duplicates(
        valid_batches, validation.unique_keys(spec), "batch_id"
    )
    return (
        invalid_rows.union(validation.get_invalid_rows(with_duplicate_flags))
        .groupBy("batch_id")
        .agg(expr("min_by(struct(rule, column_name), row_id) AS first"))
        .select("batch_id", "first.*")
    )
