"""Apply input data deliveries to the shop database exactly once."""

import hashlib
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.relational import union_all
from tillbook.plans.lineage import new_checkpoint_path
from tillbook.sources.shop import Shop
from tillbook.sources.tables import load_table

_UNFINISHED = "unfinished_delivery"


class UnfinishedDeliveryError(RuntimeError):
    """Raised when another delivery is only partially applied.

    That delivery must finish first because it depends on the keys and stock allocated to it.
    """


class Delivery:
    """An idempotent change to a shop database, with its audit logs.

    The label is an idempotency key, committed atomically with the change. A job skips the change
    if its label is already committed, which makes every job safe to rerun.
    """

    def __init__(self, shop: Shop, label: str):
        unfinished_label = shop.progress.get(_UNFINISHED)
        if unfinished_label not in (None, label):
            raise UnfinishedDeliveryError(
                f"{unfinished_label} must be finished before {label}"
            )
        self.shop = shop
        self.label = label

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        job_name: str,
        data_dir: str,
        database_dir: str | None,
        *input_names: str,
        delivery_id: str | None = None,
    ) -> Self:
        """Open a delivery for the named input tables in ``data_dir``.

        Args:
            database_dir: Target database path. Defaults to a new database in the shared
                directory. Missing tables are initialized from the export in ``data_dir``.
            delivery_id: Unique delivery identifier. Defaults to a checksum of the input rows, so
                the same data is recognized even if copied, reordered or split into different files.
        """
        shop = Shop(
            spark,
            database_dir or new_checkpoint_path(spark, "shop"),
            export_dir=data_dir,
        )
        if not database_dir:
            # A database created for this run receives only one delivery, so skip the checksum.
            return cls(shop, job_name)
        identifier = delivery_id or _compute_checksum(
            [load_table(spark, data_dir, name) for name in input_names]
        )
        return cls(
            shop, f"{job_name}-{hashlib.sha256(identifier.encode()).hexdigest()[:16]}"
        )

    @classmethod
    def unfinished(cls, shop: Shop) -> Self | None:
        """Return the partially applied delivery, if any."""
        label = shop.progress.get(_UNFINISHED)
        return cls(shop, label) if label else None

    @property
    def applied(self) -> bool:
        """Whether the delivery has been fully or partially committed."""
        return self.label in self.shop.progress

    @property
    def state(self) -> dict:
        """The metadata saved with this delivery's commits."""
        return self.shop.progress.get(self.label, {})

    def write_log(self, name: str, df: DataFrame) -> DataFrame:
        """Write an audit log (e.g. rejected rows) with the change and return the persisted rows."""
        return self.shop.replace(f"logs/{self.label}/{name}", df)

    def log(self, name: str) -> DataFrame:
        return self.shop.read(f"logs/{self.label}/{name}")

    def commit(self, finished: bool = True, **state: object) -> None:
        """Commit pending writes. Other deliveries are rejected until this one is ``finished``."""
        unfinished_label = None if finished else self.label
        self.shop.commit(
            **{self.label: self.state | state, _UNFINISHED: unfinished_label}
        )


def _compute_checksum(tables: list[DataFrame]) -> str:
    """Compute a checksum from the row count and the sum of row hashes.

    Each hash includes the row's JSON to distinguish which columns are null.
    """
    row_hash = "xxhash64(struct(*), to_json(struct(*))) AS hash"
    hashes = union_all(table.selectExpr(row_hash) for table in tables)
    return hashes.selectExpr(
        "concat(count(*), ' ', zeroifnull(sum(hash::decimal(20))))"
    ).first()[0]
