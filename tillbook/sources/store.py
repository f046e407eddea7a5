"""Table storage with atomic multi-table commits.

Spark can write one directory atomically, but not several, and overwriting a directory briefly
leaves readers with no data. Each write therefore goes to a new directory, and a versioned commit
file lists the directories that make up each table::

    <location>/_commits/00000002.json
    <location>/orders/v000000-3f2a.../part-....parquet
    <location>/orders/v000001-9c41.../part-....parquet

Writes from a job that stops before committing are invisible to readers. The directory names are not
partition values, so reading ``<location>/orders`` directly fails instead of mixing current and
stale rows. The current paths are logged on each commit and returned by :meth:`TableStore.folders`.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tillbook.functions.cells import quoted
from tillbook.operators.relational import empty_dataframe, union_all
from tillbook.plans.skew import semi_join
from tillbook.sources.csv import LOSSLESS_CSV_OPTIONS
from tillbook.sources.files import Folder

logger = logging.getLogger(__name__)

# Tiered compaction merges this many directories of one tier into one of the next tier, so both the
# directory count and write amplification grow logarithmically with the number of writes.
FOLDERS_PER_MERGE = 8

_FILE_COLUMN = "_file"
_FORMAT_OPTIONS = {"parquet": {}, "csv": LOSSLESS_CSV_OPTIONS}


class ConcurrentCommitError(RuntimeError):
    """Raised when another job committed first, making this job's snapshot stale. Retry the job."""


@dataclass
class _Table:
    schema: dict
    folders: list[str]
    file_format: str = "parquet"
    upsert_key: str | None = None
    # Compaction tier (number of merges) of each directory added since the last overwrite.
    tiers: list[int] = field(default_factory=list)


class TableStore:
    """A snapshot of the tables at ``location`` as of the latest commit, plus this store's writes.

    Attributes:
        progress: Checkpoint metadata saved with each commit so that jobs can resume.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, location)
        self._version = int(
            self._root.last_name("_commits/*.json", "0").removesuffix(".json")
        )
        commit = {"tables": {}, "progress": {}}
        if self._version:
            commit = json.loads(self._root.read_text(_commit_file(self._version)))
        self._tables = {
            name: _Table(**table) for name, table in commit["tables"].items()
        }
        self._written: set[str] = set()
        self.progress = commit["progress"]

    @property
    def location(self) -> str:
        return self._root.location

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's current data directories."""
        return [
            self._root.path(f"{name}/{folder}") for folder in self._tables[name].folders
        ]

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later commits don't affect the returned DataFrame."""
        return self._current(name, self._scan(name, self._tables[name].folders))

    def read_keys(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read the current rows of an upserted table for the keys in ``keys_df``.

        Other keys are filtered out during the scan, so a small batch does not shuffle the table.
        """
        df = self._scan(name, self._tables[name].folders)
        return self._current(
            name, semi_join(df, keys_df, self._tables[name].upsert_key)
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        folders = self._write(name, df, 0, partition_by, file_format)
        self._tables[name] = _Table(df.schema.jsonValue(), folders, file_format)
        return self.read(name)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_col: str, values: Iterable[object]
    ) -> None:
        """Overwrite the partitions for the given date or numeric values of ``partition_col``."""
        values = list(values)
        table = self._tables.setdefault(name, _Table(df.schema.jsonValue(), []))
        replaced_suffixes = tuple(f"/{partition_col}={value}" for value in values)
        retained = [
            folder for folder in table.folders if not folder.endswith(replaced_suffixes)
        ]
        df = df.filter(col(partition_col).isin(values))
        table.folders = retained + self._write(
            name, df, len(retained), [partition_col], table.file_format
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to the table and return the new rows read back from storage."""
        table = self._tables.setdefault(name, _Table(df.schema.jsonValue(), []))
        new_folders = self._write(
            name, df, len(table.folders), partition_by, table.file_format
        )
        table.folders += new_folders
        if not partition_by:
            table.tiers.append(0)
            self._merge_newest(name)
        return self._scan(name, new_folders).drop(_FILE_COLUMN)

    def upsert(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Upsert ``df`` into the table by ``key``. ``df`` must have at most one row per key."""
        self._tables.setdefault(name, _Table(df.schema.jsonValue(), [])).upsert_key = (
            key
        )
        return self.append(name, df)

    def drop(self, name: str) -> None:
        """Remove a table from the metadata without deleting its data files."""
        del self._tables[name]

    def compact(self, name: str) -> None:
        """Compact all of a table's data directories into one."""
        table = self._tables[name]
        if any("/" in folder for folder in table.folders):
            raise ValueError(
                f"{name} is partitioned, and one folder would lose its partitions"
            )
        table.folders = self._write(name, self.read(name), 0, (), table.file_format)
        table.tiers = []

    def commit(self, **progress: object) -> None:
        """Atomically commit all pending writes together with ``progress``."""
        self.progress.update(progress)
        tables = {name: asdict(table) for name, table in self._tables.items()}
        commit_json = json.dumps({"tables": tables, "progress": self.progress})
        try:
            self._root.publish_text(_commit_file(self._version + 1), commit_json)
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.location} changed while the job ran"
            ) from error
        self._version += 1
        logger.info("Committed version %d of %s", self._version, self.location)
        for name in sorted(self._written & self._tables.keys()):
            logger.info("%s is now in %s", name, ", ".join(self.folders(name)))
        self._written.clear()

    def unused_folders(self, name: str) -> list[str]:
        """List superseded or uncommitted directories, safe to delete while no job is running."""
        referenced = {folder.partition("/")[0] for folder in self._tables[name].folders}
        listed = self._root.names(f"{name}/v[0-9]*")
        return [
            self._root.path(f"{name}/{folder}")
            for folder in listed
            if folder not in referenced
        ]

    def _merge_newest(self, name: str) -> None:
        table, n = self._tables[name], FOLDERS_PER_MERGE
        while table.tiers[-n:] == table.tiers[-1:] * n:
            df = self._current(name, self._scan(name, table.folders[-n:]))
            position = len(table.folders) - n
            table.folders[-n:] = self._write(name, df, position, (), table.file_format)
            table.tiers[-n:] = [table.tiers[-1] + 1]

    def _write(
        self,
        name: str,
        df: DataFrame,
        position: int,
        partition_by: Sequence[str],
        file_format: str,
    ) -> list[str]:
        """Write ``df`` to a new directory whose name sorts after those at earlier positions."""
        folder = f"v{position:06d}-{uuid.uuid4().hex}"
        path = self._root.path(f"{name}/{folder}")
        self._written.add(name)
        df.write.save(
            path,
            format=file_format,
            partitionBy=list(partition_by) or None,
            **_FORMAT_OPTIONS[file_format],
        )
        if not partition_by:
            return [folder]
        partitions = self._root.names(f"{name}/{folder}/{partition_by[0]}=*")
        return [f"{folder}/{partition}" for partition in partitions]

    def _current(self, name: str, df: DataFrame) -> DataFrame:
        table = self._tables[name]
        if table.upsert_key and len(table.folders) > 1:
            latest_record = expr(f"max_by(struct(*), {_FILE_COLUMN}) AS newest")
            df = df.groupBy(table.upsert_key).agg(latest_record).select("newest.*")
        return df.selectExpr(*map(quoted, StructType.fromJson(table.schema).names))

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        if not folders:
            return empty_dataframe(self.spark, schema)
        scans = []
        # Partition discovery supports one base path per scan. Unpartitioned writes share a scan.
        for base_dir, group in groupby(
            folders, lambda folder: folder.rpartition("/")[0]
        ):
            base_options = (
                {"basePath": self._root.path(f"{name}/{base_dir}")} if base_dir else {}
            )
            paths = [self._root.path(f"{name}/{folder}") for folder in group]
            options = _FORMAT_OPTIONS[table.file_format] | base_options
            scans.append(
                self.spark.read.load(paths, table.file_format, schema, **options)
            )
        df = union_all(scans)
        return (
            df.withColumn(_FILE_COLUMN, col("_metadata.file_path"))
            if table.upsert_key
            else df
        )


def _commit_file(version: int) -> str:
    return f"_commits/{version:08d}.json"
