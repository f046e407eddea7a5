"""Streaming sinks with exactly-once semantics across restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.operators.relational import empty_dataframe
from tillbook.plans.lineage import materialize
from tillbook.sources.store import TableStore

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class FolderStream:
    """A stream that appends its rows to the Parquet directory ``<location>/<name>``."""

    rows: DataFrame
    location: str
    name: str

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or ``availableNow``."""
        writer = self.rows.writeStream.format("parquet").option("path", self._folder)
        return _start_query(
            self.rows.sparkSession, writer, self.location, self.name, trigger_interval
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return all rows written so far."""
        self.start().awaitTermination()
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            self._folder
        )

    @property
    def _folder(self) -> str:
        return f"{self.location}/{self.name}"


@dataclass(frozen=True)
class TableStream:
    """A stream that writes each micro-batch exactly once to tables at ``location`` via ``apply``.

    Spark replays a micro-batch if the query stopped before checkpointing its completion. The batch
    ID is committed atomically with the writes, so replays are detected and skipped.
    """

    rows: DataFrame
    location: str
    name: str
    apply: Callable[[TableStore, DataFrame], None]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or ``availableNow``."""
        writer = self.rows.writeStream.outputMode("update").foreachBatch(self._commit)
        return _start_query(
            self.rows.sparkSession, writer, self.location, self.name, trigger_interval
        )

    def catch_up(self) -> TableStore:
        """Process all available input and return the store, ensuring all output tables exist."""
        spark = self.rows.sparkSession
        self.start().awaitTermination()
        if self.name not in TableStore(spark, self.location).progress:
            self._commit(empty_dataframe(spark, self.rows.schema), -1)
        return TableStore(spark, self.location)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.rows.sparkSession
        # Materialize so that stateful operators run to completion exactly once, even on a replay.
        materialized_df = materialize(batch_df, spark)
        store = TableStore(spark, self.location)
        if self.name not in store.progress or batch_id > store.progress[self.name]:
            self.apply(store, materialized_df)
            store.commit(**{self.name: batch_id})


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    location: str,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query. State is unbounded, so default to RocksDB instead of the heap."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{location}/_streams/{name}"
    )
    if spark.conf.get(_STATE_STORE_SETTING, None):
        return writer.start()
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
