"""Durable checkpoints of intermediate results in a directory shared across the cluster."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Where it is unset, a local session gets a temporary folder. A cluster does not, because its
    machines would each see a different one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/tillbook-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Checkpoint ``rows`` to Parquet and return a DataFrame that reads the files.

    This truncates the lineage, and the result survives executor loss. It also gives Spark accurate
    size statistics for deciding whether to broadcast the result.

    Args:
        spark: The session used to read the files. Defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    path = new_checkpoint_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, read from the Parquet footers."""
    materialized = materialize(rows)
    return materialized, materialized.count()


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` so joins and grouping on it avoid a shuffle.

    Each task writes one file per bucket it has rows for, so input partitions should hold few keys.
    """
    spark = rows.sparkSession
    table_name = f"tillbook_step_{uuid.uuid4().hex}"
    rows.write.bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), key
    ).saveAsTable(
        table_name,
        format="parquet",
        path=new_checkpoint_path(spark, "step"),
        compression="zstd",
    )
    materialized = spark.table(table_name)
    # Safe to drop: the plan retains the bucket spec, and an external table's files are not deleted.
    spark.sql(f"DROP TABLE {table_name}")
    return materialized
