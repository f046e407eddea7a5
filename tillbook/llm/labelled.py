"""Train/test splitting and sampling of labelled examples for classifiers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tillbook.llm.expressions import WHITESPACE_TOKEN_PATTERN
from tillbook.llm.tables import load_table
from tillbook.llm.verdicts import MAX_BROADCAST_ROWS

N_FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the held-out test fold (20% of ids)."""
    return crc32(col(id_col).cast("string").cast("binary")) % N_FOLDS == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training labels, excluding the held-out fold."""
    return load_table(spark, data_dir, "labels").filter(~is_held_out())


def sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a binary ``label`` for at most ``max_examples`` documents.

    Sampling uses a hash of the id, so it is deterministic. Null labels, null ids and texts without
    words are dropped. Rows are deduplicated by id, keeping the maximum label and minimum text.
    """
    if not 0 < max_examples <= MAX_BROADCAST_ROWS:
        raise ValueError(f"max_examples must be from 1 to {MAX_BROADCAST_ROWS}")
    sampled_labels = (
        labels.select(
            "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select(col("doc_id").cast("long"), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .filter(col("text").rlike(WHITESPACE_TOKEN_PATTERN))
    )
