"""Read and write Simple-8b compressed token ids, sorted by ascending ``doc_id``.

A token dataset is a directory with two tables. Both are written by Spark, so any file system is
supported and task retries do not produce duplicate output:

``segments``
    One file per range partition, identified by ``part``. Each row holds consecutive, complete
    documents: their ``doc_ids`` and ``lengths``, the ``offset`` of their first token within the
    partition, the little-endian Simple-8b ``words``, and the ``block_offsets`` into those words.
``parts``
    The global ``start`` offset of each ``part`` in the token stream. This table is written last,
    so it also marks the dataset as complete.

A null or empty text is encoded as the end-of-document token alone. Duplicate rows are preserved.
Null document ids sort first, and ties on ``doc_id`` are broken by text hash. Empty input produces
a readable, empty dataset. Other columns are not written.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm import simple8b
from tillbook.llm.batches import to_list_array, offsets, rebatch_by_bytes
from tillbook.llm.tokenizing import TextEncoder
from tillbook.operators.running import running_total
from tillbook.plans.lineage import new_checkpoint_path

TOKENIZER_NAME = "byte_bpe_50k.json"

_SEGMENTS_SCHEMA = (
    "part long, offset long, doc_ids array<long>, lengths array<long>, "
    "block_offsets array<long>, words binary"
)
_N_TOKENS = "aggregate(lengths, 0L, (total, n) -> total + n)"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    special_as_text: bool = False,
) -> None:
    """Tokenize each document, append ``end_id``, and write a new token dataset to ``path``.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file. Only required on the driver.
        special_as_text: Encode special token strings as plain text instead of their special ids.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(
        {"json": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Store the encoder on the worker's broadcast value to reuse its cache across tasks.
        worker_state, offset = tokenizer_bc.value, 0
        if "encoder" not in worker_state:
            worker_state["encoder"] = TextEncoder(worker_state["json"], special_as_text)
        for batch in rebatch_by_bytes(batches):
            token_ids, doc_offsets = worker_state["encoder"].encode(batch["text"])
            token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
            words, block_offsets = simple8b.encode(token_ids)
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "offset": [offset],
                    "doc_ids": to_list_array(batch["doc_id"], [len(batch)]),
                    "lengths": [np.diff(doc_offsets).astype(np.int64) + 1],
                    "block_offsets": [block_offsets],
                    "words": [words.astype("<u8").tobytes()],
                }
            )
            offset += len(token_ids)

    sort_keys = ["doc_id", xxhash64("text")]
    (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(
            int(spark.conf.get("spark.sql.shuffle.partitions")), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, _SEGMENTS_SCHEMA)
        .write.option("parquet.enable.dictionary", False)
        # Rows are megabytes each, so the writer must check its buffer size after every row.
        .option("parquet.page.size.row.check.min", 1)
        .option("parquet.block.size", 16 << 20)
        .option("parquet.column.statistics.enabled#words", False)
        .parquet(f"{path}/segments", compression="none")
    )
    n_tokens = expr(f"sum({_N_TOKENS}) AS n_tokens")
    partition_sizes = _read_segments(spark, path).groupBy("part").agg(n_tokens)
    running_total(partition_sizes, "n_tokens", ["part"], "end").selectExpr(
        "part", "end - n_tokens AS start"
    ).repartition(1).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode a token dataset without a shuffle.

    Returns:
        One row per document with ``doc_id``, its global ``start`` offset, ``n_tokens`` (including
        the end-of-document token), and ``ids`` as little-endian uint32 bytes that can be loaded
        with ``numpy.frombuffer``.
    """
    segments = _read_segments_with_start(spark, path).select(
        "start", "doc_ids", "lengths", "words"
    )
    return segments.mapInArrow(
        _decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens in ``[start, end)`` as one row of ``start`` and ``ids`` per segment.

    Only partitions that overlap the range are read, and only overlapping blocks are decoded.
    """

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_pylist()):
            slice_start = max(start, segment["start"])
            slice_end = min(end, segment["end"])
            token_ids = simple8b.decode_range(
                np.frombuffer(segment["words"], "<u8"),
                segment["block_offsets"],
                slice_start - segment["start"],
                slice_end - segment["start"],
            )
            yield pa.record_batch(
                {"start": [slice_start], "ids": [token_ids.astype("<u4").tobytes()]}
            )

    def find_partition(position: int) -> Column:
        return zeroifnull(F.max(when(col("start") <= position, col("part"))))

    first_part, last_part = (
        _read_parts(spark, path)
        .agg(find_partition(start), find_partition(end - 1))
        .first()
    )
    return (
        _read_segments_with_start(spark, path)
        .filter(col("part").between(first_part, last_part))
        .selectExpr("start", f"start + {_N_TOKENS} AS end", "block_offsets", "words")
        .filter((col("start") < end) & (col("end") > start))
        .mapInArrow(slice_segments, "start long, ids binary")
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write a token dataset and read back each document's offset, token count and checksum.

    Args:
        output_dir: Defaults to a new directory under ``spark.checkpoint.dir``.
        tokenizer_file: Defaults to the byte-level BPE tokenizer in ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    path = output_dir or new_checkpoint_path(spark, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_tokens(docs, path, tokenizer_file)
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("part long, start long").parquet(f"{path}/parts")


def _read_segments_with_start(spark: SparkSession, path: str) -> DataFrame:
    # The parts table has one row per write task, so it is small enough to broadcast.
    joined = _read_segments(spark, path).join(
        broadcast(_read_parts(spark, path)), "part"
    )
    return joined.withColumn("start", col("start") + col("offset"))


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, words in zip(*batch.columns):
            token_ids = simple8b.decode(np.frombuffer(words.as_buffer(), "<u8"), "<u4")
            doc_offsets = offsets(lengths.values.to_numpy())
            buffers = [
                None,
                pa.py_buffer((doc_offsets * 4).astype(np.int32)),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + doc_offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )
