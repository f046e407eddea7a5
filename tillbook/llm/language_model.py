"""Leave-one-out document scoring with a stupid-backoff language model (Brants et al., 2007).

A word's score is the relative frequency of the longest n-gram ending in it that occurs in *other*
documents, times 0.4 for each word of context dropped. The document's own counts must be excluded:
otherwise every n-gram would match, and gibberish would score best. Counts can also come from a
trusted corpus instead, to measure how closely each document resembles that corpus.

The plan is a join between exploded n-grams and their count table, followed by a sum per document:

1. Each chunk of documents explodes, counts and hash-partitions its n-grams.
2. Each partition aggregates these requests into its part of the count table and joins the totals
   back to them.
3. Each chunk receives the total counts of its n-grams and sums the scores per document.

All n-grams from one chunk to one partition are shuffled as a single row of compressed columns, at
under six bytes each, and their counts are returned in the same order without keys. A chunk sends
each distinct n-gram once, regardless of its frequency. N-grams are identified by 64-bit hashes and
are never pruned. When there are so many partitions that each row would hold few n-grams, tree
aggregation is used: intermediate relays merge the rows of many chunks and repartition them.

Words are runs of letters and digits, with A to Z lower-cased. Context does not cross documents. A
word that occurs in no other document scores 0.4 / (their total word count + 1). A text without
words, including null, has a log score of 0 and null perplexity. Each row is a document, including
duplicates and rows with a null id, so duplicates raise each other's scores. Empty input produces an
empty result. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, lit, pmod, try_divide, xxhash64

from tillbook.llm.batches import (
    Words,
    extend_hashes,
    offsets,
    positions_within_runs,
    rebatch_by_bytes,
)
from tillbook.plans.lineage import materialize_bucketed

ORDER = 3
BACKOFF = 0.4

# Task memory usage and the partition size of the count table both scale with this value.
CHUNK_BYTES = 8 << 20

# Maximum output partitions per sender. One relay level supports 35 TB, and two support 70 PB.
MAX_FAN_OUT = 2048

_RESPONSE_SCHEMA = "sender long, n long, partition long, counts binary"
_REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, keys binary"
_SCORES_SCHEMA = "doc_id long, n_words long, n_unknown long, log_score double"


def backoff_scores(
    docs: DataFrame,
    order: int = ORDER,
    backoff: float = BACKOFF,
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Score each document using n-grams of up to ``order`` words from all other documents.

    Args:
        trusted: Reference corpus whose ``text`` supplies the counts instead of the other
            documents. If it contains no words, every word is unknown.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, ``n_unknown`` (out-of-vocabulary
        words), ``log_score`` (sum of natural logs) and ``perplexity`` (lower is more predictable).
    """
    is_counted = trusted is None
    chunks, n_chunks = _materialize_chunks(
        docs.select(col("doc_id").cast("long"), "text")
    )
    if trusted is not None:
        trusted, n_trusted_chunks = _materialize_chunks(trusted.select("text"))
        n_chunks += n_trusted_chunks
    n_levels = next(levels for levels in count(1) if MAX_FAN_OUT**levels >= n_chunks)
    fan_out = math.ceil(n_chunks ** (1 / n_levels))
    widths = [
        (2**63 // fan_out**n_levels + 1) * fan_out**level for level in range(n_levels)
    ][::-1]

    requests = _build_count_requests(chunks, order, widths[0], is_counted)
    if trusted is not None:
        # Negative sender ids contribute to the counts, but their responses are discarded.
        trusted_requests = _build_count_requests(
            trusted, order, widths[0], is_counted=True
        )
        requests = requests.union(
            trusted_requests.withColumn("sender", -1 - col("sender"))
        )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        return _score(chunk, responses, order, backoff, is_counted)

    return (
        _realias_columns(chunks)
        .groupBy("chunk")
        .cogroup(
            _resolve_count_requests(requests, fan_out, widths[1:])
            .filter("sender >= 0")
            .groupBy("sender")
        )
        .applyInArrow(score_chunk, _SCORES_SCHEMA)
        .withColumn("perplexity", exp(-try_divide("log_score", "n_words")))
    )


def _materialize_chunks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows bucketed by ``chunk`` and return them with the chunk count (at least 1)."""
    with_chunk_ids = texts.mapInArrow(
        _assign_chunk_ids, f"{texts.schema.toDDL()}, chunk long"
    )
    chunks = materialize_bucketed(with_chunk_ids, "chunk")
    return chunks, max(chunks.select("chunk").distinct().count(), 1)


def _build_count_requests(
    chunks: DataFrame, order: int, width: int, is_counted: bool
) -> DataFrame:
    return (
        chunks.select("chunk", "text")
        .groupBy("chunk")
        .applyInArrow(
            lambda chunk: _explode_ngrams(chunk, order, width, is_counted),
            _REQUEST_SCHEMA,
        )
    )


def _resolve_count_requests(
    requests: DataFrame, fan_out: int, remaining_widths: list[int]
) -> DataFrame:
    """Replace each request's local counts with corpus-wide totals."""
    if not remaining_widths:
        return requests.groupBy("n", "partition").applyInArrow(
            lambda rows: _lookup_counts(rows), _RESPONSE_SCHEMA
        )

    def merge_and_repartition(rows: pa.Table) -> pa.Table:
        keys, counts, _ = _build_count_table(rows)
        return _partition_keys(
            rows["relay"][0].as_py(),
            rows["n"][0].as_py(),
            keys,
            counts,
            remaining_widths[0],
        )

    n_relays = fan_out ** len(remaining_widths)
    relayed = requests.withColumn("relay", pmod(xxhash64("sender"), lit(n_relays)))
    group_cols = ["relay", "n", "partition"]
    merged = relayed.groupBy(group_cols).applyInArrow(
        merge_and_repartition, _REQUEST_SCHEMA
    )
    totals = _resolve_count_requests(merged, fan_out, remaining_widths[1:]).withColumn(
        "origin", expr(f"partition DIV {fan_out}")
    )
    return (
        _realias_columns(relayed)
        .groupBy(group_cols)
        .cogroup(totals.groupBy("sender", "n", "origin"))
        .applyInArrow(
            lambda rows, responses: _lookup_counts(rows, _gather_counts(responses)),
            _RESPONSE_SCHEMA,
        )
    )


def _realias_columns(df: DataFrame) -> DataFrame:
    """Re-alias all columns to avoid ambiguous references when cogroup inputs share lineage."""
    return df.select(*(col(name).alias(name) for name in df.columns))


def _assign_chunk_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, batch in enumerate(
        rebatch_by_bytes(batches, CHUNK_BYTES), first_chunk_id
    ):
        yield batch.append_column("chunk", pa.repeat(chunk_id, len(batch)))


def _iter_ngrams(
    words: Words, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield n, a mask of n-gram end positions and the n-gram keys, for n from 0 to ``order``.

    The empty n-gram ends at every word, so its count is the number of words.
    """
    hashes = words.hashes()
    positions = positions_within_runs(words.lengths).astype(np.int32)
    keys = np.zeros(len(hashes), np.uint64)
    for n in range(order + 1):
        end_mask = positions >= n - 1
        yield n, end_mask, keys[end_mask]
        keys = extend_hashes(np.roll(keys, 1), hashes)


def _explode_ngrams(
    chunk: pa.Table, order: int, width: int, is_counted: bool
) -> pa.Table:
    """Build requests for the chunk's distinct n-grams, with zero counts unless ``is_counted``."""
    sender = chunk["chunk"][0].as_py()
    words = Words.plain(chunk["text"].combine_chunks())

    def build_requests(n: int, keys: np.ndarray) -> pa.Table:
        unique_keys, counts = np.unique(keys, return_counts=True)
        return _partition_keys(
            sender,
            n,
            unique_keys,
            counts if is_counted else np.zeros_like(counts),
            width,
        )

    return pa.concat_tables(
        build_requests(n, keys) for n, _, keys in _iter_ngrams(words, order)
    )


def _partition_keys(
    sender: int, n: int, keys: np.ndarray, counts: np.ndarray, width: int
) -> pa.Table:
    """Pack sorted keys into one row per partition, with counts and delta-encoded keys."""
    partitions = ((keys >> np.uint64(1)) // np.uint64(width)).astype(np.int64)
    bounds = [*np.flatnonzero(np.diff(partitions, prepend=-1)), len(keys)]
    compressor = zstandard.ZstdCompressor(level=1)
    rows = []
    for start, end in pairwise(bounds):
        deltas = np.diff(keys[start:end], prepend=np.uint64(0))
        compressed = _compress_integers(
            counts[start:end], compressor
        ), _compress_integers(deltas, compressor)
        rows.append((sender, n, partitions[start], *compressed))
    fields = dict.fromkeys(["sender", "n", "partition"], pa.int64())
    fields |= dict.fromkeys(["counts", "keys"], pa.binary())
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))


def _build_count_table(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a partition's sorted keys, their summed counts and each request's key indices."""
    decompressor = zstandard.ZstdDecompressor()
    keys_by_request = [
        np.cumsum(_decompress_integers(blob, decompressor)) for blob in requests["keys"]
    ]
    keys, key_indices = np.unique(np.concatenate(keys_by_request), return_inverse=True)
    counts = np.concatenate(
        [_decompress_integers(blob, decompressor) for blob in requests["counts"]]
    )
    bounds = offsets([len(request_keys) for request_keys in keys_by_request])
    return keys, np.bincount(key_indices, counts), np.split(key_indices, bounds[1:-1])


def _lookup_counts(requests: pa.Table, totals: np.ndarray | None = None) -> pa.Table:
    """Look up requested keys in the requests' own count table, or in ``totals`` at a relay."""
    _, counts, indices_by_request = _build_count_table(requests)
    totals, compressor = counts if totals is None else totals, zstandard.ZstdCompressor(
        level=1
    )
    compressed = pa.array(
        [
            _compress_integers(totals[indices], compressor)
            for indices in indices_by_request
        ]
    )
    return requests.select(["sender", "n", "partition"]).append_column(
        "counts", compressed
    )


def _gather_counts(responses: pa.Table) -> np.ndarray:
    """Concatenate the counts returned to one sender, in sorted key order."""
    decompressor = zstandard.ZstdDecompressor()
    blobs = responses.sort_by("partition")["counts"]
    return np.concatenate(
        [[], *(_decompress_integers(blob, decompressor) for blob in blobs)]
    )


def _score(
    chunk: pa.Table, responses: pa.Table, order: int, backoff: float, is_counted: bool
) -> pa.Table:
    words = Words.plain(chunk["text"].combine_chunks())
    for n, end_mask, keys in _iter_ngrams(words, order):
        totals = _gather_counts(responses.filter(responses["n"].to_numpy() == n))
        counts = np.zeros(len(end_mask))
        counts[end_mask] = _leave_one_out_counts(
            keys, words.rows[end_mask], totals, is_counted
        )
        if n == 0:
            scores, context_counts = 1 / (counts + 1), counts
            continue
        scores[end_mask] *= backoff
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        context_counts = np.roll(counts, 1)
        if n == 1:
            n_unknown = np.bincount(words.rows[counts == 0], minlength=len(chunk))
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_words": words.lengths,
            "n_unknown": n_unknown,
            "log_score": np.bincount(words.rows, np.log(scores), len(chunk)).astype(
                float
            ),
        }
    )


def _leave_one_out_counts(
    keys: np.ndarray, doc_indices: np.ndarray, totals: np.ndarray, is_counted: bool
) -> np.ndarray:
    """Return each occurrence's count excluding its own document, given totals sorted by key."""
    key_indices = np.unique(keys, return_inverse=True)[1]
    if not is_counted:
        return totals[key_indices]
    counts = totals[key_indices] - 1
    repeated = np.flatnonzero(np.bincount(key_indices)[key_indices] > 1)
    _, pair_indices, in_doc_counts = np.unique(
        doc_indices[repeated] << 32 | key_indices[repeated],
        return_inverse=True,
        return_counts=True,
    )
    counts[repeated] -= in_doc_counts[pair_indices] - 1
    return counts


def _compress_integers(
    values: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress 64-bit integers one byte plane at a time, since the high bytes are mostly zero."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    stream = compressor.compressobj(planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def _decompress_integers(
    blob: pa.BinaryScalar, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    planes = np.frombuffer(decompressor.decompress(blob.as_py()), np.uint8).reshape(
        8, -1
    )
    return planes.T.copy().view("<u8").ravel()
