"""Arrow and NumPy helpers for processing text batches within a task."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Keep batches small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
).lower()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Cap Arrow batches at ``SLICE_BYTES``, rather than tens of MB, for actions in this context."""
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting a batch as soon as its ``text`` size reaches ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        byte_offsets = offsets(np.maximum(sizes, _ROW_BYTES))
        start = 0
        while start < len(batch):
            end = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            buffered.append(batch.slice(start, end - start))
            remaining_bytes -= byte_offsets[end] - byte_offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
                # Arrow would otherwise retain freed memory while the JVM may be at peak usage.
                pa.default_memory_pool().release_unused()
    if buffered:
        yield pa.concat_batches(buffered)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run."""
    run_offsets = offsets(lengths)
    return np.arange(run_offsets[-1]) - np.repeat(run_offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets(lengths).astype(np.int32), values)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, byte_offsets, data = texts.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def bytes_to_texts(data: np.ndarray | bytes, byte_offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of :func:`texts_to_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, *map(pa.py_buffer, (byte_offsets, data))
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each word sequence hash by one word, using SplitMix64 mixing."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed += word_hashes
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in order, with A-Z lowercased by default.

    Attributes:
        vocabulary: The distinct words, so that string operations run once per distinct word.
        codes: The vocabulary index of each word.
        rows: The index of the text that each word belongs to.
        lengths: The word count of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray

    @classmethod
    def spaced(cls, texts: pa.Array, keep_case: bool = False) -> "Words":
        """Tokenize on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(
            texts if keep_case else pc.ascii_lower(texts)
        )
        tokens = token_lists.flatten()
        is_word = pc.not_equal(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        rows = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        lengths = np.bincount(rows, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows, lengths)

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenize into runs of ASCII alphanumeric and non-ASCII characters."""
        data, byte_offsets = texts_to_bytes(texts)
        return cls.spaced(
            bytes_to_texts(
                data.tobytes().translate(_NORMALIZATION_TABLE), byte_offsets
            ),
            keep_case=True,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.codes]
