"""Quality scoring with a k-nearest-neighbours classifier over latent semantic analysis embeddings.

Each word yields three terms: the word itself, its word shape (character classes), and the distance
to its previous occurrence. Terms are hashed, weighted by TF-IDF, and projected onto the leading
singular vectors of the training examples. The example embeddings are broadcast, and documents are
compared with all of them in blocks (brute-force search). Scoring and filtering require no shuffle.

Scores depend only on the text, so duplicate rows get the same score and null ids have no effect.
Null texts and texts without words score 0. If no example is similar, or the training set is empty,
the score falls back to the smoothed prior of label 1. All examples tied with the k-th neighbour are
included in the vote. Empty input produces an empty result. Other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillbook.llm.batches import (
    Words,
    bytes_to_texts,
    hash_strings,
    rebatch_by_bytes,
    texts_to_bytes,
)
from tillbook.llm.labelled import sample_examples
from tillbook.plans.lineage import materialize_counted

MAX_EXAMPLES = 10_000
DIMENSIONS = 48
N_NEIGHBOURS = 15
MIN_SCORE = 0.3

_WORD_TERMS = 512
_SHAPE_TERMS = 248
_GAP_TERMS = 8
_N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _GAP_TERMS
_SHAPE_PATTERNS = (
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{Lt}\p{M}]+", "a"),
    (r"\p{N}+", "0"),
)
_ASCII_SHAPE_TABLE = bytes.maketrans(
    (ascii_letters + digits).encode(), b"a" * 26 + b"A" * 26 + b"0" * 10
)

# Number of partitions used for fitting. Each task returns one term-by-term matrix to the driver.
_FITTING_TASKS = 8
_PRODUCTS_PER_BLOCK = 1 << 20
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ``idf`` weights, latent ``axes``, and training ``vectors`` and ``labels``."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a unit vector, or as a zero vector if it has no words."""
        return _embed(texts, self.idf, self.axes)

    def vote(self, queries: np.ndarray, neighbours: int = N_NEIGHBOURS) -> np.ndarray:
        """Average the labels of each query's nearest neighbours, weighted by cosine similarity."""
        scores = np.where(
            queries.any(axis=1), (self.labels.sum() + 1) / (len(self.labels) + 2), 0
        )
        if not len(self.labels):
            return scores
        kth_index = -min(neighbours, len(self.labels))
        block_size = max(_PRODUCTS_PER_BLOCK // len(self.labels), 1)
        for start in range(0, len(queries), block_size):
            similarities = queries[start : start + block_size] @ self.vectors.T
            kth_similarity = np.partition(similarities, kth_index, axis=1)[
                :, [kth_index]
            ]
            cutoff = np.maximum(kth_similarity - _EPSILON, _EPSILON)
            rows, examples = np.divmod(
                np.flatnonzero(similarities >= cutoff), len(self.labels)
            )
            weights = similarities[rows, examples]
            positive_votes = np.bincount(
                rows, weights * self.labels[examples], len(similarities)
            )
            votes = np.bincount(rows, weights, len(similarities))
            np.divide(
                positive_votes,
                votes,
                out=scores[start : start + block_size],
                where=votes > 0,
            )
        return scores.round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` labelled documents, which bounds its size."""
    examples, n_examples = materialize_counted(
        sample_examples(docs, labels, label, max_examples)
    )
    examples = examples.repartition(_FITTING_TASKS)

    def sum_over_batches(batch_fn, shape: tuple[int, ...]) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                (batch_fn(batch["text"]) for batch in rebatch_by_bytes(batches)),
                np.zeros(shape),
            )
            yield pa.record_batch({"total": [total.tobytes()]})

        totals = examples.mapInArrow(sum_partition, "total binary").toArrow()["total"]
        return sum(
            (np.frombuffer(t.as_buffer()).reshape(shape) for t in totals),
            np.zeros(shape),
        )

    def compute_gram_matrix(texts: pa.Array) -> np.ndarray:
        features = _tf_idf(texts, idf)
        return features.T @ features

    doc_freqs = sum_over_batches(
        lambda texts: np.count_nonzero(_count_terms(texts), axis=0), (_N_TERMS,)
    )
    idf = 1 + np.log((1 + n_examples) / (1 + doc_freqs))
    axes = (
        np.linalg.eigh(sum_over_batches(compute_gram_matrix, (_N_TERMS, _N_TERMS)))
        .eigenvectors[:, -dimensions:]
        .copy()
    )

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            vectors = list(_embed(batch["text"], idf, axes))
            yield batch.select(["doc_id", "label"]).append_column(
                "vector", pa.array(vectors)
            )

    embeddings = examples.mapInArrow(
        embed_batches, "doc_id long, label int, vector array<double>"
    )
    table = embeddings.toArrow().sort_by("doc_id")
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(-1, axes.shape[1])
    return QualityModel(idf, axes, vectors, table["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = N_NEIGHBOURS
) -> DataFrame:
    """Return the ``doc_id`` and a quality ``score`` between 0 and 1 for each row."""
    return docs.select(
        col("doc_id").cast("long"), _score(docs, model, neighbours).alias("score")
    )


def remove_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents scoring at least ``min_score``, unchanged and without a shuffle."""
    return docs.filter(_score(docs, model, N_NEIGHBOURS) >= min_score)


def _score(docs: DataFrame, model: QualityModel, neighbours: int) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = QualityModel(**broadcast_model.value)
        for batch in rebatch_by_bytes(
            pa.record_batch({"text": chunk}) for chunk in texts
        ):
            yield pa.array(
                local_model.vote(local_model.embed(batch["text"]), neighbours)
            )

    return score(docs["text"])


def _count_terms(texts: pa.Array) -> np.ndarray:
    words = Words.spaced(texts, keep_case=True)
    shape_terms = _shape_hashes(words.vocabulary) % _SHAPE_TERMS
    word_terms = hash_strings(pc.utf8_lower(words.vocabulary)) % _WORD_TERMS
    terms = (
        word_terms.astype(np.int64)[words.codes],
        shape_terms.astype(np.int64)[words.codes] + _WORD_TERMS,
        _repeat_distance_terms(words) + _WORD_TERMS + _SHAPE_TERMS,
    )
    flat_indices = np.concatenate([words.rows * _N_TERMS + term for term in terms])
    return np.bincount(flat_indices, minlength=len(texts) * _N_TERMS).reshape(
        -1, _N_TERMS
    )


def _shape_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Hash word shapes, deduplicating by ASCII shape first so the slower regexes see few values."""
    data, bounds = texts_to_bytes(vocabulary)
    ascii_shapes = bytes_to_texts(
        data.tobytes().translate(_ASCII_SHAPE_TABLE), bounds
    ).dictionary_encode()
    shapes = ascii_shapes.dictionary
    for pattern, symbol in _SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    return hash_strings(shapes)[ascii_shapes.indices.to_numpy()]


def _repeat_distance_terms(words: Words) -> np.ndarray:
    """Bucket words by 1 + log2(distance to the previous occurrence in the text), or 0 if none."""
    order = (
        np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
        & 0xFFFFFFFF
    )
    prev, curr = order[:-1], order[1:]
    is_repeat = (words.codes[prev] == words.codes[curr]) & (
        words.rows[prev] == words.rows[curr]
    )
    terms = np.zeros(len(order), np.int64)
    terms[curr[is_repeat]] = np.minimum(
        np.frexp((curr - prev)[is_repeat])[1], _GAP_TERMS - 1
    )
    return terms


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    weights = np.sqrt(_count_terms(texts))
    weights *= idf
    return _normalize(weights)


def _embed(texts: pa.Array, idf: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return _normalize(_tf_idf(texts, idf) @ axes)


def _normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.divide(vectors, norms, out=vectors, where=norms > 0)
