"""Score toxicity with a k-nearest-neighbours classifier using TF-IDF cosine similarity.

A few words can make a long text toxic, but with a full vocabulary its topic would dominate the
similarity. Features are therefore limited to words and prefixes associated with the label in the
training data. Cosine similarity ignores how many such words a text contains, yet a single match is
often noise while several are not, so an indicator feature distinguishes the two cases. A block-max
index finds the exact nearest neighbours. Their inverse-distance-weighted votes are calibrated to
probabilities by Platt scaling on leave-one-out votes (Platt, 1999). The model is broadcast, so
scoring needs no shuffle.

Scores depend only on the text, so duplicate rows get the same score and null ids have no effect.
A text with no matching terms, including a null or empty one, has no neighbours and gets the score
for zero votes, which is 0 if there is no training data. Ties between neighbours are broken
deterministically. Empty input produces an empty result. Other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, min_by, when

from tillbook.llm.batches import (
    Words,
    to_list_array,
    extend_hashes,
    positions_within_runs,
    rebatch_by_bytes,
)
from tillbook.llm.block_max import BlockMaxIndex
from tillbook.llm.labelled import sample_examples
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import spread

MAX_EXAMPLES = 30_000
MAX_TERMS = 4_096
N_NEIGHBOURS = 15
MIN_TOXIC_SCORE = 0.5
STEM_LENGTHS = (4, 6)

# Feature selection thresholds: a term's precision for the toxic class, and significance at p = 1e-4.
MIN_PRECISION = 0.5
MIN_LOG_LIKELIHOOD_RATIO = 15.1

# Two indicator features follow the selected terms: one distinct matching word, or more than one.
_COUNT_TERMS = 2

# Added to cosine distances so that an exact match does not dominate the vote.
_MIN_DISTANCE = 0.05
_QUERIES_PER_BLOCK = 512
_SCORES_SCHEMA = (
    "doc_id long, score double, terms array<string>, "
    "neighbours array<struct<doc_id: long, label: int, cosine: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted k-NN model: ``terms``, ``idf`` weights, indexed examples and calibration parameters."""

    terms: pa.Array
    idf: np.ndarray
    index: dict[str, np.ndarray]
    doc_ids: np.ndarray
    labels: np.ndarray
    intercept: float = -np.inf
    slope: float = 0.0

    def nearest(self, vectors: pa.ListArray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each vector's ``k`` nearest neighbours.

        Missing neighbours are padded with index -1 and similarity 0.
        """
        index = BlockMaxIndex(**self.index)
        neighbours = np.full((len(vectors), k), -1)
        similarities = np.zeros((len(vectors), k))
        nonempty_rows = np.flatnonzero(vectors.value_lengths().to_numpy())
        for start in range(0, len(nonempty_rows), _QUERIES_PER_BLOCK):
            block = nonempty_rows[start : start + _QUERIES_PER_BLOCK]
            rows, term_ids, weights = _to_coo(vectors.take(block))
            queries = np.zeros((len(block), len(self.terms) + _COUNT_TERMS))
            queries[rows, term_ids] = weights
            neighbours[block], similarities[block] = index.search(queries, k)
        return neighbours, similarities

    def votes(self, neighbours: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of toxic votes, smoothed by one benign vote of weight 1."""
        weights = np.where(neighbours >= 0, 1 / (1 - similarities + _MIN_DISTANCE), 0)
        toxic_weights = weights * np.append(self.labels, 0)[neighbours]
        return toxic_weights.sum(axis=1) / (weights.sum(axis=1) + 1)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on labelled documents, bounding its size by ``max_examples`` and ``max_terms``."""
    examples = _deduplicate_examples(
        materialize(sample_examples(docs, labels, label, max_examples))
    )
    n_examples, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    term_stats = _select_terms(
        examples, n_toxic / max(n_examples, 1), max_terms
    ).toArrow()
    terms = term_stats["term"].combine_chunks().cast(pa.large_string())
    idf = 1 + np.log((1 + n_examples) / (1 + term_stats["n"].to_numpy()))

    def add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            vectors = tf_idf(batch["text"], terms, idf)
            yield batch.select(["doc_id", "label"]).append_column("vector", vectors)

    schema = "doc_id long, label int, vector array<struct<weight: double, term: long>>"
    vectors = materialize(examples.mapInArrow(add_vectors, schema))
    # Cluster examples by their highest-weighted term to keep most block maxima low.
    indexed = (
        vectors.filter("size(vector) > 0")
        .selectExpr(
            "*", "array_max(slice(vector, 1, size(vector) - 1)).term AS heaviest"
        )
        .toArrow()
        .sort_by([("heaviest", "ascending"), ("doc_id", "ascending")])
    )
    postings = _to_coo(indexed["vector"].combine_chunks())
    index = BlockMaxIndex.build(*postings, len(terms) + _COUNT_TERMS)
    model = ToxicityModel(
        terms,
        idf,
        vars(index),
        indexed["doc_id"].to_numpy(),
        indexed["label"].to_numpy(),
    )
    return _calibrate(model, vectors) if n_examples else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score``, and supporting evidence.

    The evidence is the model ``terms`` found in the text and the ``neighbours`` that voted.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = ToxicityModel(**model_bc.value)
        for batch in rebatch_by_bytes(batches):
            vectors = tf_idf(batch["text"], local_model.terms, local_model.idf)
            neighbours, similarities = local_model.nearest(vectors, N_NEIGHBOURS)
            scores = _sigmoid(
                local_model.intercept
                + local_model.slope * local_model.votes(neighbours, similarities)
            )
            found = neighbours >= 0
            neighbour_structs = pa.StructArray.from_arrays(
                [
                    local_model.doc_ids[neighbours[found]],
                    local_model.labels[neighbours[found]],
                    similarities[found],
                ],
                ["doc_id", "label", "cosine"],
            )
            rows, term_ids, _ = _to_coo(vectors)
            in_vocab = term_ids < len(local_model.terms)
            terms = local_model.terms.take(term_ids[in_vocab]).cast(pa.string())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scores.round(9),
                    "terms": to_list_array(
                        terms, np.bincount(rows[in_vocab], minlength=len(batch))
                    ),
                    "neighbours": to_list_array(neighbour_structs, found.sum(axis=1)),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_partition, _SCORES_SCHEMA
    )


def tf_idf(texts: pa.Array, terms: pa.Array, idf: np.ndarray) -> pa.ListArray:
    """Return a sparse, L2-normalized TF-IDF vector per text as (``weight``, ``term`` index) entries.

    The match-count indicator has the same weight as the L2 norm of all other features.
    """
    words = Words.plain(texts)
    doc_term_keys = []
    is_match = np.zeros(len(words.codes), bool)
    for candidate_terms in _extract_terms(words.vocabulary):
        term_ids = (
            pc.index_in(candidate_terms, terms).fill_null(-1).to_numpy()[words.codes]
        )
        doc_term_keys.append(words.rows[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
        is_match |= term_ids >= 0
    doc_term_keys, counts = np.unique(np.concatenate(doc_term_keys), return_counts=True)
    rows = doc_term_keys >> 32
    term_ids = doc_term_keys & 0xFFFFFFFF
    weights = (1 + np.log(counts)) * idf[term_ids]
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]

    doc_word_keys = np.unique(words.rows[is_match] << 32 | words.codes[is_match])
    matched_rows, n_matches = np.unique(doc_word_keys >> 32, return_counts=True)
    row_ends = np.searchsorted(rows, matched_rows, "right")
    term_ids = np.insert(term_ids, row_ends, len(terms) + (n_matches > 1))
    weights = np.insert(weights, row_ends, 1) / np.sqrt(2)
    entries = pa.StructArray.from_arrays([weights, term_ids], ["weight", "term"])
    return to_list_array(
        entries, np.bincount(np.append(rows, matched_rows), minlength=len(texts))
    )


def _extract_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the lowercased words, then their prefixes ending in ``*`` (null for shorter words)."""
    lowered = pc.utf8_lower(vocabulary)
    yield lowered
    for length in STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(lowered, 0, length)
        stems = pc.utf8_replace_slice(prefixes, length, length, "*")
        yield pc.if_else(pc.greater_equal(pc.utf8_length(lowered), length), stems, None)


def _to_coo(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    weights, term_ids = vectors.flatten().flatten()
    rows = np.repeat(np.arange(len(vectors)), vectors.value_lengths().to_numpy())
    return rows, term_ids.to_numpy(), weights.to_numpy()


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and trigram MinHash signature.

    Otherwise, every word in a duplicated toxic text would appear to predict toxicity.
    """

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = Words.plain(batch["text"])
            hashes = words.hashes()
            positions = positions_within_runs(words.lengths)
            trigrams = hashes
            for lag in (1, 2):
                trigrams = extend_hashes(
                    trigrams, np.roll(hashes, lag) * (positions >= lag)
                )
            min_hashes = np.full(len(batch), np.iinfo(np.int64).max)
            np.minimum.at(min_hashes, words.rows, trigrams.view(np.int64))
            yield batch.append_column("signature", pa.array(min_hashes))

    with_signatures = spread(
        examples.select("doc_id", "label", "text"), "doc_id"
    ).mapInArrow(add_signatures, "doc_id long, label int, text string, signature long")
    first_doc_aggs = [
        F.min("doc_id").alias("doc_id"),
        min_by("text", "doc_id").alias("text"),
    ]
    return materialize(
        with_signatures.groupBy("signature", "label").agg(*first_doc_aggs)
    )


def _select_terms(examples: DataFrame, base_rate: float, max_terms: int) -> DataFrame:
    """Select the top toxic terms by log-likelihood ratio, with their document frequency ``n``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = Words.plain(batch["text"])
            labels = batch["label"].to_numpy()
            for candidate_terms in _extract_terms(words.vocabulary):
                terms = candidate_terms.dictionary_encode(null_encoding="encode")
                doc_term_keys = np.sort(
                    words.rows << 32 | terms.indices.to_numpy()[words.codes]
                )
                doc_term_keys = doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0]
                term_ids = doc_term_keys & 0xFFFFFFFF
                n_terms = len(terms.dictionary)
                yield pa.record_batch(
                    {
                        "term": terms.dictionary.cast(pa.string()),
                        "n": np.bincount(term_ids, minlength=n_terms),
                        "toxic": np.bincount(
                            term_ids[labels[doc_term_keys >> 32] > 0], minlength=n_terms
                        ),
                    }
                ).drop_null()

    def weighted_log_ratio(observed, expected):
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    n, toxic = col("n"), col("toxic")
    llr = 2 * (
        weighted_log_ratio(toxic, n * base_rate)
        + weighted_log_ratio(n - toxic, n * (1 - base_rate))
    )
    return (
        examples.mapInArrow(count_terms, "term string, n long, toxic long")
        .groupBy("term")
        .agg(F.sum(n).alias("n"), F.sum(toxic).alias("toxic"))
        .filter(
            (toxic > n * max(MIN_PRECISION, base_rate))
            & (llr >= MIN_LOG_LIKELIHOOD_RATIO)
        )
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
    )


def _calibrate(model: ToxicityModel, vectors: DataFrame) -> ToxicityModel:
    model_bc = vectors.sparkSession.sparkContext.broadcast(vars(model))

    def compute_leave_one_out_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = ToxicityModel(**model_bc.value)
        for batch in batches:
            neighbours, similarities = local_model.nearest(
                batch["vector"], N_NEIGHBOURS + 1
            )
            is_excluded = (
                np.append(local_model.doc_ids, 0)[neighbours]
                == batch["doc_id"].to_numpy()[:, None]
            )
            is_excluded[:, -1] |= ~is_excluded.any(axis=1)
            votes = local_model.votes(
                np.where(is_excluded, -1, neighbours), similarities
            )
            yield pa.record_batch({"label": batch["label"], "vote": votes})

    table = vectors.mapInArrow(
        compute_leave_one_out_votes, "label int, vote double"
    ).toArrow()
    table = table.sort_by([("vote", "ascending"), ("label", "ascending")])
    intercept, slope = _fit_logistic(
        table["vote"].to_numpy(), table["label"].to_numpy()
    )
    return replace(model, intercept=intercept, slope=slope)


def _fit_logistic(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic intercept and slope with the damped Newton method.

    Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    """
    n_toxic = labels.sum()
    n_benign = len(labels) - labels.sum()
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_benign + 2))
    inputs = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(100):
        fitted = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (fitted * (1 - fitted)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - fitted))
        coefficients += step / max(np.abs(step).max(), 1)
    return coefficients


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))
