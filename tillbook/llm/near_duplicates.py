"""Group near duplicates using bottom-k MinHash sketches from a single hash function.

Two documents match if the Jaccard similarity of their word shingle sets meets a threshold, and
groups are the connected components of these matches. Words are split on ASCII whitespace, with A to
Z lower-cased. Shingles are compared by 64-bit hashes.

1. Compute a fingerprint and the k smallest hashes of each set in one pass. Identical sets collapse
   into one node.
2. Prune nodes whose sketches have too many unshared values to match any other sketch.
3. Build an inverted index on the remaining nodes' rarest values (prefix filtering), using enough
   values that any two sketches passing the next step share a posting list. Lists are never
   truncated, but long ones are pruned of members whose unshared shingles rule out a match in that
   list, as with templated text.
4. Within each posting list, estimate similarity from the sketch of each pair's union. The test has
   a margin, so the false negative probability per match is at most one in a billion.
5. Verify matches within the resulting candidate clusters using the full shingle sets.

A null or empty text has no shingles and forms a singleton group. Rows that share an id are treated
as one document, with the text chosen by fingerprint. Rows with a null id cannot be identified, so
they are neither reported nor removed. The lowest id in each group is kept. Empty input produces an
empty result. Other columns are ignored.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    struct,
    zeroifnull,
)

from tillbook.llm.batches import to_list_array, rebatch_by_bytes
from tillbook.llm.linking import find_connected_components, spanning_links
from tillbook.llm.sketches import Resemblance, shingle_sets
from tillbook.llm.verdicts import broadcast_if_small
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import lookup

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SKETCH_SIZE = 128
MISS_PROBABILITY = 1e-9
LONG_LIST = 1024


def find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (lowest id in group) per document."""
    exact = Resemblance(Fraction(threshold).limit_denominator(10**6))
    approx = Resemblance.estimated(exact.threshold, sketch_size, MISS_PROBABILITY)
    texts = docs.select(col("doc_id").cast("long").alias("node"), "text").dropna(
        subset="node"
    )

    all_sketches = materialize(_build_bottom_k_sketches(texts, shingle_words, approx))
    members = materialize(_group_identical_sets(all_sketches))
    sketches = materialize(
        _deduplicate_by_node(
            _filter_by_nodes(all_sketches, _find_candidate_nodes(all_sketches, members))
        )
    )
    prefixes = materialize(_select_rarest_values(sketches))
    postings = prefixes.selectExpr(
        "* EXCEPT (rarest)", "inline(rarest) AS (frequency, group)"
    )
    postings = _prune_long_posting_lists(postings, texts, shingle_words, exact)
    candidates = find_connected_components(
        spanning_links(postings, sketches.select("node", "values"), approx)
    )

    clusters = materialize(
        candidates.union(candidates.select("component", "component").distinct())
        .join(prefixes, "node")
        .selectExpr("component AS group", "node", "typicality", "n_shingles AS size")
    )
    full_sets = _deduplicate_by_node(
        _build_bottom_k_sketches(
            _filter_by_nodes(texts, clusters), shingle_words, exact
        )
    )
    groups = find_connected_components(
        spanning_links(clusters, materialize(full_sets.select("node", "values")), exact)
    )
    return lookup(members, groups, "node", "left").select(
        "doc_id", "n_shingles", coalesce("component", "node").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop near duplicates, keeping the rows with each group's lowest id unchanged."""
    groups = find_duplicate_groups(docs, shingle_words, threshold)
    duplicate_ids = broadcast_if_small(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_bottom_k_sketches(
    texts: DataFrame, shingle_words: int, similarity: Resemblance
) -> DataFrame:
    """Keep up to ``similarity.sample`` values per set; ``slack`` is how many may be unshared."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            set_sizes = np.array([len(values) for values in sets])
            sketch_sizes = np.minimum(set_sizes, similarity.sample)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "fingerprint": [xxhash.xxh3_128_digest(values) for values in sets],
                    "n_shingles": set_sizes,
                    "slack": sketch_sizes - similarity.needed(sketch_sizes),
                    "values": to_list_array(
                        np.concatenate([v[: similarity.sample] for v in sets]),
                        sketch_sizes,
                    ),
                }
            )

    schema = (
        "node long, fingerprint binary, n_shingles long, slack long, values array<long>"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``node``, the lowest id with an identical shingle set."""
    documents = (
        sketches.groupBy(col("node").alias("doc_id"))
        .agg(
            F.min(struct("fingerprint", "n_shingles", "slack")).alias("set"),
            count("*").alias("n_rows"),
        )
        .select("doc_id", "set.*", "n_rows")
    )
    canonical_ids = documents.groupBy("fingerprint").agg(
        F.min("doc_id").alias("lowest")
    )
    return lookup(documents, canonical_ids, "fingerprint").selectExpr(
        "doc_id",
        "n_shingles",
        "slack",
        "n_rows",
        "IF(n_shingles > 0, lowest, doc_id) AS node",
    )


def _count_unshared(sketches: DataFrame) -> DataFrame:
    """Count the values unique to each node as ``n_unshared``, omitting nodes with none."""
    return (
        sketches.select("node", explode("values").alias("value"))
        .groupBy("value")
        .agg(F.min("node").alias("node"), count("*").alias("frequency"))
        .filter("frequency = 1")
        .groupBy("node")
        .agg(count("*").alias("n_unshared"))
    )


def _find_candidate_nodes(sketches: DataFrame, members: DataFrame) -> DataFrame:
    return (
        members.filter("doc_id = node AND n_shingles > 0").join(
            _count_unshared(sketches), "node", "left"
        )
        # Keep duplicate ids, since their counts also include values from discarded texts.
        .filter("zeroifnull(n_unshared) <= slack OR n_rows > 1")
    )


def _filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(nodes.select("node")), "node", "left_semi")


def _deduplicate_by_node(sketches: DataFrame) -> DataFrame:
    canonical_sketch = expr(
        "min_by(struct(n_shingles, slack, values), fingerprint) AS chosen"
    )
    return sketches.groupBy("node").agg(canonical_sketch).select("node", "chosen.*")


def _select_rarest_values(sketches: DataFrame) -> DataFrame:
    """Return the shared values among each sketch's ``slack`` + 1 rarest, and its ``typicality``.

    Indexing only rare values keeps common phrases from creating long posting lists. Among near
    duplicates, the one with the most widely shared values is the most similar to all the others.
    """
    entries = sketches.selectExpr(
        "node", "n_shingles", "slack", "explode(values) AS value"
    )
    frequencies = entries.groupBy("value").agg(count("*").alias("frequency"))
    rarest_expr = (
        "slice(sort_array(collect_list(struct(frequency, value))), 1, slack + 1)"
    )
    return (
        lookup(entries, frequencies, "value")
        .groupBy("node", "n_shingles", "slack")
        .agg(
            expr(f"filter({rarest_expr}, entry -> entry.frequency > 1) AS rarest"),
            F.sum("frequency").alias("typicality"),
            count("*").alias("size"),
        )
    )


def _prune_long_posting_lists(
    postings: DataFrame, texts: DataFrame, shingle_words: int, exact: Resemblance
) -> DataFrame:
    """Drop members of long posting lists that cannot match even the list's smallest set.

    A member's overlap is bounded by the number of shingles it shares with members of long lists.
    """
    is_long = col("frequency") > LONG_LIST
    long_postings = postings.filter(is_long)
    if long_postings.isEmpty():
        return postings
    full_sets = _build_bottom_k_sketches(
        _filter_by_nodes(texts, long_postings.select("node").distinct()),
        shingle_words,
        exact,
    )
    min_set_sizes = long_postings.groupBy("group").agg(
        F.min("n_shingles").alias("smallest")
    )
    max_overlap = col("n_shingles") - zeroifnull("n_unshared")
    min_union = col("n_shingles") + greatest("smallest", max_overlap) - max_overlap
    candidates = (
        lookup(long_postings, min_set_sizes, "group")
        .join(_count_unshared(_deduplicate_by_node(full_sets)), "node", "left")
        .filter(
            max_overlap * exact.threshold.denominator
            >= min_union * exact.threshold.numerator
        )
    )
    return postings.filter(~is_long).union(
        materialize(candidates.select(postings.columns))
    )
