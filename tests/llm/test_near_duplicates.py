"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, create_df, to_sorted_rows
from tillbook.llm import linking, near_duplicates
from tillbook.llm.near_duplicates import find_duplicate_groups
from tillbook.llm.sketches import Resemblance, shingle_sets


def shingles(text, n):
    words = split_on_whitespace((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    for a, b in edges:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        if min_id != max_id:
            component_ids = {
                node: min_id if label == max_id else label
                for node, label in component_ids.items()
            }
    return component_ids


def brute_force_groups(sets, threshold):
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 0 < len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    return reference_components(sets, edges)


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(near_duplicates, "LONG_LIST", 50)
    rng = random.Random(1)
    words = [f"r{n}" for n in range(400)]
    original = generate_text(1, 120)
    shared_prefix = generate_text(2, 70)
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE\ttwo",
        "école école",
        "ÉCOLE école",
        *[original] * 5,
        *(apply_random_edits(original, rng, rng.randint(1, 6)) for _ in range(70)),
        *(
            f"{shared_prefix} {generate_text(seed, rng.randint(1, 25))}"
            for seed in range(10, 70)
        ),
        # A transitive chain with disjoint endpoints, then pairs exactly at and just below the threshold.
        *(" ".join(words[start : start + 100]) for start in range(0, 140, 7)),
        *(" ".join(words[300:end]) for end in (319, 322)),
        *(" ".join(words[350:end]) for end in (368, 371)),
        long_text,
        apply_random_edits(long_text, rng, 300),
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    shingles_by_id = {doc_id: shingles(text, 3) for doc_id, text in rows}
    component_ids = brute_force_groups(shingles_by_id, Fraction(85, 100))
    docs = documents(spark, [*rows, *rows[20:40], (None, original)])
    assert_same_rows(
        find_duplicate_groups(docs, 3, 0.85),
        [
            (doc_id, len(shingles_by_id[doc_id]), component_ids[doc_id])
            for doc_id in shingles_by_id
        ],
    )


def test_prunes_candidates_that_only_share_a_template(spark, monkeypatch):
    """The 3,000 templated texts have a pairwise Jaccard similarity of 0.82; one has a near duplicate."""
    candidate_counts = []

    def spy_spanning_links(members, arrays, resemblance):
        candidate_counts.append(members.select("node").distinct().count())
        return linking.spanning_links(members, arrays, resemblance)

    monkeypatch.setattr(near_duplicates, "spanning_links", spy_spanning_links)
    template = " ".join(f"t{n}" for n in range(102))
    texts = [
        " ".join([template, *(f"own{n}x{k}" for k in range(11))]) for n in range(3000)
    ]
    groups = find_duplicate_groups(
        documents(spark, enumerate([*texts, f"{texts[7]} more"])), 3, 0.85
    )
    assert to_sorted_rows(groups.filter("doc_id != component_id")) == [(3000, 112, 7)]
    assert candidate_counts == [2, 2]


def test_edge_count_is_linear_in_duplicate_group_size(spark):
    """Enumerating all pairs of these 3,000 members would produce 4.5 million rows."""
    arrays = spark.range(3000).selectExpr(
        "id AS node", "array_append(sequence(-40L, -1L), id) AS values"
    )
    members = arrays.selectExpr(
        "0 AS group", "node", "-node AS typicality", "41 AS size"
    )
    edges = linking.spanning_links(members, arrays, Resemblance(Fraction(9, 10)))
    assert to_sorted_rows(edges) == [(node, 0) for node in range(1, 3000)]


def test_members_dissimilar_to_representative_are_linked_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 8)
    rng = random.Random(2)
    sets = {node: set(rng.sample(range(14), rng.randint(4, 9))) for node in range(60)}
    arrays = create_df(
        spark, "node long, values array<long>", [(n, sorted(sets[n])) for n in sets]
    )
    members = arrays.selectExpr(
        "0 AS group", "node", "0 AS typicality", "size(values) AS size"
    )
    edges = to_sorted_rows(
        linking.spanning_links(members, arrays, Resemblance(Fraction(7, 10)))
    )
    assert reference_components(sets, edges) == brute_force_groups(
        sets, Fraction(7, 10)
    )


@pytest.mark.parametrize("n", [1, 3, 5])
def test_hashed_shingle_counts_match_reference(n):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a a",
        "a b a b a b a",
        generate_text(1, 2000, vocabulary=9),
    ]
    sizes = [len(hashes) for hashes in shingle_sets(pa.array(texts), n)]
    assert sizes == [len(shingles(text, n)) for text in texts]


def test_sketch_similarity_matches_bottom_k_sample_of_union():
    rng = random.Random(3)
    resemblance = Resemblance(Fraction(3, 5), sample=10)
    sets = [set(rng.sample(range(40), rng.randint(1, 38))) for _ in range(200)]
    sketches = [np.array(sorted(values)[:10]) for values in sets]
    for query_set, sketch in zip(sets[:20], sketches):
        union_samples = [sorted(query_set | other)[:10] for other in sets]
        expected = [
            5 * len(query_set & other & set(sample)) >= 3 * len(sample)
            for other, sample in zip(sets, union_samples)
        ]
        assert resemblance.holds(sketch, sketches).tolist() == expected


def test_rejects_sketch_size_too_small_for_error_bound():
    with pytest.raises(ValueError, match="too small"):
        Resemblance.estimated(Fraction(4, 5), 8, 1e-9)
