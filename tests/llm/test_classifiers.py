"""Test nearest-neighbour search against brute force, and predictions against held-out labels.

The texts and the placeholder toxic terms are synthetic.
"""

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_document_rows,
    documents,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    read_records,
    to_sorted_rows,
)
from tillbook.llm import jobs, quality_model, toxicity
from tillbook.llm.block_max import BLOCK_ROWS, BlockMaxIndex
from tillbook.llm.labelled import sample_examples, training_labels
from tillbook.llm.tables import SCHEMAS


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 4, (3100, 60)) * (rng.random((3100, 60)) < 0.02)
    vectors[np.arange(3100), rng.integers(0, 59, 3100)] += 5
    queries = unit(vectors[:100])
    examples = unit(vectors[100:])
    examples = examples[np.argsort(examples.argmax(axis=1))]
    rows, terms = examples.nonzero()
    index = BlockMaxIndex.build(rows, terms, examples[rows, terms], 60)

    visit_counts = []
    original_score = BlockMaxIndex._score
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: visit_counts.append(len(args[2])) or original_score(*args),
    )
    neighbours, similarities = index.search(queries, 10)
    dot_products = queries @ examples.T
    assert (
        neighbours == np.argsort(-dot_products.round(9), axis=1, kind="stable")[:, :10]
    ).all()
    assert similarities == pytest.approx(-np.sort(-dot_products, axis=1)[:, :10])
    assert sum(visit_counts) < len(queries) * len(examples) / BLOCK_ROWS / 4


def test_search_pads_results_when_fewer_than_k_rows_match():
    index = BlockMaxIndex.build(np.array([0, 1]), np.array([0, 1]), np.ones(2), 3)
    neighbours, similarities = index.search(np.eye(3)[1:], 2)
    assert (neighbours.tolist(), similarities.tolist()) == (
        [[1, -1], [-1, -1]],
        [[1, 0], [0, 0]],
    )


def test_blockwise_knn_votes_match_full_sort(monkeypatch):
    monkeypatch.setattr(quality_model, "_PRODUCTS_PER_BLOCK", 3000)
    rng = np.random.default_rng(2)
    queries = unit(rng.normal(size=(50, 8)))
    examples = unit(rng.normal(size=(400, 8)))
    labels = rng.integers(0, 2, 400)
    expected = []
    for similarities in queries @ examples.T:
        neighbours = np.argsort(-similarities)[:7]
        expected.append(
            np.average(labels[neighbours], weights=similarities[neighbours])
        )
    model = quality_model.QualityModel(None, None, examples, labels)
    assert model.vote(queries, 7) == pytest.approx(expected)


def test_sample_respects_limit_and_deduplicates_documents(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = create_df(
        spark, SCHEMAS["labels"], [(1, 0), (1, 1), (2, 1), (3, None), (4, 0), (None, 1)]
    )
    assert to_sorted_rows(sample_examples(docs, labels, "quality", 9)) == [
        (1, 1, "a"),
        (4, 0, "d"),
    ]
    assert sample_examples(docs, labels, "quality", 1).count() <= 1


def test_removes_low_quality_and_blank_documents(spark):
    def generate_low_quality_text(seed):
        return (
            generate_text(seed, 40).upper().replace(" ", "!! ")
            if seed % 2
            else f"w{seed} " * 40
        )

    examples = [
        (n, generate_low_quality_text(n) if n < 40 else generate_text(n, n))
        for n in range(100)
    ]
    labels = create_df(
        spark, SCHEMAS["labels"], [(n, int(n >= 40)) for n in range(100)]
    )
    model = quality_model.fit_quality_model(documents(spark, examples), labels)

    good_rows = [
        (1, generate_text(201, 30)),
        (1, generate_text(201, 30)),
        (None, generate_text(202, 60)),
        (2, generate_text(3, 50_000)),
    ]
    bad_rows = [
        (1, generate_low_quality_text(203)),
        (None, generate_low_quality_text(204)),
        *enumerate(EDGE_CASE_TEXTS[:3], 5),
    ]
    filtered_df = quality_model.remove_low_quality(
        documents(spark, good_rows + bad_rows), model
    )
    assert_same_rows(filtered_df, to_document_rows(good_rows))
    plan = get_final_plan(filtered_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_detects_and_reports_toxic_terms_at_any_position(spark):
    duplicated_text = "harmless words that a much copied text happens to hold grumblor"
    examples = [
        (n, generate_text(n, 50) + (" grumblor", " snarkfiend", "", "")[n % 4])
        for n in range(120)
    ]
    examples += [(200 + 4 * n, duplicated_text) for n in range(30)]
    labels = create_df(
        spark, SCHEMAS["labels"], [(n, None, int(n % 4 < 2)) for n, _ in examples]
    )
    model = toxicity.fit_toxicity_model(documents(spark, examples), labels)

    toxic_rows = [
        (1, f"{generate_text(1, 50_000)} SNARKFIEND!"),
        (None, "such grumblors"),
        (None, "grumblor"),
    ]
    benign_rows = [
        (2, duplicated_text.removesuffix("grumblor")),
        (2, generate_text(2, 99)),
        *enumerate(EDGE_CASE_TEXTS, 3),
    ]
    scored_rows = toxicity.score_toxicity(
        documents(spark, toxic_rows + benign_rows), model
    ).collect()
    assert len(scored_rows) == len(toxic_rows + benign_rows)
    for row in scored_rows:
        if row.doc_id in (1, None):
            assert row.score > 0.9 and {
                neighbour.label for neighbour in row.neighbours
            } == {1}
            assert ("snarkfiend" if row.doc_id else "grumbl*") in row.terms
        else:
            assert row.score < 0.1 and row.terms == row.neighbours == []


@pytest.mark.parametrize(
    ("job", "label", "rare"),
    [(jobs.quality_scores, "quality", 0), (jobs.toxicity_scores, "toxic", 1)],
)
def test_predicts_held_out_labels(spark, large_dir, job, label, rare):
    true_labels = {
        row["doc_id"]: row[label] for row in read_records(large_dir, "labels")
    }
    rows = job(spark, large_dir).collect()
    assert len(rows) == len(read_records(large_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )

    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    actual_ids = {
        row.doc_id for row in held_out_rows if true_labels[row.doc_id] == rare
    }
    predicted_ids = {row.doc_id for row in held_out_rows if row.predicted == rare}
    assert len(actual_ids & predicted_ids) >= 0.9 * max(
        len(actual_ids), len(predicted_ids)
    )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out_rows])
        < 0.02
    )


def test_training_excludes_held_out_labels(spark, small_dir):
    training_ids = [
        doc_id for doc_id, *_ in to_sorted_rows(training_labels(spark, small_dir))
    ]
    assert training_ids and all(
        zlib.crc32(b"%d" % doc_id) % 5 for doc_id in training_ids
    )
