"""Test that source mixing meets its targets, takes full epochs first and samples by quality."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_document_rows,
    documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, get_final_plan, to_sorted_rows
from tillbook.llm import verdicts
from tillbook.llm.mixing import lexical_diversity, mix_documents, plan_mix


def reference_source_targets(sizes, weights):
    capped_targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def test_sources_meet_capped_targets(spark):
    doc_counts = {"B": 2, "a": 4, "src10": 200, "src2": 40, "é": 0, None: 30}
    rows = [(None, "", None, "é"), *[(None, "no id at all", None, "a")] * 2]
    rows += [(-1 - n, text, None, "src10") for n, text in enumerate(EDGE_CASE_TEXTS)]
    for source, count in doc_counts.items():
        rows += [
            (len(rows) + n, generate_text(n, 5 + n % 20), None, source)
            for n in range(count)
        ]
    docs = documents(spark, rows)
    plan = plan_mix(docs, (5, 2, 1), lexical_diversity())
    plan_rows = plan.collect()
    assert_same_rows(
        [(row.doc_id, row["size"]) for row in plan_rows],
        [(row[0], len(split_on_whitespace(row[1]))) for row in rows],
    )

    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = reference_source_targets(sizes, dict(zip(doc_counts, (5, 2, 1) * 2)))
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(targets[source])
        sampled_size = sum(row["size"] * row.copies for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row["size"] for row in source_rows) / 2
        )
        epochs = targets[source] // (sizes[source] or 1)
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}

    copy_counts = {(row.doc_id, row.source): row.copies for row in plan_rows}
    expected_rows = [row for row in rows for _ in range(copy_counts[row[0], row[3]])]
    assert_same_rows(
        mix_documents(docs, (5, 2, 1), lexical_diversity()),
        to_document_rows(expected_rows),
    )


def test_sampling_is_quality_weighted_and_independent_of_partitioning(
    spark, many_partitions
):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "'word' AS text", "IF(id < 10, 'unnamed', 'web') AS source"
    )
    quality = lit([4.0, 1.0, 0.0, None])[col("doc_id") % 4]

    def get_sampled_ids(df):
        plan = plan_mix(df, {"web": 1}, quality, budget_share=1 / 16)
        return [
            doc_id
            for (doc_id,) in to_sorted_rows(plan.filter("copies = 1").select("doc_id"))
        ]

    sampled_ids = get_sampled_ids(docs)
    assert (
        sampled_ids == get_sampled_ids(docs.repartition(3))
        and len(sampled_ids) == 500
        and min(sampled_ids) >= 10
    )
    quality_buckets = [doc_id % 4 for doc_id in sampled_ids]
    assert (
        set(quality_buckets) == {0, 1}
        and 3 < quality_buckets.count(0) / quality_buckets.count(1) < 4.7
    )


@pytest.mark.parametrize(("bound", "is_shuffled"), [(2, False), (1, True)])
def test_shuffles_documents_only_when_sources_exceed_broadcast_limit(
    spark, settings, monkeypatch, bound, is_shuffled
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(verdicts, "MAX_BROADCAST_ROWS", bound)
    docs = spark.range(900).selectExpr(
        "id % 600 AS doc_id",
        "'word' AS text",
        "IF(id % 3 = 0, NULL, 'web') AS source",
        "id % 7 q",
    )
    mixed_df = mix_documents(docs, {None: 5, "web": 4}, col("q"))
    assert ("Exchange hashpartitioning" in get_final_plan(mixed_df)) == is_shuffled
    assert to_sorted_rows(mixed_df.groupBy("source").count()) == [
        ("web", 400),
        (None, 500),
    ]
