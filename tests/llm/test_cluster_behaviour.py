"""Test that results stay correct when tasks are retried or the broadcast limit is exceeded."""

import pytest
from pyspark import TaskContext

from tests.llm.support import to_document_rows, documents, generate_text
from tests.support import assert_same_rows, get_final_plan
from tillbook.llm import verdicts
from tillbook.llm.language_model import backoff_scores
from tillbook.llm.token_files import export_tokens


@pytest.mark.parametrize("operator", [backoff_scores, export_tokens])
def test_operators_using_partition_ids_tolerate_task_retries(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    docs = documents(spark, [(n, generate_text(n, 20, 30)) for n in range(50)]).select(
        "doc_id", "text"
    )
    assert_same_rows(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)), operator(docs)
    )


@pytest.mark.parametrize(("bound", "is_broadcast"), [(2, True), (1, False)])
def test_broadcasts_rejected_keys_only_within_row_limit(
    spark, settings, monkeypatch, bound, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(verdicts, "MAX_BROADCAST_ROWS", bound)
    expected_rows = [(1, "good"), (None, "good"), (2, None)]
    docs = documents(spark, [*expected_rows, (1, "bad"), (None, "bad")])
    rejected_keys_df = docs.filter("text = 'bad'").select(
        verdicts.document_key(docs).alias("key")
    )
    filtered_df = verdicts.exclude_documents(docs, rejected_keys_df)
    assert ("Broadcast" in get_final_plan(filtered_df)) == is_broadcast
    assert_same_rows(filtered_df, to_document_rows(expected_rows))
