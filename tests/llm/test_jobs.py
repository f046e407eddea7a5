"""Test the text jobs against equivalent SQL, and on empty tables and null texts."""

from importlib import resources

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.support import write_text_tables
from tests.support import assert_same_rows
from tillbook.llm import jobs
from tillbook.llm.tables import SCHEMAS

JOBS = [
    jobs.benchmark_contamination,
    jobs.near_duplicate_groups,
    jobs.threaded_conversations,
    jobs.source_mix,
    jobs.token_ids,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.secret_findings,
    jobs.quality_verdicts,
    jobs.language_model_scores,
]


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_contamination,
        jobs.near_duplicate_groups,
        jobs.language_model_scores,
    ],
)
def test_job_matches_reference_sql(spark, medium_dir, job):
    sql = (resources.files("tillbook.llm") / "sql" / f"{job.__name__}.sql").read_text()
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{medium_dir}/{name}.parquet"))
        expected = connection.sql(sql).to_arrow_table()
    actual = job(spark, medium_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("rows", [[], [(1,)]], ids=["empty", "nulls"])
def test_preserves_row_count_for_empty_tables_and_null_texts(
    spark, tmp_path, job, rows
):
    labels = [(*row, 1, 1) for row in rows]
    tables = {
        "documents": rows,
        "benchmark": rows,
        "conversations": rows,
        "labels": labels,
    }
    result = job(spark, write_text_tables(tmp_path, **tables)).collect()
    assert [row[:1] for row in result] == rows
    assert all(row.asDict().get("score", 0) == 0 for row in result)
