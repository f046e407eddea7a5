"""Test end to end that the token files reflect the output of every pipeline stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_text_tables
from tests.support import to_sorted_rows


def test_removes_injected_bad_documents_and_mixes_clean_ones(spark, tmp_path):
    benchmark_text = generate_text(900, 40)
    # Source sizes are already close to the 5:2:1 target, except the last, which is upsampled 3x.
    sources = ["a"] * 30 + ["b"] * 16 + [None] * 2
    clean_rows = [
        (n, generate_text(n, 100), "en", source) for n, source in enumerate(sources)
    ]
    low_quality_rows = [(100 + n, f"w{n} " * 50, "en", "a") for n in range(25)]
    injected_rows = [
        (200, clean_rows[0][1], "en", "b"),
        (201, f"{clean_rows[1][1]} appendix", None, "a"),
        (202, f"{generate_text(901, 100)} {benchmark_text}", "en", "a"),
        *((210 + n, text, "en", "a") for n, text in enumerate(EDGE_CASE_TEXTS[:3])),
    ]
    data_dir = write_text_tables(
        tmp_path,
        documents=clean_rows + low_quality_rows + injected_rows + injected_rows[:3],
        labels=[(row[0], 1) for row in clean_rows]
        + [(row[0], 0) for row in low_quality_rows],
        benchmark=[(1, benchmark_text)],
    )
    output_rows = to_sorted_rows(corpus_pipeline.run(spark, data_dir))
    copy_counts = Counter(doc_id for doc_id, *_ in output_rows)
    assert copy_counts.keys() <= set(range(48))
    assert [copy_counts[n] for n in (*range(30), 46, 47)] == [1] * 30 + [3, 3]
    assert sorted(copy_counts[n] for n in range(30, 46)) == [0] * 4 + [1] * 12
    end_offsets = [start + n_tokens for _, start, n_tokens, _ in output_rows]
    assert [start for _, start, *_ in output_rows] == [0, *end_offsets[:-1]]


def test_empty_tables_produce_empty_output(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_text_tables(tmp_path))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
