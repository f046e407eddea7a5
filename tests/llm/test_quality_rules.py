"""Test text statistics and robust MCD estimates against exact reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_document_rows,
    documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, create_df
from tillbook.llm import quality_rules, robust


def reference_text_stats(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(map(str.isupper, text or "")),
        len(lines),
        len(lines) - len(set(lines)),
        len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        ),
    )


def test_text_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\nx\r\nx\n \n \nx",
        generate_text(1, 60_000, 40),
    ]
    texts += [
        generate_text(seed, 60, vocabulary=5).replace("w4 ", "\n") for seed in range(30)
    ]
    docs_df = documents(spark, enumerate(texts))
    stats_df = docs_df.select(
        "doc_id", quality_rules.text_statistics("text").alias("counts")
    )
    expected = [
        (doc_id, *reference_text_stats(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(stats_df.select("doc_id", "counts.*"), expected)


def test_removes_outliers_per_source(spark):
    def generate_table_text(seed):
        return generate_text(seed, 80).replace(" ", " | ")

    inliers = [(n, generate_text(n, 40 + n), "en", "blog") for n in range(80)]
    inliers += [(100 + n, generate_table_text(n), None, None) for n in range(40)]
    inliers += [
        (200, generate_text(200, 50), "en", "tiny"),
        (201, generate_table_text(1), "fr", "tiny"),
        inliers[0],
    ]
    inliers += [(None, generate_text(202, 10), "en", "blog")]
    outliers = [(300 + n, generate_table_text(n), "en", "blog") for n in range(15)]
    outliers += [
        (400, generate_table_text(2), "en", "tiny"),
        (401, generate_text(3, 60).upper(), "en", "blog"),
    ]
    outliers += [
        (402, "the same five words again " * 4, "fr", "tiny"),
        (None, generate_text(4, 9), "en", "a"),
    ]
    outliers += [
        (500 + n, text, "en", "blog") for n, text in enumerate(EDGE_CASE_TEXTS[:4])
    ]
    filtered_df = quality_rules.remove_outliers(documents(spark, inliers + outliers))
    assert_same_rows(filtered_df, to_document_rows(inliers))


def test_mcd_matches_exact_c_steps_with_20_percent_outliers(spark):
    rng = random.Random(1)
    normal = np.array([[rng.gauss() for _ in range(3)] for _ in range(1500)])
    points = normal @ np.array([[2, 1, 0], [0, 1, -1], [0, 0, 0.5]]) + [10, 0, -5]
    points[:300] += [15, -15, 15]
    groups = {"mixed": points, "constant": np.ones((5, 3))}
    rows = [(name, point) for name, group in groups.items() for point in group.tolist()]
    df = create_df(spark, "group string, x array<double>", rows)
    distance_rows = robust.fit_mcd(df, [0.01] * 3).distances(df).collect()
    distances = {tuple(row.x): row.distance2 for row in distance_rows}

    support = points[300:]
    consistency_factor = 0.75 / robust.chi_squared_cdf(
        robust.chi_squared_quantile(0.75, 3), 5
    )
    for _ in range(30):
        centered = points - support.mean(axis=0)
        covariance = consistency_factor * np.cov(support.T, bias=True)
        expected = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        support = points[np.argsort(expected)[:1125]]
    actual = np.array([distances[tuple(point)] for point in points.tolist()])
    assert np.sqrt(actual) == pytest.approx(np.sqrt(expected), rel=0.05, abs=0.05)
    assert actual[:300].min() > 100 > actual[300:].max() and distances[1, 1, 1] == 0


@pytest.mark.parametrize(
    ("degrees", "quantile"), [(1, 3.841), (2, 5.991), (5, 11.07), (6, 12.592)]
)
def test_chi_squared_quantiles_match_tabulated_values(degrees, quantile):
    assert robust.chi_squared_quantile(0.95, degrees) == pytest.approx(
        quantile, abs=1e-3
    )
