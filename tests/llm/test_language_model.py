"""Test language model scores against a recursive reference implementation of Stupid Backoff."""

import math
from collections import Counter

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, plain_words, generate_text
from tests.support import assert_same_rows
from tillbook.llm import language_model


def count_ngrams(words, order):
    end_offsets = range(1, len(words) + 1)
    return Counter(
        tuple(words[end - n : end])
        for end in end_offsets
        for n in range(min(order, end) + 1)
    )


def reference_scores(words, corpus_counts, order, is_in_corpus=True):
    doc_counts = count_ngrams(words if is_in_corpus else [], order)

    def score_ngram(ngram):
        if not ngram:
            return 1 / (corpus_counts[()] - doc_counts[()] + 1)
        if count := corpus_counts[ngram] - doc_counts[ngram]:
            return count / (corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]])
        return 0.4 * score_ngram(ngram[1:])

    ngrams = [
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    ]
    log_score = math.fsum(math.log(score_ngram(ngram)) for ngram in ngrams)
    n_unknown = sum(corpus_counts[word,] == doc_counts[word,] for word in words)
    return (
        len(words),
        n_unknown,
        log_score,
        math.exp(-log_score / len(words)) if words else None,
    )


@pytest.mark.parametrize(("order", "fan_out"), [(3, 2048), (5, 4), (1, 2)])
def test_scores_match_reference(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(language_model, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 3000)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        generate_text(0, 20_000, 300),
        *(generate_text(n, n, 40) for n in range(1, 60)),
    ]
    rows = [*enumerate(texts), (70, texts[70]), (None, "w1 W2, never seen")]
    corpus_counts = sum(
        (count_ngrams(plain_words(text), order) for _, text in rows), Counter()
    )
    assert_same_rows(
        language_model.backoff_scores(documents(spark, rows), order),
        [
            (doc_id, *reference_scores(plain_words(text), corpus_counts, order))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(("n_trusted", "fan_out"), [(40, 2048), (40, 3), (0, 2048)])
def test_counts_ngrams_only_from_trusted_corpus(spark, monkeypatch, n_trusted, fan_out):
    monkeypatch.setattr(language_model, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 6000)
    trusted_texts = [
        *EDGE_CASE_TEXTS[:5],
        *(generate_text(n, 50, 40) for n in range(35)),
    ][:n_trusted]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS * 2, generate_text(1, 50, 40), generate_text(99, 500, 80)]
        ),
        (None, "w1 unseen"),
    ]
    trusted_counts = sum(
        (count_ngrams(plain_words(text), 3) for text in trusted_texts), Counter()
    )
    scores = language_model.backoff_scores(
        documents(spark, rows), trusted=documents(spark, list(enumerate(trusted_texts)))
    )
    assert_same_rows(
        scores,
        [
            (doc_id, *reference_scores(plain_words(text), trusted_counts, 3, False))
            for doc_id, text in rows
        ],
    )
