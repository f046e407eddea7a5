"""Test parsing and normalization of individual values. The malformed inputs are synthetic."""

import re
import unicodedata
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from tests.support import create_df
from tillbook.functions.cells import MISSING_TOKENS, is_missing, parse_date, parse_price
from tillbook.functions.text import fold_case_and_accents, normalize_email, word_set


def assert_parses_to(spark, expression, expected):
    df = create_df(spark, "text string", zip(expected))
    assert dict(df.select("text", expression).collect()) == expected


def test_parse_price(spark):
    valid = {
        "$1,299.00": "1299",
        "Rs. 499": "499",
        "R s.,4": "4",
        "₹-5": "-5",
        ".5": "0.5",
        "10.005": "10.01",
        "-10.005": "-10.01",
        "1.004" + "9" * 60: "1",
        "0" * 60 + "7": "7",
        "99999999.994": "99999999.99",
    }
    invalid = [
        "99999999.995",
        "9" * 50,
        "5.",
        "1e3",
        "+5",
        "-$5",
        "$$5",
        "10-20",
        "12\n",
        "१२",
    ]
    expected = {text: Decimal(price) for text, price in valid.items()}
    assert_parses_to(
        spark, parse_price("text"), expected | dict.fromkeys([*invalid, "", None])
    )


def test_parse_date(spark):
    valid = ["2024-02-29", "1000-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2025-02-29",
        "0999-12-31",
        "2025-4-7",
        "2025-04-07\n",
        "2025-04-07 10:00",
        "today",
    ]
    expected = {text: date.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert_parses_to(spark, parse_date("text"), expected)


def test_missing_tokens_require_exact_match(spark):
    field = create_df(spark, "text string", []).schema["text"]
    non_missing = dict.fromkeys([" NA", "na", "none", " ", "0"], False)
    assert_parses_to(
        spark,
        is_missing(field),
        dict.fromkeys([*MISSING_TOKENS, None], True) | non_missing,
    )


def test_case_and_accent_folding_uses_canonical_decomposition(spark):
    texts = [
        "Puné ",
        unicodedata.normalize("NFD", "PUNÉ"),
        "İzmir",
        "Øre",
        "ﬁ",
        "ヴロ",
        "서울",
        "पुणे",
    ]
    expected = {
        text: re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", text)).lower()
        for text in texts
    }
    assert_parses_to(
        spark, fold_case_and_accents(col("text")), expected | {None: None, "": ""}
    )


def test_normalize_email(spark):
    expected = {
        " Ana+shop+2@Mail.example ": "ana@mail.example",
        "ana@mail+x.example": "ana@mail+x.example",
        "a+b@c+d@e": "a@c+d@e",
        "a+b": "a+b",
    }
    assert_parses_to(spark, normalize_email("text"), expected)


def test_word_set(spark):
    expected = {" Red  lamp RED ": ["lamp", "red"], "a\tb": ["a\tb"], " ": []}
    assert_parses_to(spark, word_set("text"), expected)
