"""Test word tokenization and lowercasing. All texts, including the corrupted ones, are synthetic."""

import re

from tests.llm.support import EDGE_CASE_TEXTS, plain_words
from tests.support import assert_same_rows, create_df
from tillbook.llm.expressions import WORD_PATTERN, ascii_lower, extract_matches


def tokenize_texts(df):
    return df.select("id", extract_matches(ascii_lower("text"), WORD_PATTERN))


def test_word_pattern_uses_no_character_ranges():
    assert re.fullmatch(r"\[\^(\\x[0-9A-F]{2})+\]\+", WORD_PATTERN)


def test_tokenization_and_lowercasing_follow_ascii_rules(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "X" * 100_000,
        *(f"I{chr(code_point)}z" for code_point in range(0x500)),
    ]
    actual = tokenize_texts(
        create_df(spark, "id int, text string", [*enumerate(texts)])
    )
    assert_same_rows(actual, [*enumerate(map(plain_words, texts))])


def test_treats_invalid_utf8_bytes_as_word_characters(spark):
    invalid_utf8 = [b"A\xffB C", b"\x80 Z", b"\xc3\x89\xff Z", b"Z\xc3"]
    df = create_df(spark, "id int, raw binary", [*enumerate(invalid_utf8)])
    actual = tokenize_texts(df.selectExpr("id", "string(raw) AS text"))
    expected = [plain_words(raw.decode(errors="replace")) for raw in invalid_utf8]
    assert_same_rows(actual, [*enumerate(expected)])
