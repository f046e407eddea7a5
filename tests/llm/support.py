"""Helpers for building small test corpora. All words, texts and names here are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq

from tests.support import arrow_table, create_df
from tillbook.llm.tables import SCHEMAS

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Edge cases for tokenization, whitespace handling and lowercasing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " One  two ",
    "ÉCOLE école İı \u212a k ß 🙂 漢字",
    "no\u00a0break\u2028here\x1fnor\x85there\x00nul",
    "...!!! ### <>",
]

# Column names that could collide with the operators' internal columns.
CLASHING_NAMES = [
    "key",
    "row",
    "score",
    "size",
    "copies",
    "spans",
    "node",
    "words",
    "a.b",
]


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def documents(spark, rows):
    """Create a DataFrame from full or partial ``(doc_id, text, lang, source)`` rows, adding colliding columns."""
    extra_columns = [f"'extra' AS `{name}`" for name in CLASHING_NAMES]
    return (
        create_df(spark, SCHEMAS["documents"], rows)
        .coalesce(3)
        .selectExpr("*", *extra_columns)
    )


def to_document_rows(rows):
    """Pad rows to match the output schema of :func:`documents`."""
    return [
        (*row, *[None] * (5 - len(row)), *["extra"] * len(CLASHING_NAMES))
        for row in rows
    ]


def write_text_tables(output_dir, **tables):
    """Write all text tables as Parquet and return the directory path. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
