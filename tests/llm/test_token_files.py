"""Test that packed token IDs decode to the original tokenizer output."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_final_plan
from tillbook.llm import simple8b
from tillbook.llm.token_files import (
    TOKENIZER_NAME,
    read_range,
    read_tokens,
    write_tokens,
)
from tillbook.llm.tokenizing import TextEncoder


def tokenizer_file(name=TOKENIZER_NAME):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("size", [0, 1, 2, 119, 120, 1023, 1024, 1025, 5000])
def test_simple8b_round_trips_mixed_bit_widths(size):
    rng = random.Random(size)
    widths = [
        width
        for _ in range(size)
        for width in [rng.randint(0, 64)] * rng.randint(1, 130)
    ]
    values = np.array([rng.getrandbits(width) for width in widths[:size]], np.uint64)
    words, block_offsets = simple8b.encode(values)
    assert simple8b.decode(words).tolist() == values.tolist()
    for start, end in (sorted(rng.choices(range(size + 1), k=2)) for _ in range(20)):
        decoded = simple8b.decode_range(words, block_offsets, start, end)
        assert decoded.tolist() == values[start:end].tolist()


@pytest.mark.parametrize("selector", range(1, 16))
def test_each_selector_fills_one_word(selector):
    count = int(simple8b.COUNTS[selector])
    width = int(simple8b.WIDTHS[selector])
    words, _ = simple8b.encode(np.full(count, 2**width - 1, np.uint64))
    assert words.tolist() == [selector << 60 | 2 ** (count * width) - 1]


def test_value_wider_than_60_bits_is_escaped():
    words, block_offsets = simple8b.encode(np.array([5 << 60 | 7], np.uint64))
    assert (words.tolist(), block_offsets.tolist()) == ([5, 15 << 60 | 7], [0, 2])


@pytest.mark.parametrize(
    ("name", "special_as_text"),
    [(TOKENIZER_NAME, False), (TOKENIZER_NAME, True), ("word_bpe_49k.json", False)],
)
def test_piecewise_encoding_matches_full_text_encoding(name, special_as_text):
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\u00a0",
        "\u3000",
        "\x85",
        "\x1c",
        "a",
        "The",
        "é",
    ]
    parts += [
        "'s",
        "'",
        "ll",
        ".",
        "...",
        ",",
        "!",
        "7",
        "🙂",
        "\0",
        "<",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = special_as_text
    encoder = TextEncoder(tokenizer_file(name).read_text("utf-8"), special_as_text)
    for batch in (texts[:2000], texts[1000:], [None], ["a"]):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_token_files_contain_all_rows_ordered_by_doc_id(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *(generate_text(seed, 30) for seed in range(60)),
    ]
    rows = [(None, "no id"), *((3 * n - 20, text) for n, text in enumerate(texts))]
    rows += rows[-1:]
    shuffled = random.Random(2).sample(rows, len(rows))
    write_tokens(documents(spark, shuffled), str(tmp_path), tokenizer_file(), end_id=7)

    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = []
    token_stream = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert (
        sorted(read_tokens(spark, str(tmp_path)).collect(), key=lambda r: r.start)
        == expected
    )

    files = sorted((tmp_path / "segments").glob("*.parquet"))
    packed = b"".join(
        words for file in files for words in pq.read_table(file)["words"].to_pylist()
    )
    assert simple8b.decode(np.frombuffer(packed, "<u8")).tolist() == token_stream
    assert len(files) > 1 and len(packed) < 2 * len(token_stream)

    size = len(token_stream)
    for start, end in [
        (size - 9000, size - 5),
        (0, 1),
        (size - 1, size + 9),
        (size, size + 9),
    ]:
        range_df = read_range(spark, str(tmp_path), start, end)
        token_bytes = b"".join(ids for _, ids in sorted(range_df.collect()))
        assert np.frombuffer(token_bytes, "<u4").tolist() == token_stream[start:end]
    scan = next(
        line for line in get_final_plan(range_df).splitlines() if "words:binary" in line
    )
    assert "GreaterThanOrEqual(part," in scan and "LessThanOrEqual(part," in scan
