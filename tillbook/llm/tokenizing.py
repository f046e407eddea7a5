"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tillbook.llm.batches import to_list_array, bytes_to_texts, offsets, texts_to_bytes

# An encoder clears its cache once it exceeds this many pieces (about 40 bytes each).
MAX_CACHED_PIECES = 750_000
_PIECES_PER_CALL = 256

# Bit flags for classifying bytes.
_BLANK, _WORD_START, _LETTER, _STOP = 1, 2, 4, 8
_BLANKS, _STOPS = b" \n", b".,;:!?"

# UTF-8 lead bytes of all whitespace characters. Some non-whitespace characters also match.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class TextEncoder:
    """Caching encoder with the same ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the boundary before the last space or newline of a
    whitespace run, or between a letter and the punctuation that follows it. Texts are pre-split at
    these boundaries and only uncached pieces are tokenized, which is several times faster. Other
    tokenizer types fall back to encoding whole texts.

    Args:
        tokenizer_json: The contents of a tokenizer JSON file.
        special_as_text: Encode special token strings as plain text instead of their special ids.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_pieces = _supports_presplitting(tokenizer)

        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_lead_bytes = [
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._byte_kinds = bytes(
            _BLANK * (byte in _BLANKS)
            | _WORD_START * (byte not in _WHITESPACE_LEAD_BYTES + added_lead_bytes)
            | _LETTER * bytes([byte]).isalpha()
            | _STOP * (byte in _STOPS)
            for byte in range(256)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if not self._by_pieces:
            encoded = [self._ids(text or "") for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(encoded), np.uint32), offsets(
                list(map(len, encoded))
            )
        data, text_offsets = texts_to_bytes(texts)
        flags = np.frombuffer(data.tobytes().translate(self._byte_kinds), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (flags[:-1] & _BLANK > 0) & (flags[1:] & _WORD_START > 0)
        is_boundary[1:-1] |= (flags[:-1] & _LETTER > 0) & (flags[1:] & _STOP > 0)
        # Trailing whitespace must not be treated as a prefix of the next text's first word.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = bytes_to_texts(data, piece_offsets).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        if len(self._known) > MAX_CACHED_PIECES:
            self._forget()
        # index_in builds its hash table from the second argument, so pass the smaller array there.
        piece_indices = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        is_cache_miss = cache_indices < 0
        new_pieces = pieces.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._known) + np.arange(len(new_pieces))
        self._known = pa.concat_arrays([self._known, new_pieces])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_pieces(new_pieces)]
        )
        return self._known_ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        words = pieces.to_numpy(zero_copy_only=False).tolist()
        chunks = (
            words[i : i + _PIECES_PER_CALL]
            for i in range(0, len(words), _PIECES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), np.uint32)
        # Tokens cover the input bytes exactly, so their byte lengths give the piece boundaries.
        token_offsets = np.searchsorted(
            offsets(self._token_bytes[ids]), texts_to_bytes(pieces)[1]
        )
        return to_list_array(ids, np.diff(token_offsets))

    def _ids(self, text: str | list[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )[0].ids

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))


def _supports_presplitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii()
            and set(token.content.encode()).isdisjoint(_BLANKS + _STOPS)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
