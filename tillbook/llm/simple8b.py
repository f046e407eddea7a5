"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of unsigned 64-bit integers.

The top 4 bits of each 64-bit word are a selector that gives the number of values packed into the
60-bit payload. The first value occupies the lowest bits. Selector 0 is an escape for values wider
than 60 bits: its payload stores only the top 4 bits of the single value in the next word.

Values are split into blocks of ``BLOCK_VALUES``. Words never cross a block boundary, and each
block's word offset is recorded, so block ranges can be decoded independently and encoding is
vectorized across blocks.
"""

import numpy as np

from tillbook.llm.batches import offsets

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

ESCAPE = 0
_SINGLE_VALUE_SELECTOR = 15
_PAYLOAD_BITS = np.uint64(60)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded words and the word offsets of the blocks, including the end offset."""
    selectors = _densest_selectors(values)
    word_starts = _find_word_starts(selectors)
    selectors = selectors[word_starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        packed = words[word_indices]
        for slot, shift, mask in _slot_layout(selector):
            packed |= (values[starts + slot].astype(np.uint64) & mask) << shift
        words[word_indices] = packed

    single_value_indices = np.flatnonzero(selectors == _SINGLE_VALUE_SELECTOR)
    top_bits = (
        values[word_starts[single_value_indices]].astype(np.uint64) >> _PAYLOAD_BITS
    )
    escape_indices = single_value_indices[top_bits > 0]
    block_starts = np.append(np.arange(0, len(values), BLOCK_VALUES), len(values))
    block_offsets = np.searchsorted(word_starts, block_starts)
    words = np.insert(words, escape_indices, top_bits[top_bits > 0])
    return words, block_offsets + np.searchsorted(escape_indices, block_offsets)


def decode(words: np.ndarray, dtype: type | str = np.uint64) -> np.ndarray:
    """Decode complete blocks, unpacking all words with the same selector at once."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    word_starts = offsets(COUNTS[selectors])
    values = np.empty(word_starts[-1], dtype)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        packed = words[word_indices]
        for slot, shift, mask in _slot_layout(selector):
            values[starts + slot] = (packed >> shift) & mask
    escape_indices = np.flatnonzero(selectors == ESCAPE)
    values[word_starts[escape_indices]] |= (
        words[escape_indices] << _PAYLOAD_BITS
    ).astype(dtype)
    return values


def decode_range(
    words: np.ndarray, block_offsets: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Return the values at positions ``[start, end)``, decoding only the blocks that contain them."""
    start_block = start // BLOCK_VALUES
    end_block = -(-end // BLOCK_VALUES)
    base_offset = start_block * BLOCK_VALUES
    values = decode(words[block_offsets[start_block] : block_offsets[end_block]])
    return values[start - base_offset : end - base_offset]


def _slot_layout(selector: int) -> list[tuple[int, np.uint64, np.uint64]]:
    width = int(WIDTHS[selector])
    mask = np.uint64((1 << width) - 1)
    return [(slot, np.uint64(slot * width), mask) for slot in range(COUNTS[selector])]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values starting there."""
    selectors = np.full(len(values), _SINGLE_VALUE_SELECTOR, np.uint8)
    remaining_in_block = np.resize(
        np.arange(BLOCK_VALUES, 0, -1, dtype=np.int16), len(values)
    )
    window_max, window_size = values, 1
    for selector in range(_SINGLE_VALUE_SELECTOR - 1, ESCAPE, -1):
        count = int(COUNTS[selector])
        # Each count is at most twice the previous one, so two smaller windows cover the new window.
        window_max = np.maximum(
            window_max[: window_size - count], window_max[count - window_size :]
        )
        window_size = count
        fits = (window_max < 1 << int(WIDTHS[selector])) & (
            remaining_in_block[: len(window_max)] >= count
        )
        if not fits.any():
            break
        # A position that fits this selector also fits all higher ones, so decrementing is enough.
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Find each word's first value index, advancing all unfinished blocks one word per iteration."""
    is_word_start = np.zeros(len(selectors), bool)
    cursors = np.arange(0, len(selectors), BLOCK_VALUES)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_VALUES > 0) & (cursors < len(selectors))]
    return np.flatnonzero(is_word_start)
