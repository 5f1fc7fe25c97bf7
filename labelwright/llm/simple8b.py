"""Simple-8b (Anh and Moffat, 2010) for token ids: word-aligned bit packing with vectorized decoding.

The top four bits of a 64-bit word select how many codes of equal width fill the other sixty. The most frequent ids
are coded by frequency rank, so common tokens use fewer bits. Every other id is written as an escape code and stored
in full in a separate list. Each block of ids starts on a new word, and its offsets into the words and the escapes
are recorded, so blocks can be decoded independently.

The encoded format is little-endian: four 32-bit counts (ids, words, ranked ids, escapes), the 64-bit words, and then
as 32-bit integers the ranked ids, the escapes, and a word offset and an escape offset for every block boundary.
"""

import numpy as np

from labelwright.llm.arrays import counts_to_offsets

# Codes per word and bits per code for each of the sixteen selectors.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 960
RANKED_IDS = (1 << 15) - 1


def encode(ids: np.ndarray, max_ranked_ids: int = RANKED_IDS) -> bytes:
    """Encode token ids, escaping those that occur only once or are not among the ``max_ranked_ids`` most frequent."""
    frequencies = np.bincount(ids)
    repeated_ids = np.flatnonzero(frequencies > 1)
    ranked_ids = repeated_ids[
        np.argsort(-frequencies[repeated_ids], kind="stable")[:max_ranked_ids]
    ]
    id_to_code = np.full(
        len(frequencies), len(ranked_ids), np.min_scalar_type(max_ranked_ids)
    )
    id_to_code[ranked_ids] = np.arange(len(ranked_ids))
    codes = id_to_code.take(ids)
    escape_positions = np.flatnonzero(codes == len(ranked_ids))

    starts, selectors = _choose_selectors(
        np.frexp(id_to_code)[1].astype(np.uint8).take(ids)
    )
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        word_starts = starts[word_indices]
        packed = words[word_indices]
        for slot in range(COUNTS[selector]):
            packed |= codes[slot:].take(word_starts).astype(np.uint64) << int(
                slot * WIDTHS[selector]
            )
        words[word_indices] = packed

    block_bounds = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    offsets = np.column_stack(
        [starts.searchsorted(block_bounds), escape_positions.searchsorted(block_bounds)]
    )
    header = np.array(
        [len(ids), len(words), len(ranked_ids), len(escape_positions)], "<u4"
    )
    tables = np.concatenate(
        [ranked_ids, ids[escape_positions], offsets.ravel()]
    ).astype("<u4")
    return header.tobytes() + words.astype("<u8").tobytes() + tables.tobytes()


def decode(data: bytes, blocks: slice = slice(None)) -> np.ndarray:
    """Decode the token ids in a range of blocks of ``data`` (all blocks by default)."""
    _, n_words, n_ranked, n_escapes = np.frombuffer(data, "<u4", 4).tolist()
    tables = np.frombuffer(data, "<u4", offset=16 + 8 * n_words)
    ranked_ids, escaped_ids, offsets = np.split(
        tables, [n_ranked, n_ranked + n_escapes]
    )
    start_block, end_block, _ = blocks.indices(len(offsets) // 2 - 1)
    (word_low, escape_low), (word_high, escape_high) = offsets.reshape(-1, 2)[
        [start_block, end_block]
    ]
    words = np.frombuffer(data, "<u8", n_words, 16)[word_low:word_high]

    selectors = (words >> 60).astype(np.uint8)
    starts = counts_to_offsets(COUNTS[selectors])
    codes = np.zeros(starts[-1], np.uint32)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        word_starts = starts[word_indices]
        packed = words[word_indices]
        for slot in range(COUNTS[selector]):
            codes[slot:][word_starts] = (packed & ((1 << width) - 1)).astype(np.uint32)
            packed >>= width
    ids = np.append(ranked_ids, np.uint32(0)).take(codes)
    ids[codes == n_ranked] = escaped_ids[escape_low:escape_high]
    return ids


def _choose_selectors(widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and selector, greedily packing the most codes per word. Vectorized across blocks."""
    n_blocks = -(-len(widths) // BLOCK_IDS)
    # End each block with a sentinel too wide for any selector, so that no word crosses a block boundary.
    padded = np.pad(
        widths, (0, n_blocks * BLOCK_IDS - len(widths)), constant_values=255
    ).reshape(n_blocks, BLOCK_IDS)
    flat_widths = np.pad(padded, ((0, 0), (0, 1)), constant_values=255).ravel()
    rolling_max = np.pad(flat_widths, (0, COUNTS[0]), constant_values=255)
    window = 1
    best_selectors = np.full(len(flat_widths), len(COUNTS), np.uint8)
    for count, width in zip(COUNTS[::-1].tolist(), WIDTHS[::-1].tolist()):
        rolling_max = np.maximum(
            rolling_max[: len(rolling_max) - (count - window)],
            rolling_max[count - window :],
        )
        window = count
        best_selectors -= (rolling_max[: len(flat_widths)] <= width).view(np.uint8)

    is_start = np.zeros(len(flat_widths), bool)
    cursors = np.arange(n_blocks) * (BLOCK_IDS + 1)
    while len(cursors := cursors[best_selectors[cursors] < len(COUNTS)]):
        is_start[cursors] = True
        cursors += COUNTS[best_selectors[cursors]]
    starts = np.flatnonzero(is_start)
    return starts - starts // (BLOCK_IDS + 1), best_selectors[starts]
