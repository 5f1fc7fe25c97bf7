"""Content-defined chunking that gives identical windows the same anchor regardless of their position.

A window's anchor is its n-gram with the smallest hash, leftmost on ties (a minimizer; Roberts et al., 2004). It
depends only on the window's bytes. A chunk spans a run of consecutive windows that share an anchor, so every window
belongs to exactly one chunk, and identical windows have identical anchors at the same relative offset.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from labelwright.llm.arrays import counts_to_offsets

CHUNK_SCHEMA = "start int, lead int, windows int, repeats int, anchor long, digest long"

_WINDOW_BATCH_SIZE = 1 << 15


def max_anchor_offset(window_size: int) -> int:
    """Return the maximum offset of an anchor within a window. N-grams are a quarter of the window size."""
    return window_size - max(window_size // 4, 1)


def split_anchored_chunks(texts: pa.Array, window_size: int) -> dict[str, np.ndarray]:
    """Split texts into anchored chunks.

    A chunk covers ``windows`` windows starting at byte ``start`` of its text, with its anchor at offset ``lead``
    in the chunk. ``anchor`` is the hash of that n-gram, and ``digest`` is the hash of the chunk and its lead.
    Consecutive duplicate chunks, which occur in periodic text, are collapsed into one row with a ``repeats`` count.
    """
    data = b"".join(texts.cast(pa.binary()).to_pylist())
    text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    ngram_size = window_size - max_anchor_offset(window_size)
    run_starts, anchors = _find_anchor_runs(
        np.frombuffer(data, np.uint8), window_size, ngram_size
    )

    # Split runs at each text's first window and after its last, dropping windows that cross a text boundary.
    start_limits = np.maximum(text_offsets[1:] - window_size + 1, text_offsets[:-1])
    boundaries = np.unique(np.concatenate([run_starts, text_offsets, start_limits]))
    row_idx = text_offsets.searchsorted(boundaries[:-1], "right") - 1
    is_valid = boundaries[:-1] < start_limits[row_idx]
    starts = boundaries[:-1][is_valid]
    ends = boundaries[1:][is_valid]
    row_idx = row_idx[is_valid]
    anchors = anchors[run_starts.searchsorted(starts, "right") - 1]
    anchor_offsets = anchors - starts

    digests = _hash_ranges(data, starts, ends + window_size - 1, anchor_offsets)
    is_new = np.ones(len(row_idx), bool)
    is_new[1:] = (digests[1:] != digests[:-1]) | (row_idx[1:] != row_idx[:-1])
    deduped_idx = np.flatnonzero(is_new)
    return {
        "row": row_idx[deduped_idx],
        "start": (starts - text_offsets[row_idx])[deduped_idx],
        "lead": anchor_offsets[deduped_idx],
        "windows": (ends - starts)[deduped_idx],
        "repeats": np.diff(deduped_idx, append=len(row_idx)),
        "anchor": _hash_ranges(
            data,
            anchors[deduped_idx],
            anchors[deduped_idx] + ngram_size,
            np.zeros(len(deduped_idx), int),
        ),
        "digest": digests[deduped_idx],
    }


def _hash_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    spans = zip(starts.tolist(), ends.tolist(), seeds.tolist())
    hashes = [
        xxhash.xxh3_64_intdigest(data[start:end], seed) for start, end, seed in spans
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _find_anchor_runs(
    data: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and anchor position of each run of windows that share an anchor."""
    run_starts = [np.empty(0, int)]
    anchors = [np.empty(0, int)]
    prev_anchor = -1
    for batch_start in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        batch = data[
            batch_start : batch_start + _WINDOW_BATCH_SIZE + window_size - 1
        ].astype(np.uint32)
        hashes = _rolling_reduce(batch, ngram_size, _hash_pair)
        keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
        minimizer_idx = _rolling_reduce(
            keys, window_size - ngram_size + 1, np.minimum
        ).astype(np.int32)
        change_idx = np.flatnonzero(
            np.diff(minimizer_idx, prepend=np.int32(prev_anchor - batch_start)) != 0
        )
        run_starts.append(change_idx + batch_start)
        anchors.append(minimizer_idx[change_idx].astype(int) + batch_start)
        prev_anchor = int(minimizer_idx[-1]) + batch_start
    return np.concatenate(run_starts), np.concatenate(anchors)


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * 0x9E3779B1 + right) * 0x85EBCA6B
    return mixed ^ (mixed >> 15)


def _rolling_reduce(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the covered span at each step."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
