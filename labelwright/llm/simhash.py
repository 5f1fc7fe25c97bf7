"""SimHash fingerprints (Charikar, 2002) over spans of a sequence of 64-bit hashes."""

import numpy as np

from labelwright.llm.arrays import counts_to_offsets, expand_runs

# Eight counters are packed into each 64-bit word, so one prefix-sum difference can cover at most this many hashes.
_COUNTER_LIMIT = 255


class BitCounts:
    """Prefix sums for each bit position. A fingerprint bit is set if it is set in over half of a span's hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .view(np.uint64)
            .reshape(-1, 8)
        )
        self.sums = np.zeros((len(hashes) + 1, 8), np.uint64)
        np.cumsum(bits, axis=0, out=self.sums[1:])

    def of_stretches(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each span, or zero for an empty span."""
        n_segments = lengths // _COUNTER_LIMIT + 1
        span_indices, segment_indices = expand_runs(n_segments)
        lows = starts[span_indices] + segment_indices * _COUNTER_LIMIT
        highs = np.minimum(lows + _COUNTER_LIMIT, (starts + lengths)[span_indices])
        partial_counts = (self.sums[highs] - self.sums[lows]).view(np.uint8)
        return _pack_bits(
            2
            * np.add.reduceat(
                partial_counts, counts_to_offsets(n_segments)[:-1], dtype=np.int64
            )
            > lengths[:, None]
        )

    def of_windows(self, length: int) -> np.ndarray:
        """Return the fingerprint of every sliding window of ``length`` hashes, indexed by start position."""
        n_windows = max(len(self.sums) - length, 0)

        def count_segment_bits(low: int) -> np.ndarray:
            high = min(low + _COUNTER_LIMIT, length)
            return (
                self.sums[high : high + n_windows] - self.sums[low : low + n_windows]
            ).view(np.uint8)

        counts = count_segment_bits(0).astype(np.min_scalar_type(length), copy=False)
        for low in range(_COUNTER_LIMIT, length, _COUNTER_LIMIT):
            counts += count_segment_bits(low)
        return _pack_bits(counts > length // 2)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.ravel(), bitorder="little").view(np.uint64)
