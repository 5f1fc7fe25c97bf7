"""Vectorized word tokenization, hashing and shingling for a batch of texts."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelwright.llm.arrays import (
    sliding_int_view,
    counts_to_offsets,
    expand_runs,
    mix64,
)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_BLANK = build_byte_class_table(rb"[^\x20\x09-\x0d]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]")

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """Non-null texts split into words, where a word is a maximal run of bytes in the byte class ``word_bytes``.

    ``data`` holds the texts with a newline before and after each; text i starts at ``text_starts[i]``. Word k is
    ``data[starts[k]:ends[k]]``, and text i contains the words in the range ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_BLANK) -> None:
        self.data = b"\n".join([b"", *texts.cast(pa.binary()).to_pylist(), b" " * 8])
        self.text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        in_word = self.mask(word_bytes)
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = word_boundaries.reshape(-1, 2).T.copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def mask(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that match a table from ``build_byte_class_table``."""
        return np.frombuffer(self.data.translate(table), bool)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = sliding_int_view(self.data, "<u8")
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        word_indices, block_indices = expand_runs((lengths[long_words] - 1) // 8)
        word_indices = long_words[word_indices]
        offsets = 8 * block_indices + 8
        blocks = (
            uint64_view[self.starts[word_indices] + offsets]
            & _LOW_BYTES[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(hashes, word_indices, mix64(mix64(blocks) + offsets.view(np.uint64)))
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each shingle of ``width`` words. Shingles never span texts."""
        count = max(len(self.starts) - width + 1, 0)
        shingle_hashes = self.hashes[:count]
        for offset in range(1, width):
            shingle_hashes = (
                shingle_hashes * 0x9E3779B97F4A7C15
                + self.hashes[offset : offset + count]
            )
        start_indices = np.flatnonzero(
            self.rows[:count] == self.rows[width - 1 : width - 1 + count]
        )
        return mix64(shingle_hashes[start_indices]), start_indices
