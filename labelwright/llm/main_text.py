"""Main-text extraction with a recurrent block labeller (based on Leonhardt et al., 2020).

A page is a sequence of leaf blocks, each encoded as a vector of its tag path and hashed words. A bidirectional LSTM
over the full sequence is the only classifier of article blocks. No manual labels are needed: sampled pages with a
single ``<article>`` provide weak labels for unambiguous blocks, and their text is reused in synthetic layouts.
"""

import random
import zlib
from collections.abc import Sequence
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labelwright.llm.arrays import counts_to_offsets
from labelwright.llm.batches import map_texts
from labelwright.llm.bidirectional_lstm import ForwardPass, init_weights
from labelwright.llm.frames import collect_training_sample
from labelwright.llm.html_blocks import (
    LANDMARK_TAGS,
    PATH_BITS,
    Block,
    parse_text_blocks,
)
from labelwright.llm.learning import Adam, Weights
from labelwright.llm.page_layouts import SyntheticPageGenerator
from labelwright.llm.words import TokenizedTexts

LEAF_BUCKETS = 32
WORD_BUCKETS = 128
COUNT_CAP = 4
BLOCK_BATCH_SIZE = 512

PAGES_PER_BATCH = 16
TRAINING_BLOCKS = 96
WORD_DROPOUT = 0.3


class PackedBlocks(NamedTuple):
    """Features with one row per block: bit-packed tag ``paths``, hashed ``words`` and structural ``shape``."""

    paths: np.ndarray
    words: np.ndarray
    shape: np.ndarray

    def vectors(self) -> np.ndarray:
        return np.concatenate(
            [self.words, self.shape, np.unpackbits(self.paths, axis=1)],
            axis=1,
            dtype=np.float32,
        )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the feature vectors by ``weights``, unpacking in batches to limit memory use on long pages."""
        splits = (
            np.array_split(features, len(features) // BLOCK_BATCH_SIZE + 1)
            for features in self
        )
        return np.concatenate(
            [PackedBlocks(*batch).vectors() @ weights for batch in zip(*splits)]
        )


def fit_block_labeller(
    pages: DataFrame,
    sample_pages: int = 256,
    sample_bytes: int = 16 << 20,
    layouts: int = 4096,
    epochs: int = 4,
    seed: int = 0,
) -> Weights:
    """Train the labeller on at most ``sample_pages`` rows (``page_id``, ``html``) and ``sample_bytes`` bytes.

    The sample is augmented with ``layouts`` synthetic pages built from its paragraphs, or random words if it has none.
    """
    page_ids = pages.select("page_id").dropna()
    sample = collect_training_sample(
        pages, "page_id", "html", sample_pages, sample_bytes, among=page_ids
    )
    examples, paragraphs = [], []
    for page in sample["html"].to_pylist():
        if page.lower().count("<article") == 1:
            blocks = parse_text_blocks(page)
            examples.append((blocks, labels := list(map(_weak_label, blocks))))
            paragraphs += [
                block.text for block, label in zip(blocks, labels) if label != 0
            ]
    generator = SyntheticPageGenerator(paragraphs, random.Random(seed))
    for page, article_texts in (generator.page() for _ in range(layouts)):
        blocks = parse_text_blocks(page)
        examples.append((blocks, [block.text in article_texts for block in blocks]))
    return train_labeller(examples, epochs, seed)


def _weak_label(block: Block) -> float:
    """Return 0 outside the page's only article, 1 for its top-level paragraphs and headings, and NaN otherwise."""
    if not block.path.articles:
        return 0.0
    return (
        1.0
        if block.path.steps == 1 and block.tag in ("p", "h1", "h2", "h3")
        else np.nan
    )


def train_labeller(
    examples: Sequence[tuple[list[Block], list[float]]], epochs: int, seed: int = 0
) -> Weights:
    """Train the network on each page's blocks and labels. Long pages are split into chunks."""
    rng = np.random.default_rng(seed)
    chunks = [
        (
            blocks[start : start + TRAINING_BLOCKS],
            labels[start : start + TRAINING_BLOCKS],
        )
        for blocks, labels in examples
        for start in range(0, len(blocks), TRAINING_BLOCKS)
    ]
    chunks.sort(key=lambda chunk: len(chunk[0]) * rng.uniform(1, 2))
    batches = []
    for start in range(0, len(chunks), PAGES_PER_BATCH):
        pages, labels = zip(*chunks[start : start + PAGES_PER_BATCH])
        batches.append(
            (
                pack_blocks(pages),
                _count_blocks(pages),
                np.concatenate(labels).astype(np.float32),
            )
        )

    optimiser = Adam(init_weights(pack_blocks([]).vectors().shape[1], rng), 0.0)
    for _ in range(epochs):
        for batch_index in rng.permutation(len(batches)):
            packed, lengths, labels = batches[batch_index]
            vectors = packed.vectors()
            vectors[:, :WORD_BUCKETS] *= (
                rng.random(WORD_BUCKETS) > WORD_DROPOUT
            ) / np.float32(1 - WORD_DROPOUT)
            optimiser.rate = 0.015 * (1 - optimiser.steps / (epochs * len(batches)))
            optimiser.step(
                ForwardPass(optimiser.weights, vectors, lengths).gradients(labels)
            )
    return optimiser.weights


def extract_main_text(pages: DataFrame, labeller: Weights) -> DataFrame:
    """Return ``page_id``, ``url``, the extracted article ``text``, ``n_blocks`` and ``n_kept_blocks`` for each row.

    The text contains the kept blocks in page order, one per line. It is empty for null or empty HTML and for pages
    without an article. Long pages are not truncated. Duplicate rows and null ids or URLs get no special handling,
    other columns are ignored regardless of name, and empty input returns no rows. The input is scanned once.
    """

    def extract_batch(batch: pa.Array) -> dict:
        parsed = [parse_text_blocks(page) for page in batch.to_pylist()]
        articles = [
            list(compress(blocks, labels))
            for blocks, labels in zip(parsed, label_blocks(labeller, parsed))
        ]
        texts = ["\n".join(block.text for block in blocks) for blocks in articles]
        return {
            "text": texts,
            "n_blocks": _count_blocks(parsed),
            "n_kept_blocks": _count_blocks(articles),
        }

    schema = "text string, n_blocks long, n_kept_blocks long"
    return map_texts(
        pages,
        extract_batch,
        schema,
        keep=["page_id", "url"],
        text="html",
        chunk_bytes=1 << 19,
    )


def label_blocks(labeller: Weights, pages: Sequence[list[Block]]) -> list[np.ndarray]:
    """Return a boolean mask of article blocks for each page. Pages of similar length are batched together."""
    lengths, labels = _count_blocks(pages), {}
    length_buckets = np.frexp(lengths)[1]
    for bucket in np.unique(length_buckets):
        indices = np.flatnonzero(length_buckets == bucket)
        logits = ForwardPass(
            labeller, pack_blocks([pages[i] for i in indices]), lengths[indices]
        ).logits
        labels.update(
            zip(
                indices.tolist(),
                np.split(logits > 0, counts_to_offsets(lengths[indices])[1:-1]),
            )
        )
    return [labels[i] for i in range(len(pages))]


def pack_blocks(pages: Sequence[list[Block]]) -> PackedBlocks:
    """Encode all blocks as network input features, without class-name lists or other markup heuristics."""
    blocks = list(chain.from_iterable(pages))
    paths = [block.path for block in blocks]
    packed = b"".join(
        bits.to_bytes(PATH_BITS // 8)
        for path in paths
        for bits in (path.outer, path.inner, path.near)
    )
    words = TokenizedTexts(
        pa.array([block.text.lower() for block in blocks], pa.string())
    )
    flat_indices = words.rows * WORD_BUCKETS + (words.hashes % WORD_BUCKETS).view(
        np.int64
    )
    word_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)

    def one_hot(values: list[int], size: int = COUNT_CAP + 1) -> np.ndarray:
        return np.eye(size, dtype=np.float16)[
            np.minimum(np.array(values, int), size - 1)
        ]

    shape_features = [
        one_hot(
            [zlib.crc32(block.tag.encode()) % LEAF_BUCKETS for block in blocks],
            LEAF_BUCKETS,
        ),
        2
        * one_hot(
            [("", *LANDMARK_TAGS).index(path.landmark) for path in paths],
            len(LANDMARK_TAGS) + 1,
        ),
        2 * one_hot([path.articles for path in paths], 3),
        one_hot([path.steps for path in paths]),
        one_hot([block.closed for block in blocks]),
        one_hot([block.opened for block in blocks]),
        np.column_stack(
            [
                np.log1p(words.counts).clip(0, 5) - 2,
                [3 * block.link_share for block in blocks],
            ]
        ),
    ]
    return PackedBlocks(
        np.frombuffer(packed, np.uint8).reshape(-1, 3 * PATH_BITS // 8),
        (word_counts / (words.counts[:, None] + 4)).astype(np.float16),
        np.concatenate(shape_features, axis=1, dtype=np.float16),
    )


def _count_blocks(pages: Sequence[list[Block]]) -> np.ndarray:
    return np.array([len(blocks) for blocks in pages], np.int64)
