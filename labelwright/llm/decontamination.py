"""Benchmark decontamination: find documents that contain an evaluation item, verbatim or lightly edited.

Every item-sized window of every document gets a SimHash fingerprint of its word bigrams, which are less sensitive to
edits than longer shingles. Multi-index hashing (Norouzi et al., 2012) finds all item fingerprints within a Hamming
radius of it. Each candidate is then verified exactly: its similarity is the weighted fraction of the item's shingles
that the window contains.

Window lengths are grouped into tiers about 25% apart, so the cost is logarithmic in the range of item lengths. An
item is indexed by all its windows in the longest tier that fits, each covering at least 80% of it, and by enough
shorter windows that every long excerpt contains one. Verbatim copies and excerpts therefore have distance zero and
are always found; an edited copy is found if a fingerprint stays within the radius.

A window can pass verification only if most of its shingles occur somewhere in the benchmark. Other windows are pruned
before fingerprinting, which loses no matches and makes the cost of a clean text independent of the number of items.

The corpus is read once and never shuffled. The benchmark is written to shared storage in partitions of about 25,000
typical items. With a single partition, each task builds the index once. With several, a task keeps one index in
memory at a time and iterates over all partitions for each batch.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from labelwright.llm.arrays import counts_to_offsets, expand_runs, mix64
from labelwright.llm.batches import (
    iter_chunk_slices,
    map_texts,
    text_or_empty,
    text_predicate,
)
from labelwright.llm.files import resolve_filesystem, qualify_path
from labelwright.llm.simhash import BitCounts
from labelwright.llm.words import ALPHANUMERIC, TokenizedTexts
from labelwright.operators.scaling import join_lookup, materialize
from labelwright.session import new_intermediate_path

_MATCHES = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "first_word": pa.int64(), "similarity": pa.float64()}
    )
)
_MATCHES_SCHEMA = (
    "matches array<struct<item_id: long, first_word: long, similarity: double>>"
)
_TEXT_BATCH_BYTES = 8 << 20
_CANDIDATE_BATCH_SIZE = 1 << 18

# Scripts written without spaces, where each character counts as a word, and non-ASCII punctuation.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Tibetan}\p{Myanmar}\p{Khmer}]"
)
_PUNCTUATION = r"[\x{2000}-\x{206F}\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"


class MatchSettings(NamedTuple):
    """Criteria for matching an item. ``shingles_per_part`` sets the target size of each benchmark partition."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    max_distance: int = 11
    shingles_per_part: int = 1_000_000


def tokenize_casefolded(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into case-folded alphanumeric words, or single characters for unspaced scripts."""
    texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    # Every character this regex matches takes at least three bytes in UTF-8, so skip it if there are none.
    if np.frombuffer(texts.buffers()[-1], np.uint8).max(initial=0) >= 0xE0:
        texts = pc.replace_substring_regex(
            texts, f"({_UNSPACED_SCRIPTS})|{_PUNCTUATION}", r" \1 "
        )
    return TokenizedTexts(texts, ALPHANUMERIC)


class Shingles(NamedTuple):
    """Case-folded shingles of a batch of texts, each with its hash, leading bigram hash and row index."""

    hashes: np.ndarray
    pairs: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: TokenizedTexts, width: int) -> "Shingles":
        """Build shingles of ``width`` words. Those of text i are at ``bounds[i]:bounds[i + 1]``."""
        hashes, starts = tokens.shingles(width)
        bigram_hashes = mix64(
            mix64(tokens.hashes[starts]) + tokens.hashes[starts + (width > 1)]
        )
        return cls(
            hashes,
            bigram_hashes,
            tokens.rows[starts],
            np.searchsorted(starts, tokens.bounds),
        )


class HammingIndex:
    """Multi-index hash table for finding all fingerprints within Hamming distance ``radius`` of a query.

    In any matching pair, one of the four 16-bit blocks differs by at most ``radius // 4`` bits. Each fingerprint is
    therefore indexed by its four blocks, and a query probes all values within that distance of each of its blocks.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(1 << 16)
        self.flips = values[np.bitwise_count(values) <= radius // 4]
        self.tables = []
        for block in fingerprints.view(np.uint16).reshape(-1, 4).T:
            counts = np.bincount(block, minlength=len(values))
            self.tables.append(
                (
                    counts > 0,
                    counts_to_offsets(counts).astype(np.int32),
                    np.argsort(block).astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching (query indices, fingerprint indices). A pair may appear up to four times."""
        batch_size = _CANDIDATE_BATCH_SIZE // len(self.flips)
        for block, (is_occupied, bounds, entries) in zip(
            queries.view(np.uint16).reshape(-1, 4).T, self.tables
        ):
            for batch_start in range(0, len(queries), batch_size):
                probes = (
                    block[batch_start : batch_start + batch_size, None] ^ self.flips
                ).ravel()
                hits = np.flatnonzero(is_occupied.take(probes))
                starts = bounds.take(probes[hits])
                counts = bounds.take(probes[hits] + 1) - starts
                for chunk in np.array_split(
                    np.arange(len(hits)), counts.sum() // _CANDIDATE_BATCH_SIZE + 1
                ):
                    hit_idx, offsets = expand_runs(counts[chunk])
                    query_idx = batch_start + hits[chunk][hit_idx] // len(self.flips)
                    entry_idx = entries[starts[chunk][hit_idx] + offsets]
                    in_radius = (
                        np.bitwise_count(
                            queries[query_idx] ^ self.fingerprints.take(entry_idx)
                        )
                        <= self.radius
                    )
                    yield query_idx[in_radius], entry_idx[in_radius]


class WindowTier(NamedTuple):
    """Indexed item windows of one ``length``. A candidate window needs ``min_known`` shingles from the benchmark."""

    length: int
    min_known: int
    index: HammingIndex
    items: np.ndarray
    offsets: np.ndarray


class BenchmarkIndex:
    """Search index over the items of one benchmark partition that have the same shingle width."""

    def __init__(self, shingles: pa.Table, settings: MatchSettings) -> None:
        shingles = shingles.sort_by([("item", "ascending"), ("position", "ascending")])
        starts = np.flatnonzero(shingles["position"].to_numpy() == 0)
        self.settings = settings
        self.item_ids = shingles["item_id"].take(starts).to_pylist()
        self.hashes = shingles["shingle"].to_numpy().view(np.uint64)
        self.weights = shingles["weight"].to_numpy()
        self.bounds = np.append(starts, len(shingles))
        sizes = np.diff(self.bounds)
        bit_counts = BitCounts(shingles["pair"].to_numpy().view(np.uint64))
        windows_by_item = (
            item_windows(size, settings.min_similarity) for size in sizes.tolist()
        )
        windows = np.array(
            [
                (item, *span)
                for item, spans in enumerate(windows_by_item)
                for span in spans
            ],
            int,
        ).reshape(-1, 3)
        self.known, self.ladder, max_missing = (
            np.unique(self.hashes),
            [],
            self._spare_shingles(),
        )
        self.may_be_known = np.zeros(
            1 << max(len(self.known).bit_length() + 4, 18), bool
        )
        self.may_be_known[self.known.view(np.int64) & (len(self.may_be_known) - 1)] = (
            True
        )
        for length in np.unique(windows[:, 1]).tolist():
            items, lengths, offsets = windows[windows[:, 1] == length].T
            index = HammingIndex(
                bit_counts.of_stretches(starts[items] + offsets, lengths),
                settings.max_distance,
            )
            self.ladder.append(
                WindowTier(
                    length, length - max_missing[items].max(), index, items, offsets
                )
            )

    def matches(self, shingles: Shingles) -> list[tuple[int, tuple]]:
        """Return the most similar candidate window for each matching (text, item) pair, taking the first on ties."""
        hashes, _, _, bounds = shingles
        best_matches: dict[tuple[int, int], tuple[int, float]] = {}
        for row, item, start in sorted(self._candidates(shingles)):
            best_similarity = best_matches.get((row, item), (0, 0.0))[1]
            if best_similarity < 1:
                size = self.bounds[item + 1] - self.bounds[item]
                window_start = max(start, bounds[row])
                window_end = min(start + size, bounds[row + 1])
                similarity = self._similarity(item, hashes[window_start:window_end])
                if (
                    similarity >= self.settings.min_similarity
                    and similarity > best_similarity
                ):
                    best_matches[row, item] = window_start - bounds[row], similarity
        return [
            (row, (self.item_ids[item], *window))
            for (row, item), window in best_matches.items()
        ]

    def _spare_shingles(self) -> np.ndarray:
        """Return how many of each item's lowest-weight shingles a copy can lack and still reach the threshold."""
        items, _ = expand_runs(np.diff(self.bounds))
        cum_weights = np.append(
            0, np.cumsum(self.weights[np.lexsort((self.weights, items))])
        )
        limits = cum_weights[self.bounds[:-1]] + np.diff(cum_weights[self.bounds]) * (
            1 - self.settings.min_similarity + 1e-6
        )
        return np.bincount(items, cum_weights[1:] <= limits[items]).astype(int)

    def _windows(self, shingles: Shingles) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each tier, yield the starts and lengths of the windows that contain enough benchmark shingles."""
        hashes, _, rows, bounds = shingles
        is_known = self.may_be_known.take(
            hashes.view(np.int64) & (len(self.may_be_known) - 1)
        )
        candidate_hashes = hashes[is_known]
        is_known[is_known] = (
            self.known.take(self.known.searchsorted(candidate_hashes), mode="clip")
            == candidate_hashes
        )
        cum_known = counts_to_offsets(is_known)
        sizes = np.diff(bounds)
        for length, min_known, *_ in self.ladder:
            starts = np.flatnonzero(
                cum_known[length:] - cum_known[:-length] >= min_known
            )
            starts = starts[rows[starts] == rows[starts + length - 1]]
            # Treat a text shorter than the window length as a single window.
            short_rows = np.flatnonzero(
                (sizes > 0)
                & (sizes < length)
                & (np.diff(cum_known[bounds]) >= min_known)
            )
            yield np.append(starts, bounds[short_rows]), np.append(
                np.full(len(starts), length), sizes[short_rows]
            )

    def _candidates(self, shingles: Shingles) -> set[tuple[int, int, int]]:
        """Return (row, item, implied item start) for every fingerprint pair within the Hamming radius."""
        windows = list(self._windows(shingles))
        candidates = set()
        window_ends = np.zeros(len(shingles.pairs), int)
        for starts, lengths in windows:
            window_ends[starts] = np.maximum(window_ends[starts], starts + lengths)
        covered = np.flatnonzero(
            np.maximum.accumulate(window_ends) > np.arange(len(window_ends))
        )
        bit_counts = BitCounts(shingles.pairs[covered])
        for tier, (starts, lengths) in zip(self.ladder, windows):
            for query_idx, entry_idx in tier.index.search(
                bit_counts.of_stretches(covered.searchsorted(starts), lengths)
            ):
                rows = shingles.rows[starts[query_idx]]
                item_starts = starts[query_idx] - tier.offsets[entry_idx]
                candidates.update(
                    zip(
                        rows.tolist(),
                        tier.items[entry_idx].tolist(),
                        item_starts.tolist(),
                    )
                )
        return candidates

    def _similarity(self, item: int, window: np.ndarray) -> float:
        """Return the weighted fraction of the item's shingles in ``window``, matching each occurrence at most once."""
        item_slice = slice(self.bounds[item], self.bounds[item + 1])
        remaining = Counter(window.tolist())
        is_matched = []
        for shingle in self.hashes[item_slice].tolist():
            is_matched.append(remaining[shingle] > 0)
            remaining[shingle] -= 1
        return round(float(np.average(is_matched, weights=self.weights[item_slice])), 9)


class StoredBenchmark:
    """A partitioned benchmark of any size in shared storage. Each task caches one partition's indexes at a time."""

    def __init__(self, folder: str, settings: MatchSettings) -> None:
        self.folder, self.settings = folder, settings
        self._held: dict[str, dict[int, BenchmarkIndex]] = {}

    def matches(self, texts: pa.Array) -> dict:
        """Return a ``matches`` column listing the benchmark items found in each text."""
        tokenized_chunks = {
            chunk.start: tokenize_casefolded(texts[chunk])
            for chunk in iter_chunk_slices(texts)
        }
        matches_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
        for width, index in (
            entry
            for partition in self._parts
            for entry in self._indexes(partition).items()
        ):
            for start, tokens in tokenized_chunks.items():
                for row, match in index.matches(Shingles.of(tokens, width)):
                    matches_by_row[start + row].append(match)
        return {"matches": pa.array(matches_by_row, _MATCHES)}

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that contain no benchmark items."""
        return self.matches(texts)["matches"].value_lengths().to_numpy() == 0

    @cached_property
    def _parts(self) -> list[str]:
        fs, base_path = resolve_filesystem(self.folder)
        entries = fs.get_file_info(FileSelector(base_path))
        return sorted(
            entry.base_name for entry in entries if entry.base_name.startswith("part=")
        )

    def _indexes(self, partition: str) -> dict[int, BenchmarkIndex]:
        if partition not in self._held:
            fs, base_path = resolve_filesystem(self.folder)
            shingles = pq.read_table(
                f"{base_path}/{partition}",
                filesystem=fs,
                partitioning=None,
                use_threads=False,
            )
            widths = sorted(pc.unique(shingles["width"]).to_pylist())
            tables = {
                width: shingles.filter(pc.equal(shingles["width"], width))
                for width in widths
            }
            self._held = {
                partition: {
                    width: BenchmarkIndex(table, self.settings)
                    for width, table in tables.items()
                }
            }
        return self._held[partition]


def window_length(n_shingles: int) -> int:
    """Return the longest tier length that does not exceed ``n_shingles``."""
    length = 1
    while (next_length := length + length // 4 + 1) <= n_shingles:
        length = next_length
    return length


def item_windows(n_shingles: int, min_fraction: float) -> list[tuple[int, int]]:
    """Return an item's index windows as (length, offset). Any contiguous ``min_fraction`` of it fully contains one."""
    excerpt_length = min(
        max(math.ceil(round(min_fraction * n_shingles, 9)), 1), n_shingles
    )
    long_length = window_length(n_shingles)
    short_length = window_length(excerpt_length)
    slack = excerpt_length - short_length
    excerpt_windows = {
        (short_length, offset)
        for offset in range(slack, n_shingles - short_length + 1, slack + 1)
    }
    return sorted(
        excerpt_windows
        | {(long_length, offset) for offset in range(n_shingles - long_length + 1)}
    )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id``, ``first_word`` and ``similarity`` for each (row, item) match.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Texts are tokenized with ``tokenize_casefolded``. A
    shingle shared by n items has weight 1/sqrt(n), which down-weights benchmark boilerplate. An item shorter than a
    shingle matches wherever all its words appear consecutively. Null texts and texts without words never match, and
    long texts are not truncated. Duplicate items count once, duplicate documents are each reported, and null ids are
    preserved. Other columns are ignored regardless of name, and empty inputs produce no rows.
    """
    key_cols = ["doc_id", xxhash64(text_or_empty()).alias("text_hash")]
    return _with_matches(docs, key_cols, benchmark, settings).select(
        "doc_id", "text_hash", inline("matches")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match's ``item_id`` and ``similarity`` per row.

    See ``find_benchmark_items``. Ties are broken by the lowest item id. Clean rows have similarity 0.
    """
    n_items = F.size(array_distinct("matches.item_id")).cast("long")
    sort_keys = transform(
        "matches",
        lambda match: struct(-match.similarity, match.item_id.alias("item_id")),
    )
    return _with_matches(docs, ["doc_id"], benchmark, settings).select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        array_min(sort_keys)["item_id"].alias("item_id"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_items``, preserving all columns. Document text is never shuffled."""
    return docs.filter(
        text_predicate(
            _store_benchmark(benchmark, settings).is_clean, _TEXT_BATCH_BYTES
        )
    )


def _with_matches(
    docs: DataFrame, keep_cols: list, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    find_matches = _store_benchmark(benchmark, settings).matches
    return map_texts(
        docs, find_matches, _MATCHES_SCHEMA, keep_cols, chunk_bytes=_TEXT_BATCH_BYTES
    )


def _store_benchmark(benchmark: DataFrame, settings: MatchSettings) -> StoredBenchmark:
    """Write globally weighted shingles to a new folder, bucketed by item, about ``shingles_per_part`` per partition."""

    def extract_shingles(texts: pa.Array) -> dict:
        tokens, chunks = tokenize_casefolded(texts), []
        for width in range(1, settings.shingle_words + 1):
            hashes, bigram_hashes, rows, bounds = Shingles.of(tokens, width)
            widths = np.minimum(tokens.counts, settings.shingle_words)
            positions = np.arange(len(rows)) - bounds[rows]
            columns = np.array(
                [
                    rows,
                    widths[rows],
                    positions,
                    hashes.view(np.int64),
                    bigram_hashes.view(np.int64),
                ]
            )
            chunks.append(columns[:, widths[rows] == width])
        return dict(
            zip(
                ("row", "width", "position", "shingle", "pair"),
                np.concatenate(chunks, axis=1),
            )
        )

    items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    key_cols = ["item_id", xxhash64("item_id", "text").alias("item")]
    schema = "width long, position long, shingle long, pair long"
    shingles = materialize(map_texts(items, extract_shingles, schema, keep=key_cols))
    weights = shingles.groupBy("shingle").agg(
        (1 / sqrt(count_distinct("item"))).alias("weight")
    )
    partition_id = pmod("item", lit(shingles.count() // settings.shingles_per_part + 1))
    partitioned_df = (
        join_lookup(shingles, weights, "shingle")
        .withColumn("part", partition_id)
        .repartition("part")
    )
    folder = qualify_path(
        benchmark.sparkSession, new_intermediate_path(benchmark.sparkSession)
    )
    partitioned_df.write.partitionBy("part").parquet(folder)
    return StoredBenchmark(folder, settings)
