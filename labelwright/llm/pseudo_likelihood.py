"""Language-model scoring by masked pseudo-likelihood.

A window network predicts each masked token from the two tokens on either side of it.
A document's score is the sum of these conditional log-probabilities (Besag, 1975; Salazar et al., 2020).

Tokens are whitespace-separated words. The ``window_network`` predicts a token's class, and corpus counts give the
token's probability within that class. Common words have dedicated embeddings and classes. Rarer words share an
embedding by prefix and suffix, and a class by prefix, suffix and frequency band.

Counts for all distinct tokens are stored in a distributed table that grows with the corpus. The counts of a bounded
number of common tokens are shipped with each task. Only rare tokens are looked up with a join, which avoids hot keys.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    length,
    lit,
    log,
    ltrim,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from labelwright.llm.arrays import to_list_array, sliding_int_view, expand_runs, mix64
from labelwright.llm.batches import map_texts, rebatch_by_text_size, text_or_empty
from labelwright.llm.frames import eager_shuffle_cleanup, materialize_and_cleanup
from labelwright.llm.learning import Weights
from labelwright.llm.window_network import (
    BOUNDARY,
    Optimizer,
    pack_sequences,
    init_weights,
    flatten_weights,
    compute_log_probs,
    unflatten_weights,
)
from labelwright.llm.words import TokenizedTexts
from labelwright.operators.scaling import join_lookup
from labelwright.session import (
    default_settings,
    discarding_steps,
    new_intermediate_path,
)

# Number of hash buckets per affix. A token's low bits store the buckets of the word's two-byte prefix and suffix.
AFFIX_HASHES = 64
SUBWORDS = AFFIX_HASHES**2

# Pseudo-count for an out-of-vocabulary token. Each class reserves a count of one for such tokens.
UNSEEN_COUNT = 0.001

# Within an epoch, the shard count grows by a factor of 2**ROUND_GROWTH_BITS per round.
ROUND_GROWTH_BITS = 3

# Buffers of this size are reused by both the JVM and the Python worker; larger ones are reallocated for every batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
# One concurrent writer per round lets tasks skip sorting their documents by round before writing.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "12"}
# Encoded tokens compress poorly.
_PLAIN_PARQUET_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
_AFFIX_HASH_LOOKUP = (
    mix64(np.arange(1 << 16, dtype=np.uint64)) & (AFFIX_HASHES - 1)
).astype(np.uint16)
_CODE_DTYPE = np.dtype([("vector", "<u2"), ("class", "<u2")])
_TOKEN_COUNT_BATCH_SIZE = 1 << 22
# Logarithms are summed as fixed-point integers in this unit, so the result does not depend on summation order.
_LOG_UNIT = 2.0**-24


class ModelSizes(NamedTuple):
    """Vocabulary and network dimensions.

    The ``word_vectors`` most frequent tokens have dedicated input embeddings. The first ``word_groups`` groups hold
    single-token classes, 2,048 in total by default. All other tokens map to ``endings`` additional groups, each with
    ``beginnings`` classes per frequency band. ``band_ranks`` sets the band boundaries, and the last band holds the
    tokens outside the ``common_tokens`` whose counts are shipped with each task.
    """

    word_vectors: int = 8192
    word_groups: int = 32
    endings: int = 32
    beginnings: int = 16
    band_ranks: tuple[int, ...] = (8192, 65_536)
    common_tokens: int = 1 << 19
    vector_size: int = 16
    hidden_size: int = 32

    @property
    def members(self) -> int:
        return self.beginnings * (len(self.band_ranks) + 2)

    @property
    def classes(self) -> int:
        return (self.word_groups + self.endings) * self.members

    @property
    def inputs(self) -> int:
        return BOUNDARY + 1 + SUBWORDS + self.word_vectors

    def classes_of(self, tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the class id of each token. Tokens outside the common vocabulary have rank -1."""
        prefixes, suffixes = np.divmod(np.arange(SUBWORDS), AFFIX_HASHES)
        subword_classes = (
            self.word_groups + suffixes % self.endings
        ) * self.members + prefixes % self.beginnings
        bands = sum(
            ranks.view(np.uint64) >= rank for rank in (*self.band_ranks, 1 << 63)
        )
        classes = subword_classes[tokens & (SUBWORDS - 1)] + bands * self.beginnings
        top_idx = np.flatnonzero(
            ranks.view(np.uint64) < self.word_groups * self.members
        )
        classes[top_idx] = (
            np.arange(self.word_groups * self.members)
            .reshape(-1, self.members)
            .T.ravel()[ranks[top_idx]]
        )
        return classes


class Vocabulary(NamedTuple):
    """Corpus statistics shipped with each task: ``common`` tokens by descending frequency, and log counts."""

    sizes: ModelSizes
    common: pd.Index
    log_counts: np.ndarray
    log_class_counts: np.ndarray

    def encode(self, words: TokenizedTexts) -> "Tokens":
        tokens = words_to_tokens(words)
        ranks = self.common.get_indexer(tokens)
        vectors = np.where(
            ranks.view(np.uint64) < self.sizes.word_vectors,
            ranks + SUBWORDS,
            tokens & (SUBWORDS - 1),
        )
        return Tokens(
            tokens, ranks, BOUNDARY + 1 + vectors, self.sizes.classes_of(tokens, ranks)
        )


class Tokens(NamedTuple):
    """Per-word token hash, frequency rank (-1 for rare tokens), embedding index and class id."""

    values: np.ndarray
    ranks: np.ndarray
    vectors: np.ndarray
    classes: np.ndarray


class WindowModel(NamedTuple):
    """A trained model. ``counts`` holds the ``occurrences`` of every ``token`` in the corpus."""

    counts: DataFrame
    vocabulary: Vocabulary
    weights: Weights


def words_to_tokens(words: TokenizedTexts) -> np.ndarray:
    """Hash each word to a 64-bit token, with its prefix and suffix hashes in the low bits."""
    byte_pairs = sliding_int_view(words.data, "<u2")
    one_byte_idx = np.flatnonzero(words.ends - words.starts == 1)
    prefixes = byte_pairs[words.starts]
    suffixes = byte_pairs[words.ends - 2]
    prefixes[one_byte_idx] = suffixes[one_byte_idx] = suffixes[one_byte_idx] >> 8
    subwords = _AFFIX_HASH_LOOKUP.take(
        prefixes
    ) * AFFIX_HASHES + _AFFIX_HASH_LOOKUP.take(suffixes)
    return (words.hashes * SUBWORDS + subwords).view(np.int64)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Count the occurrences of each ``token`` across all texts, pre-aggregating in each task before the shuffle."""

    def aggregate_counts(arrays: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(arrays), return_counts=True)),
            ["token", "occurrences"],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch_by_text_size(batches):
            buffer.append(words_to_tokens(TokenizedTexts(batch[0])))
            if sum(map(len, buffer)) >= _TOKEN_COUNT_BATCH_SIZE:
                yield aggregate_counts(buffer)
                buffer = []
        if buffer:
            yield aggregate_counts(buffer)

    partials = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "token long, occurrences long"
    )
    return _merge_partial_sums(partials, "token", "occurrences")


def fit_window_model(
    docs: DataFrame,
    epochs: int = 1,
    learning_rate: float = 0.005,
    seed: int = 0,
    sizes: ModelSizes = ModelSizes(),
    tokens_per_shard: int = 2_000_000,
) -> WindowModel:
    """Count the tokens in the ``text`` column and train the network on all of them for ``epochs`` epochs.

    Documents are encoded once and hash-partitioned by ``doc_id`` and text into shards of about ``tokens_per_shard``
    tokens. In each round, its shards run gradient descent from the current weights and Spark averages the results.
    The first round uses a single shard to give the later shards a common warm start. The weights therefore depend
    on the rows, not on their storage layout. With no epochs or no words, the result is a smoothed unigram model.
    """
    if max(sizes.inputs, sizes.classes) > 1 << 16:
        raise ValueError(
            "a model may have 65,536 input vectors and as many classes at most"
        )
    with default_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        counts = materialize_and_cleanup(count_tokens(docs))
    vocabulary = _build_vocabulary(counts, sizes)
    log_counts_by_group = vocabulary.log_class_counts.reshape(-1, sizes.members)
    weights = init_weights(
        log_counts_by_group, sizes.inputs, sizes.vector_size, sizes.hidden_size, seed
    )
    n_shards = int(np.exp(log_counts_by_group).sum()) // tokens_per_shard + 1
    with discarding_steps(docs.sparkSession), eager_shuffle_cleanup(docs.sparkSession):
        rounds = (
            _encode_training_rounds(docs, vocabulary, n_shards, seed) if epochs else []
        )
        for round_idx, round_df in enumerate(rounds * epochs):
            weights = _train_and_average_shards(
                round_df, weights, learning_rate, seed + round_idx, tokens_per_shard
            )
    return WindowModel(counts, vocabulary, weights)


def score_documents(docs: DataFrame, model: WindowModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_pseudo_likelihood`` (in nats) and ``pseudo_perplexity`` for each row.

    Texts are scored without truncation, and duplicate rows and null ids get no special handling. Out-of-vocabulary
    tokens use ``UNSEEN_COUNT``. Null texts and texts without words get a score of 0 and a null perplexity. Extra
    columns are ignored regardless of name, and empty input returns no rows.
    """
    counts, vocabulary, weights = model

    def score_batch(texts: pa.Array) -> dict:
        words = TokenizedTexts(texts)
        tokens = vocabulary.encode(words)
        sums = np.bincount(
            words.rows,
            log_probabilities(vocabulary, weights, words, tokens),
            len(texts),
        )
        rare_idx = np.flatnonzero(tokens.ranks < 0)
        rare_tokens = to_list_array(
            tokens.values[rare_idx], np.diff(rare_idx.searchsorted(words.bounds))
        )
        return {
            "n_tokens": words.counts,
            "partial_sum": sums.astype(float),
            "rare_tokens": rare_tokens,
        }

    scored = map_texts(
        docs, score_batch, "n_tokens long, partial_sum double, rare_tokens array<long>"
    )
    with default_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        # Row ids distinguish duplicate rows. Materialize them immediately so they cannot change on a retry.
        scored = materialize_and_cleanup(
            scored.withColumn("row", monotonically_increasing_id())
        )
    rare_counts = join_lookup(
        scored.select("row", explode("rare_tokens").alias("token")),
        counts.hint("merge"),
        "token",
        "left",
    )
    fixed_point_log = (
        log(coalesce("occurrences", lit(UNSEEN_COUNT))) / _LOG_UNIT
    ).cast("long")
    rare_sums = rare_counts.groupBy("row").agg(
        (F.sum(fixed_point_log) * _LOG_UNIT).alias("rest")
    )
    total = (col("partial_sum") + zeroifnull("rest")).alias("log_pseudo_likelihood")
    totals = scored.join(rare_sums, "row", "left").select("doc_id", "n_tokens", total)
    return totals.withColumn(
        "pseudo_perplexity", exp(-try_divide("log_pseudo_likelihood", "n_tokens"))
    )


def log_probabilities(
    vocabulary: Vocabulary, weights: Weights, words: TokenizedTexts, tokens: Tokens
) -> np.ndarray:
    """Return each word's log-probability given its left and right context, assuming a count of 1 for rare tokens."""
    inputs, targets, positions = pack_sequences(
        words.rows, tokens.vectors, tokens.classes
    )
    in_class_log_probs = (
        vocabulary.log_counts[tokens.ranks]
        - vocabulary.log_class_counts[tokens.classes]
    )
    return (
        compute_log_probs(weights, inputs, targets).ravel()[positions]
        + in_class_log_probs
    )


def _merge_partial_sums(partials: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Merge per-task partial sums by key. Repartition first, since another map-side aggregation gains little."""
    return (
        partials.repartition(key_col)
        .groupBy(key_col)
        .agg(F.sum(value_col).alias(value_col))
    )


def _build_vocabulary(counts: DataFrame, sizes: ModelSizes) -> Vocabulary:
    """Build the vocabulary using the smallest power-of-two count threshold that keeps at most ``common_tokens``."""
    subword = pmod("token", SUBWORDS).alias("subword")
    level = (length(F.bin("occurrences")) - 1).alias("level")
    histogram = (
        counts.groupBy(subword, level).agg(count("*"), F.sum("occurrences")).toArrow()
    )
    subwords, levels, n_distinct, totals = (
        column.to_numpy() for column in histogram.columns
    )
    min_count = 2 ** int(
        np.count_nonzero(
            np.bincount(levels, n_distinct)[::-1].cumsum() > sizes.common_tokens
        )
    )
    common = counts.where(col("occurrences") >= min_count).toArrow()
    common = common.sort_by([("occurrences", "descending"), ("token", "ascending")])
    tokens, occurrences = (column.to_numpy() for column in common.columns)

    def sum_by_class(
        values: np.ndarray, ranks: np.ndarray | int, frequencies: np.ndarray
    ) -> np.ndarray:
        return np.bincount(
            sizes.classes_of(values, np.zeros_like(values) + ranks),
            frequencies,
            sizes.classes,
        )

    rare_counts = sum_by_class(subwords, -1, totals) - sum_by_class(
        tokens, -1, occurrences
    )
    class_counts = (
        rare_counts + sum_by_class(tokens, np.arange(len(tokens)), occurrences) + 1.0
    )
    # Append a count of 1 for rare tokens, whose rank of -1 indexes the last element.
    return Vocabulary(
        sizes, pd.Index(tokens), np.log(np.append(occurrences, 1)), np.log(class_counts)
    )


def _encode_training_rounds(
    docs: DataFrame, vocabulary: Vocabulary, n_shards: int, seed: int
) -> list[DataFrame]:
    """Write document ``codes`` by round and return one DataFrame per round, with one sorted partition per shard."""

    def encode_batch(texts: pa.Array) -> dict:
        words = TokenizedTexts(texts)
        tokens = vocabulary.encode(words)
        codes = np.empty(len(words.rows), _CODE_DTYPE)
        codes["vector"], codes["class"] = tokens.vectors, tokens.classes
        offsets = pa.py_buffer(words.bounds * _CODE_DTYPE.itemsize)
        return {
            "codes": pa.Array.from_buffers(
                pa.large_binary(), len(texts), [None, offsets, pa.py_buffer(codes)]
            )
        }

    doc_hash = xxhash64(lit(seed), "doc_id", text_or_empty()).alias("draw")
    shard = pmod("draw", lit(n_shards))
    encoded = map_texts(docs, encode_batch, "codes binary", keep=[doc_hash])
    encoded = encoded.withColumn(
        "round", ceil(length(ltrim(F.bin(shard), lit("0"))) / ROUND_GROWTH_BITS)
    )
    path = new_intermediate_path(docs.sparkSession)
    rounds = []
    start = 0
    with default_settings(
        docs.sparkSession, _SMALL_BATCH_CONF | _CONCURRENT_WRITERS_CONF
    ):
        encoded.write.options(**_PLAIN_PARQUET_OPTIONS).partitionBy("round").parquet(
            path
        )
    stored = docs.sparkSession.read.schema(encoded.schema).parquet(path)
    while start < n_shards:
        end = min(max(start << ROUND_GROWTH_BITS, 1), n_shards)
        round_df = stored.where(col("round") == len(rounds)).repartitionById(
            end - start, (shard - start).cast("int")
        )
        rounds = [*rounds, round_df.sortWithinPartitions("draw").select("codes")]
        start = end
    return rounds


def _train_and_average_shards(
    shards: DataFrame,
    weights: Weights,
    learning_rate: float,
    seed: int,
    tokens_per_shard: int,
) -> Weights:
    """Run one training round and return the average of the shards' parameters, weighted by token count."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = Optimizer(weights, learning_rate, seed)
        n_tokens = 0
        for batch in rebatch_by_text_size(batches, 1 << 20):
            documents = batch["codes"].to_pylist()
            codes = np.frombuffer(b"".join(documents), _CODE_DTYPE)
            rows, _ = expand_runs(
                np.array(list(map(len, documents))) // _CODE_DTYPE.itemsize
            )
            optimizer.learn(*pack_sequences(rows, codes["vector"], codes["class"])[:2])
            n_tokens += len(codes)
        # Fixed-point sums do not depend on task completion order. The last element is the shard's averaging weight.
        flat_weights = np.append(flatten_weights(optimizer.weights), 1.0)
        fixed_point = np.rint(
            flat_weights * (n_tokens / tokens_per_shard * 2**32)
        ).astype(np.int64)
        if n_tokens:
            yield pa.record_batch(
                {"place": np.arange(len(fixed_point)), "units": fixed_point}
            )

    sums_df = _merge_partial_sums(
        shards.mapInArrow(train_shard, "place long, units long"), "place", "units"
    )
    sums = sums_df.toArrow().sort_by("place")["units"].to_numpy()
    return (
        unflatten_weights(weights, (sums / sums[-1]).astype(np.float32))
        if len(sums)
        else weights
    )
