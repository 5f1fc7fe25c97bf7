"""Quality filtering: two heuristic rules, then a calibrated logistic regression on hashed n-grams.

The features are the word unigrams, word bigrams and byte trigrams of the full text, hashed into a fixed-size
vector. The model is fitted on a bounded sample of labelled rows and shipped with each task, so scoring is one
scan with no shuffle.
"""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from labelwright.llm.arrays import sliding_int_view, mix64
from labelwright.llm.batches import map_texts, text_predicate
from labelwright.llm.frames import collect_training_sample
from labelwright.llm.learning import sigmoid
from labelwright.llm.words import TokenizedTexts, build_byte_class_table

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MIN_PROBABILITY = 0.5

FEATURE_BITS = 18
CALIBRATION_FOLDS = 3
BATCH_SIZE = 16
TRAINING_STEPS = 1200

_WORD_CHARACTER_STARTS = build_byte_class_table(rb"[^\x20\x09-\x0d\x80-\xbf]")
_SYMBOLS = build_byte_class_table(rb"[#*$%&|<>]")
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_probability double"
)


class SparseFeatures(NamedTuple):
    """A sparse matrix with a row of unit length for each of ``count`` texts."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.count)


class QualityModel(NamedTuple):
    """N-gram weights (1 MB), plus the slope and intercept that map their weighted sum to calibrated log-odds."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probabilities(self, words: TokenizedTexts) -> np.ndarray:
        """Predict the probability that each text is high quality."""
        return sigmoid(
            self.slope * ngram_features(words).times(self.weights) + self.intercept
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    sample_bytes: int = 12 << 20,
) -> QualityModel:
    """Fit the classifier on the documents listed in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Training uses a stratified sample of at most ``sample_rows`` full texts and ``sample_bytes`` bytes, alternating
    between classes. Rows with a null id or label and rows that fail the heuristic rules are excluded. Out-of-fold
    scores from three folds are calibrated by Platt scaling, then adjusted to the class prior of the full label set.
    If either class is missing, a warning is logged and the model predicts 0.5 for every text, so only the heuristic
    rules affect filtering.
    """
    labelled = labels.select(
        "doc_id", (col("quality").cast("int") > 0).cast("int").alias("quality")
    ).dropna()
    strata = ["quality = 0", "quality = 1"]
    sample = collect_training_sample(
        docs, "doc_id", "text", sample_rows, sample_bytes, labelled, strata
    )
    sample = sample.take(np.random.default_rng(0).permutation(len(sample)))
    batches = []
    for rows in sample.to_batches(BATCH_SIZE):
        rows = rows.filter(
            ~compute_rule_metrics(TokenizedTexts(rows["text"]))["base_failed"]
        )
        if len(rows):
            batches.append(
                (
                    ngram_features(TokenizedTexts(rows["text"])),
                    rows["quality"].to_numpy() > 0,
                )
            )
    n_pos = sum(y.sum() for _, y in batches)
    n_neg = sum((~y).sum() for _, y in batches)
    if not n_pos or not n_neg:
        logging.getLogger(__name__).warning(
            "No quality model can be learnt from %d good and %d bad texts.",
            n_pos,
            n_neg,
        )
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0, 0.0)

    fold_models, margins, y_true = [], [], []
    for fold in range(min(CALIBRATION_FOLDS, len(batches))):
        train_batches = [
            batch for i, batch in enumerate(batches) if i % CALIBRATION_FOLDS != fold
        ]
        weights, bias = _fit_logistic_regression(train_batches or batches)
        fold_models.append((weights, bias))
        for features, y in batches[fold::CALIBRATION_FOLDS]:
            margins.append(features.times(weights) + bias)
            y_true.append(y)
    slope, intercept = platt_scaling(np.concatenate(margins), np.concatenate(y_true))
    weights, bias = (np.mean(values, axis=0) for values in zip(*fold_models))
    label_counts = [
        count for _, count in sorted(labelled.groupBy("quality").count().collect())
    ]
    neg_rate, pos_rate = np.bincount(sample["quality"].to_numpy()) / label_counts
    return QualityModel(
        weights,
        slope,
        intercept + slope * float(bias) + float(np.log(neg_rate / pos_rate)),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """``doc_id``, the ``rule_counts``, ``kept`` and ``quality_probability`` of every row.

    A text is kept if it passes the fixed rules and its probability reaches ``min_probability``. Null and empty
    texts have no words and fail. Long texts are judged whole; repeated rows and null ids are judged like any
    other; other columns are ignored whatever their names; an empty table gives no rows.
    """
    return map_texts(
        docs, lambda texts: _score_texts(texts, model, min_probability), _QUALITY_SCHEMA
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, preserving all input columns."""
    return docs.filter(
        text_predicate(
            lambda texts: _score_texts(texts, model, min_probability)["kept"]
        )
    )


def compute_rule_metrics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the heuristic rule metrics for each text.

    The metrics count words, code points in words, markup symbols, non-blank lines that duplicate an earlier line,
    and words covered by repeated eight-word shingles. ``base_failed`` is true for texts with fewer than 20 words or
    more than 30% repeated words.
    """
    shingle_hashes, shingle_starts = words.shingles(REPEAT_WINDOW)
    shingle_hashes ^= mix64(words.rows[shingle_starts].view(np.uint64))
    order = np.argsort(shingle_hashes)
    duplicate_idx = np.flatnonzero(np.diff(shingle_hashes[order]) == 0)
    repeat_starts = shingle_starts[
        order[np.concatenate([duplicate_idx, duplicate_idx + 1])]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    n_repeat_words = np.bincount(words.rows[is_repeated], minlength=len(words.counts))

    starts = words.text_starts.tolist()
    lines_by_text = (
        list(filter(bytes.strip, words.data[a:b].split(b"\n")))
        for a, b in zip(starts, starts[1:])
    )
    return {
        "n_words": words.counts,
        "word_chars": np.add.reduceat(
            words.mask(_WORD_CHARACTER_STARTS), starts[:-1], dtype=np.int64
        ),
        "n_symbols": np.add.reduceat(words.mask(_SYMBOLS), starts[:-1], dtype=np.int64),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": (words.counts < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * words.counts),
    }


def ngram_features(words: TokenizedTexts) -> SparseFeatures:
    """Build features from the square root of each hashed n-gram's relative frequency within its text."""
    n_texts, (start, end) = len(words.counts), words.text_starts[[0, -1]]
    trigrams = sliding_int_view(words.data, "<u4")[start - 1 : end - 1] & 0xFFFFFF
    row_bits = np.repeat(np.arange(n_texts) << FEATURE_BITS, np.diff(words.text_starts))
    # Drop the trigram centred on the newline between two texts, since it belongs to neither.
    keys = [
        np.delete(
            row_bits | (trigrams * 0x9E3779B1) >> (32 - FEATURE_BITS),
            words.text_starts[1:] - start - 1,
        )
    ]
    for width in (1, 2):
        hashes, shingle_starts = words.shingles(width)
        keys.append(
            words.rows[shingle_starts] << FEATURE_BITS
            | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = (keys >> FEATURE_BITS).astype(np.int32)
    columns = (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
    values = np.sqrt(
        counts / np.bincount(rows, counts, n_texts)[rows], dtype=np.float32
    )
    return SparseFeatures(rows, columns, values, n_texts)


def platt_scaling(margins: np.ndarray, y_true: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log-odds, using Platt's (1999) smoothed targets."""
    n_pos, n_neg = y_true.sum(), (~y_true).sum()
    targets = np.where(y_true, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coef = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(design @ coef)
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + 1e-3 * np.eye(2)
        coef -= np.linalg.solve(hessian, design.T @ (probabilities - targets))
    return float(coef[0]), float(coef[1])


def _fit_logistic_regression(
    batches: list[tuple[SparseFeatures, np.ndarray]],
) -> tuple[np.ndarray, float]:
    """Run mini-batch gradient descent with learning rate decay. The fixed step count acts as regularisation."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    bias = 0.0
    for step in range(TRAINING_STEPS):
        features, y = batches[step % len(batches)]
        updates = (y - sigmoid(features.times(weights) + bias)) * (
            1 - step / TRAINING_STEPS
        )
        np.add.at(
            weights,
            features.columns,
            updates.astype(np.float32)[features.rows] * features.values,
        )
        bias += updates.mean()
    return weights, bias


def _score_texts(
    texts: pa.Array, model: QualityModel, min_probability: float
) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    metrics = compute_rule_metrics(words)
    probabilities = model.probabilities(words)
    is_kept = ~metrics["base_failed"] & (probabilities >= min_probability)
    return {**metrics, "kept": is_kept, "quality_probability": probabilities}
