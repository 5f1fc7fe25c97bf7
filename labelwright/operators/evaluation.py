"""Evaluation reports for gates, similarity measures, dictionaries and manual labels.

The reports count rows but aggregate duplicates first, so a frequent label costs no more than a rare one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    rint,
    try_divide,
    when,
)

from labelwright.functions import text
from labelwright.functions.measures import SCORE_DECIMALS
from labelwright.operators import matching
from labelwright.operators.labels import (
    KEY_COLS,
    distinct_keys,
    fill_null_labels,
    filter_labelled,
    filter_mapped_to_entry,
    normalize_labels,
    count_ground_truth,
)
from labelwright.operators.matching import NOMINATING_MEASURES
from labelwright.operators.scaling import (
    join_lookup,
    materialize,
    repartition_evenly,
    top_rows,
)

THRESHOLD_STEP_PERCENT = 5
QUANTILE_PERCENTS = (10, 50, 90)
QUANTILE_ACCURACY = 2000


def confusion_matrix(
    scored: DataFrame,
    actual_col: str,
    predicted_col: str,
    group_cols: Sequence[str] = ("scope_id",),
) -> DataFrame:
    """Return the ``row_count`` per group and observed ``actual`` class, split into ``pred_0`` and ``pred_1``."""
    prediction_counts = [
        count_if(col(predicted_col) == value).alias(f"pred_{value}") for value in (0, 1)
    ]
    labelled = scored.filter(col(actual_col).isNotNull())
    return labelled.groupBy(*group_cols, col(actual_col).alias("actual")).agg(
        F.count("*").alias("row_count"), *prediction_counts
    )


def _evaluate_nominations(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each ground-truth count once per measure, with the nomination's ``score`` and ``is_right`` flag.

    A label that equals the ground truth also shares its key, so it is among a measure's candidates
    if and only if it is in the dictionary and that key is nominated.
    """
    ground_truth = materialize(count_ground_truth(rows))
    entries = dictionary.select(
        "scope_id", text.remove_spaces("target_label").alias("truth"), "target_key"
    ).distinct()
    nominations = matching.nominate(
        ground_truth.select(*KEY_COLS).distinct(), dictionary
    )
    joined = join_lookup(
        join_lookup(ground_truth, entries, ["scope_id", "truth"], "left"),
        nominations,
        KEY_COLS,
    )
    return joined.withColumn(
        "is_right", col("mapped_key").eqNullSafe(col("target_key"))
    )


def compute_hit_rates(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute per-scope hit rates against manual mappings for each measure, 'Any' measure and the 'Prior' label."""
    rows = filter_mapped_to_entry(rows)
    hit_conditions = {
        measure: col("is_right") & (col("measure") == measure)
        for measure in NOMINATING_MEASURES
    }
    hit_conditions["Any"] = col("is_right")
    hits = (
        _evaluate_nominations(rows, dictionary)
        .groupBy(*KEY_COLS, "truth", "count")
        .agg(
            *(
                bool_or(is_hit).alias(method)
                for method, is_hit in hit_conditions.items()
            )
        )
        .groupBy("scope_id")
        .agg(
            *(
                F.sum(when(col(method), col("count"))).alias(method)
                for method in hit_conditions
            )
        )
    )
    totals = rows.groupBy("scope_id").agg(
        F.count("*").alias("judged_rows"),
        count_if(text.labels_match("prior_label", "manual_label")).alias("Prior"),
    )
    return (
        totals.join(hits, "scope_id", "left")
        .fillna(0, list(hit_conditions))
        .unpivot(
            ["scope_id", "judged_rows"],
            [*hit_conditions, "Prior"],
            "match_method",
            "hit_rows",
        )
        .select("scope_id", "match_method", "judged_rows", "hit_rows")
        .withColumn("hit_rate", col("hit_rows") / col("judged_rows"))
    )


def compute_threshold_curve(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute coverage and precision on labelled rows for each measure and score threshold, across all scopes."""
    step = THRESHOLD_STEP_PERCENT
    scale = 10**SCORE_DECIMALS
    score_bucket = floor(rint(col("score") * scale) / (step * scale // 100)) * step
    histogram = _evaluate_nominations(rows, dictionary).select(
        "measure",
        score_bucket.alias("threshold_pct"),
        "count",
        when(col("is_right"), col("count")).otherwise(0).alias("right"),
    )
    measures = explode(lit(list(NOMINATING_MEASURES)))
    threshold_grid = rows.sparkSession.range(0, 101, step, 1).select(
        measures, "id", lit(0), lit(0)
    )
    measure_window = Window.partitionBy("measure")
    cumulative_window = measure_window.orderBy(desc("threshold_pct"))
    accepted = F.sum("count").over(cumulative_window)
    correct = F.sum("right").over(cumulative_window)
    return (
        histogram.union(threshold_grid)
        .groupBy("measure", "threshold_pct")
        .agg(F.sum("count").alias("count"), F.sum("right").alias("right"))
        .select(
            "measure",
            "threshold_pct",
            accepted.alias("accepted_rows"),
            correct.alias("right_rows"),
            try_divide(accepted, F.sum("count").over(measure_window)).alias("coverage"),
            try_divide(correct, accepted).alias("right_share"),
        )
    )


def compute_precision_recall(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute the precision and recall of vote-based matching on labelled rows, per dictionary entry."""
    ground_truth = materialize(count_ground_truth(rows))
    predictions = matching.select_by_vote(
        matching.nominate(ground_truth.select(*KEY_COLS).distinct(), dictionary)
    )
    is_correct = col("truth") == text.remove_spaces("mapped_label")
    mapped_counts = (
        join_lookup(ground_truth, predictions, KEY_COLS)
        .groupBy("scope_id", col("mapped_label").alias("target_label"))
        .agg(
            F.sum("count").alias("mapped_rows"),
            F.sum(when(is_correct, col("count"))).alias("right_rows"),
        )
    )
    truth_counts = ground_truth.groupBy("scope_id", "truth").agg(
        F.sum("count").alias("truth_rows")
    )
    entries = dictionary.withColumn("truth", text.remove_spaces("target_label"))
    count_cols = ["truth_rows", "mapped_rows", "right_rows"]
    return (
        join_lookup(entries, truth_counts, ["scope_id", "truth"], "left")
        .join(mapped_counts, ["scope_id", "target_label"], "left")
        .fillna(0, count_cols)
        .select(
            "scope_id",
            "target_label",
            *count_cols,
            try_divide("right_rows", "mapped_rows").alias("hit_precision"),
            try_divide("right_rows", "truth_rows").alias("hit_recall"),
        )
    )


def find_unlisted_manual_labels(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return manual labels not in the dictionary, with ``row_count``, ``nearest_target`` and its Damerau ``score``."""
    label_counts = (
        filter_mapped_to_entry(rows)
        .groupBy("scope_id", "manual_label")
        .agg(F.count("*").alias("row_count"))
    )
    entries = dictionary.select(
        "scope_id", text.remove_spaces("target_label").alias("truth")
    ).distinct()
    ground_truth = label_counts.withColumn("truth", text.remove_spaces("manual_label"))
    unlisted = materialize(
        join_lookup(ground_truth, entries, ["scope_id", "truth"], "left_anti")
    )
    nearest = matching.best_match_damerau(
        unlisted.withColumn("input_label", col("manual_label")), dictionary
    )
    return nearest.select(
        *label_counts.columns, col("mapped_label").alias("nearest_target"), "score"
    )


def manual_mapping_scores(rows: DataFrame) -> DataFrame:
    """Score each distinct pair of input and manual label on every measure. Low scores suggest a mapping error."""
    pair_cols = ["scope_id", "input_label", "manual_label"]
    pairs = repartition_evenly(
        fill_null_labels(filter_mapped_to_entry(rows))
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("row_count")),
        *pair_cols,
    )
    normalized = normalize_labels(normalize_labels(pairs), "manual_label", "mapped_key")
    return matching.add_overlap_features(matching.score_pairs(normalized)).drop(
        "input_key", "mapped_key", "key_len"
    )


def compute_score_quantiles(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the rows' best scores per scope and measure, using mergeable sketches."""
    scored = matching.attach_candidates(
        rows, matching.nominate(distinct_keys(rows), dictionary)
    )
    quantiles = percentile_approx(
        "score", [percent / 100 for percent in QUANTILE_PERCENTS], QUANTILE_ACCURACY
    )
    return scored.groupBy("scope_id", "measure").agg(
        F.count("*").alias("row_count"),
        *(
            quantiles[i].alias(f"score_p{percent}")
            for i, percent in enumerate(QUANTILE_PERCENTS)
        ),
    )


def find_ambiguous_keys(
    incoming_rows: DataFrame, known_rows: DataFrame, dictionary: DataFrame, count: int
) -> DataFrame:
    """Return each scope's ``count`` most frequent unmapped keys for which the measures disagree on the best entry."""
    frequencies = (
        normalize_labels(incoming_rows)
        .groupBy(*KEY_COLS)
        .agg(F.count("*").alias("arrivals"))
    )
    unmapped = materialize(
        frequencies.join(
            distinct_keys(filter_labelled(known_rows)), KEY_COLS, "left_anti"
        )
    )
    label_cols = [f"{prefix}_label" for prefix in NOMINATING_MEASURES.values()]
    best_matches = matching.pivot_nominations(matching.nominate(unmapped, dictionary))
    ambiguous = unmapped.join(
        best_matches.filter(least(*label_cols) != greatest(*label_cols)), KEY_COLS
    )
    review_queue = top_rows(
        ambiguous, ["scope_id"], [desc("arrivals"), "input_key"], count, "queue_rank"
    )
    return review_queue.select(*KEY_COLS, "queue_rank", "arrivals", *label_cols)
