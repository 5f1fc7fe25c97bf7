"""Jobs that map labels using only string similarity and evaluate match quality."""

from pyspark.sql import DataFrame, SparkSession

from labelwright.operators import evaluation, matcher, matching, precedents
from labelwright.operators.labels import KEY_COLS, distinct_keys, filter_labelled
from labelwright.session import new_scratch_path
from labelwright.sources import export, tables

NUM_SUGGESTIONS = 3
REVIEW_QUEUE_SIZE = 20

MAPPED_ROW_COLUMNS = ["row_id", "scope_id", "mapped_label"]
CANDIDATE_COLUMNS = ["row_id", "measure", "mapped_label", "scope_id"]


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.labels(spark, data_dir), tables.dictionary(spark, data_dir)


def best_match_jaro_winkler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row to the dictionary entry with the highest Jaro-Winkler similarity."""
    return matching.best_match_jaro_winkler(*_read_inputs(spark, data_dir)).select(
        *MAPPED_ROW_COLUMNS, "score"
    )


def best_match_damerau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row to the entry with the lowest Damerau-Levenshtein distance, normalized by the longer key's length."""
    return matching.best_match_damerau(*_read_inputs(spark, data_dir)).select(
        *MAPPED_ROW_COLUMNS, "score"
    )


def farthest_match_damerau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row to the entry with the highest normalized edit distance, for parity with models trained that way."""
    return matching.farthest_match_damerau(*_read_inputs(spark, data_dir)).select(
        *MAPPED_ROW_COLUMNS, "edit_ratio"
    )


def best_match_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row to the dictionary entry with the highest Jaccard similarity of character sets."""
    return matching.best_match_jaccard(*_read_inputs(spark, data_dir)).select(
        *MAPPED_ROW_COLUMNS, "score"
    )


def best_match_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row to the dictionary entry with the highest cosine similarity of character counts."""
    return matching.best_match_cosine(*_read_inputs(spark, data_dir)).select(
        *MAPPED_ROW_COLUMNS, "score"
    )


def best_match_lcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row to the entry with the longest common substring, normalized by the longer key's length."""
    return matching.best_match_lcs(*_read_inputs(spark, data_dir)).select(
        *MAPPED_ROW_COLUMNS, "score"
    )


def top_candidates(
    spark: SparkSession, data_dir: str, count: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return the top `count` entries per distinct key and measure as suggestions for manual mapping."""
    rows, dictionary = _read_inputs(spark, data_dir)
    top_entries = matching.find_top_entries(
        distinct_keys(rows), dictionary, count=count
    )
    return top_entries.select(
        *KEY_COLS, "measure", "match_rank", "mapped_label", "score"
    )


def nominate_candidates(
    spark: SparkSession, data_dir: str, farthest_damerau: bool = False
) -> DataFrame:
    """Select a candidate dictionary key per row for each of three measures, and return all entries with that key."""
    rows, dictionary = _read_inputs(spark, data_dir)
    candidates = matching.generate_key_candidates(
        distinct_keys(rows), dictionary, farthest_damerau
    )
    return matching.attach_candidates(rows, candidates).select(
        *CANDIDATE_COLUMNS, "input_key", "mapped_key", "score"
    )


def nominate_candidates_farthest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidates for models whose Damerau-Levenshtein candidate is the farthest entry, scored by distance."""
    return nominate_candidates(spark, data_dir, farthest_damerau=True)


def matcher_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled row's candidates with the six matcher features and the `is_match` target."""
    rows, dictionary = _read_inputs(spark, data_dir)
    candidates = matcher.build_labelled_candidates(
        rows,
        matcher.build_nomination_features(filter_labelled(rows), dictionary),
        dictionary,
    )
    return candidates.select(*CANDIDATE_COLUMNS, *matcher.MATCHER_FEATURES, "is_match")


def resolve_by_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row to one entry by plurality vote across the similarity measures, without a model."""
    return matching.map_by_vote(*_read_inputs(spark, data_dir)).select(
        *MAPPED_ROW_COLUMNS, "votes"
    )


def map_by_lookup_then_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map incoming labels without a model, trying existing manual mappings, then exact key matches, then voting."""
    mapped = matching.map_by_lookup(
        tables.read_arrivals(spark, data_dir), *_read_inputs(spark, data_dir)
    )
    return mapped.select("arrival_id", "scope_id", "mapped_label", "match_method")


def map_by_nearest_example(
    spark: SparkSession, data_dir: str, gram_length: int = precedents.GRAM_LENGTH
) -> DataFrame:
    """Map each incoming label using its nearest manually mapped example, and include that example's key."""
    arrivals = tables.read_arrivals(spark, data_dir)
    known_labels = tables.labels(spark, data_dir)
    mapped = precedents.map_by_nearest_example(arrivals, known_labels, gram_length)
    return mapped.select(
        "arrival_id", "scope_id", "example_key", "mapped_label", "score"
    )


def export_mapped_labels(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write the vote-based mappings as CSV files per client and category, then read them back."""
    export_dir = export_dir or new_scratch_path(spark, "export")
    export.write_export(
        matching.map_by_vote(*_read_inputs(spark, data_dir)),
        tables.scopes(spark, data_dir),
        export_dir,
    )
    return export.read_export(spark, export_dir)


def score_manual_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each label against its manual mapping on all measures to detect likely mapping errors."""
    return evaluation.manual_mapping_scores(tables.labels(spark, data_dir))


def measure_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-scope hit rates against manual labels for each measure, any measure and the prior mapping."""
    return evaluation.compute_hit_rates(*_read_inputs(spark, data_dir))


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and precision for each measure and score threshold."""
    return evaluation.compute_threshold_curve(*_read_inputs(spark, data_dir))


def manual_labels_missing_from_dictionary(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return manual labels missing from the dictionary, which no candidate can match, each with its nearest entry."""
    return evaluation.find_unlisted_manual_labels(*_read_inputs(spark, data_dir))


def target_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and support of vote-based mapping for each dictionary entry."""
    return evaluation.compute_precision_recall(*_read_inputs(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of best-match scores per scope to find dictionaries that match their labels poorly."""
    return evaluation.compute_score_quantiles(*_read_inputs(spark, data_dir))


def review_queue(
    spark: SparkSession, data_dir: str, count: int = REVIEW_QUEUE_SIZE
) -> DataFrame:
    """Return each scope's most frequent unmapped incoming keys on which the measures disagree."""
    return evaluation.find_ambiguous_keys(
        tables.read_arrivals(spark, data_dir), *_read_inputs(spark, data_dir), count
    )
