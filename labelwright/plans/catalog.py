"""Registry of built-in jobs by name, used to run them from the command line."""

from labelwright.plans import (
    gates,
    ingestion,
    mappers,
    matchers,
    matching,
    preparation,
    spellings,
    streams,
    tokens,
    upkeep,
)

_ALL_JOBS = (
    ingestion.ingest_label_csv,
    ingestion.ingest_target_csv,
    ingestion.validate_csv_files,
    ingestion.rejected_csv_lines,
    preparation.distinct_targets,
    preparation.label_shape_features,
    preparation.first_rows_per_scope,
    preparation.train_sample_exact_size,
    preparation.train_holdout_split,
    preparation.split_by_key,
    preparation.class_counts,
    preparation.balanced_class_weights,
    preparation.downsample_majority,
    preparation.prior_mapping_confusion,
    preparation.conflicting_manual_labels,
    preparation.approx_workload_size,
    tokens.shared_substring_pairs,
    tokens.label_token_sets,
    tokens.token_vocabulary,
    tokens.approx_token_vocabulary,
    tokens.match_vocabulary,
    tokens.gate_training_table,
    tokens.gate_scoring_vectors,
    tokens.token_catch_all_rates,
    tokens.mined_versus_contained_tokens,
    tokens.extend_vocabulary,
    matching.best_match_jaro_winkler,
    matching.best_match_damerau,
    matching.farthest_match_damerau,
    matching.best_match_jaccard,
    matching.best_match_cosine,
    matching.best_match_lcs,
    matching.top_candidates,
    matching.nominate_candidates,
    matching.nominate_candidates_farthest,
    matching.matcher_training_table,
    matching.resolve_by_vote,
    matching.map_by_lookup_then_match,
    matching.map_by_nearest_example,
    matching.export_mapped_labels,
    matching.score_manual_mappings,
    matching.measure_hit_rates,
    matching.score_threshold_curve,
    matching.manual_labels_missing_from_dictionary,
    matching.target_precision_recall,
    matching.approx_score_quantiles,
    matching.review_queue,
    spellings.confusable_targets,
    spellings.spelling_families,
    spellings.propagate_manual_labels,
    spellings.approx_match_all_dictionaries,
    upkeep.merge_label_reviews,
    upkeep.apply_target_changes,
    upkeep.refresh_nominations,
    upkeep.replay_arrivals_as_of,
    upkeep.propose_new_targets,
    gates.train_and_score_gate,
    gates.gate_confusion_matrix,
    gates.gate_cross_validation,
    gates.gate_downsampled,
    gates.gate_forest_size_sweep,
    gates.train_shared_gate,
    gates.prune_gate_features,
    matchers.train_matcher,
    matchers.matcher_with_score,
    matchers.matcher_on_selected_features,
    matchers.train_shared_matcher,
    mappers.train_from_csv,
    mappers.training_readiness,
    mappers.train_two_stage,
    mappers.train_original_recipe,
    mappers.store_and_reload_bundles,
    mappers.resume_training,
    mappers.retrain_changed_scopes,
    mappers.map_incoming_labels,
    mappers.map_holdout_rows,
    mappers.auto_accept_mappings,
    mappers.promote_better_models,
    mappers.rank_feature_importance,
    streams.stream_map_labels,
    streams.stream_nominate_candidates,
    streams.stream_new_keys,
    streams.stream_daily_coverage,
    streams.stream_review_upserts,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
