"""Jobs that train, save, retrain and apply the full two-stage mapper."""

from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from labelwright import training
from labelwright.functions import draws, text
from labelwright.operators import acceptance
from labelwright.operators.labels import join_by_label, filter_labelled
from labelwright.operators.mapper import (
    DEFAULT_TRAINING,
    HOLDOUT_TRAINING,
    LABEL_COLUMNS,
    ORIGINAL_RECIPE,
    Mapper,
    TrainingRun,
    TrainingSettings,
    require_same_probabilities,
    run_training,
    train_mapper,
    training_status,
)
from labelwright.operators.scaling import join_lookup, materialize
from labelwright.plans import upkeep
from labelwright.releases import Releases, count_right
from labelwright.session import (
    run_concurrently,
    discarding_steps,
    new_scratch_path,
    new_intermediate_path,
)
from labelwright.sources import tables
from labelwright.sources.bundles import NAME, BundleStore, bundle_names
from labelwright.sources.stored import StoredTable

CANDIDATE_COLUMNS = ["row_id", "measure", "mapped_label", "scope_id"]
PROBABILITY_COLUMNS = ["catch_all_prob", "match_prob"]


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.labels(spark, data_dir), tables.targets(spark, data_dir)


def _open_bundle_store(spark: SparkSession, model_dir: str | None) -> BundleStore:
    return BundleStore(spark, model_dir or new_scratch_path(spark, "models"))


def _save_all_bundles(store: BundleStore, mapper: Mapper, data_dir: str) -> None:
    """Save every scope's bundle, since a scope may have labels before it is registered to a client."""
    # Materializing the names gives Spark size statistics, so it can broadcast them and avoid shuffling the forests.
    store.save(
        mapper,
        materialize(
            bundle_names(mapper, tables.read_scopes_if_exists(store.spark, data_dir))
        ),
    )


def _train_on_all_rows(
    store: BundleStore, data_dir: str, settings: TrainingSettings
) -> TrainingRun:
    """Train and save models for all scopes, recording skipped scopes in the store's ``untrainable`` table."""
    labels, targets = _read_inputs(store.spark, data_dir)
    run = run_training(labels, targets, settings, gate_all=True, nominate_all=True)
    _save_all_bundles(store, run.mapper, data_dir)
    untrainable = training_status(labels, targets, None, settings).join(
        run.mapper.gate.scopes, "scope_id", "left_anti"
    )
    # A scope can also lose a class when the gate skips labels with no mined tokens.
    StoredTable(store.spark, f"{store.path}/untrainable").replace(
        untrainable.replace("trained", "single_class")
    )
    return run


def _get_holdout_rows(labels: DataFrame) -> DataFrame:
    return filter_labelled(labels).filter(~draws.is_in_training_split("row_id"))


def _is_correct() -> Column:
    return text.is_correct_label("mapped_label", "manual_label").alias("is_right")


def ensure_trained_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> str:
    """Return the path of a model directory with ``train_two_stage`` bundles, training them only if it has none."""
    store = _open_bundle_store(spark, model_dir)
    if not store.exists():
        with discarding_steps(spark):
            _save_all_bundles(
                store, train_mapper(*_read_inputs(spark, data_dir)), data_dir
            )
    return store.path


def train_from_csv(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train both stages from each scope's label and dictionary files, and save them as one bundle."""
    lines = (
        tables.read_table(spark, data_dir, name)
        for name in ("label_csv_lines", "target_csv_lines")
    )
    return training.train_from_lines(
        _open_bundle_store(spark, model_dir), tables.scopes(spark, data_dir), *lines
    )


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scope is trainable, and the reason if not, without fitting any models."""
    return training_status(*_read_inputs(spark, data_dir))


def train_two_stage(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save the gate and matcher, and score every row's candidates.

    Writes the bundles and the ``scores`` and ``untrainable`` (scopes and reasons) tables to ``model_dir``.
    """
    store = _open_bundle_store(spark, model_dir)
    with discarding_steps(spark):
        scored = _train_on_all_rows(store, data_dir, DEFAULT_TRAINING).score_candidates(
            tables.labels(spark, data_dir)
        )
        return (
            StoredTable(spark, f"{store.path}/scores")
            .replace(scored.select(*CANDIDATE_COLUMNS, *PROBABILITY_COLUMNS))
            .read()
        )


def train_original_recipe(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train like ``train_two_stage`` but with the legacy settings, to compare with or reproduce earlier models.

    The gate trains only on each label's mined tokens, the edit distance measure nominates its farthest entry,
    and the matcher weights each key by its squared row count.
    """
    store = _open_bundle_store(spark, model_dir)
    with discarding_steps(spark):
        run = _train_on_all_rows(store, data_dir, ORIGINAL_RECIPE)
        rows = join_by_label(
            tables.labels(spark, data_dir),
            run.gate_examples.withColumn("mines", lit(1)),
            "left",
        )
        in_gate_training = (
            col("mines").isNotNull()
            & col("manual_label").isNotNull()
            & draws.is_in_training_split("row_id")
        )
        scored = run.score_candidates(rows).select(
            *CANDIDATE_COLUMNS,
            in_gate_training.alias("in_gate_training"),
            *PROBABILITY_COLUMNS,
        )
        return StoredTable(spark, f"{store.path}/scores").replace(scored).read()


def store_and_reload_bundles(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Save all bundles, verify that they score identically after reloading, and list their expected features."""
    store = _open_bundle_store(spark, model_dir)
    scopes = tables.scopes(spark, data_dir)
    labels, targets = _read_inputs(spark, data_dir)
    trained = training.train_and_store(store, scopes, labels, targets)
    require_same_probabilities(trained, store.load(scopes), labels)
    features = join_lookup(store.feature_lists(scopes), scopes, "scope_id")
    return features.select("scope_id", *NAME, "stage", "feature_index", "feature_name")


def resume_training(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Interrupt training after the first of two batches, resume it, and report what each run saved."""
    store = _open_bundle_store(spark, model_dir)
    scopes = tables.scopes(spark, data_dir)
    labels, targets = _read_inputs(spark, data_dir)
    list(islice(training.train_in_waves(store, scopes, labels, targets, waves=2), 1))
    reopened_store = BundleStore(spark, store.path)
    list(training.train_in_waves(reopened_store, scopes, labels, targets, waves=1))
    report = training_status(labels, targets, scopes).join(
        reopened_store.catalog().drop("scope_id"), NAME, "left"
    )
    return report.select(
        "scope_id", "status", "train_rows", "vocabulary_size", "stored_in_run"
    )


def retrain_changed_scopes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Apply reviews and dictionary changes, then retrain only the bundles whose inputs changed."""
    store = _open_bundle_store(spark, model_dir)
    scopes = tables.scopes(spark, data_dir)
    if not store.exists():
        training.train_and_store(store, scopes, *_read_inputs(spark, data_dir))
    reviewed_labels = materialize(
        upkeep.merge_label_reviews(spark, data_dir).drop("prior_label")
    )
    updated_targets = materialize(
        upkeep.apply_target_changes(spark, data_dir).withColumnRenamed(
            "target_rank", "target_ord"
        )
    )
    report = training.retrain_changed(
        store,
        scopes,
        reviewed_labels,
        tables.dictionary(spark, data_dir),
        updated_targets,
    )
    return report.join(store.catalog().drop("scope_id"), NAME, "left").select(
        "scope_id",
        "labels_changed",
        "targets_changed",
        "outcome",
        "train_rows",
        "vocabulary_size",
    )


def map_incoming_labels(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Map each incoming label to its canonical label using the saved bundles, and write the predictions.

    If ``model_dir`` is omitted, the bundles are first trained and saved to a new directory.
    """
    arrivals = tables.read_arrivals(spark, data_dir)
    store = BundleStore(spark, model_dir or ensure_trained_models(spark, data_dir))
    with discarding_steps(spark):
        mapped = store.load().map_labels(arrivals)
        predictions = mapped.select(
            *arrivals.columns,
            "has_model",
            "catch_all_prob",
            "mapped_label",
            "match_prob",
        )
        return (
            StoredTable(spark, output_dir or new_scratch_path(spark, "predictions"))
            .replace(predictions)
            .read()
        )


def map_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the full mapper on labelled rows that neither stage was trained on."""
    labels, targets = _read_inputs(spark, data_dir)
    mapped = (
        train_mapper(labels, targets, HOLDOUT_TRAINING)
        .map_labels(_get_holdout_rows(labels))
        .filter("has_model")
    )
    return mapped.select(
        "row_id", "scope_id", "manual_label", "mapped_label", _is_correct()
    )


def auto_accept_mappings(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    percent_right: float = acceptance.TARGET_PRECISION_PERCENT,
) -> DataFrame:
    """Calibrate each scope's confidence threshold on its holdout rows, and accept incoming mappings that meet it.

    Writes the ``thresholds`` table alongside the bundles, and ``accepted`` and ``for_review`` under ``output_dir``.
    """
    store = _open_bundle_store(spark, model_dir)
    output_dir = output_dir or new_scratch_path(spark, "acceptance")
    labels, targets = _read_inputs(spark, data_dir)

    def tag_items(rows: DataFrame, kind: str, id_col: str) -> DataFrame:
        return rows.withColumn("item_kind", lit(kind)).withColumnRenamed(
            id_col, "item_id"
        )

    holdout = tag_items(_get_holdout_rows(labels), "holdout", "row_id")
    all_items = holdout.unionByName(
        tag_items(tables.read_arrivals(spark, data_dir), "arrival", "arrival_id"), True
    )
    is_arrival = col("item_kind") == "arrival"
    with discarding_steps(spark):
        mapper = train_mapper(labels, targets, HOLDOUT_TRAINING)
        _save_all_bundles(store, mapper, data_dir)
        columns = (
            "item_kind",
            "item_id",
            "scope_id",
            "mapped_label",
            acceptance.confidence(),
            _is_correct(),
        )
        mapped = materialize(
            mapper.map_labels(all_items)
            .filter(is_arrival | col("has_model"))
            .select(*columns)
        )
        thresholds = StoredTable(spark, f"{store.path}/thresholds")
        thresholds.replace(
            acceptance.compute_confidence_thresholds(
                mapped.filter(~is_arrival), percent_right
            )
        )
        decisions = acceptance.flag_accepted(mapped.drop("is_right"), thresholds.read())
        decisions = (
            StoredTable(spark, f"{output_dir}/decisions").replace(decisions).read()
        )
    for name, is_accepted in (("accepted", True), ("for_review", False)):
        StoredTable(spark, f"{output_dir}/{name}").replace(
            decisions.filter(is_arrival & (col("is_accepted") == is_accepted))
        )
    return decisions


def promote_better_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Retrain on the reviewed labels and updated dictionaries, and promote the new model only where it is better.

    Both models are evaluated on the same holdout rows. The ``comparison`` table is written to ``model_dir``, a
    ``Releases`` directory. If nothing is deployed yet, models trained on the unreviewed tables are deployed first.
    """
    releases = Releases(spark, model_dir or new_scratch_path(spark, "releases"))
    with discarding_steps(spark):
        # Materialize the merged labels to avoid rejoining the reviews to the full table on every read.
        reviewed_labels = materialize(
            upkeep.merge_label_reviews(
                spark, data_dir, new_intermediate_path(spark)
            ).select(*LABEL_COLUMNS)
        )
        holdout = materialize(_get_holdout_rows(reviewed_labels))

        def predict_holdout(mapper: Mapper, output_col: str) -> DataFrame:
            return materialize(
                mapper.map_labels(holdout).select(
                    "row_id", col("mapped_label").alias(output_col)
                )
            )

        def predict_with_champion() -> DataFrame:
            if not releases.exists():
                releases.serve(
                    releases.add(
                        train_mapper(*_read_inputs(spark, data_dir), HOLDOUT_TRAINING)
                    )
                )
            return predict_holdout(releases.in_service(), "old_label")

        def train_challenger() -> tuple[Mapper, DataFrame]:
            updated_targets = upkeep.apply_target_changes(
                spark, data_dir, new_intermediate_path(spark)
            )
            mapper = train_mapper(
                reviewed_labels,
                updated_targets.withColumnRenamed("target_rank", "target_ord"),
                HOLDOUT_TRAINING,
            )
            return mapper, predict_holdout(mapper, "new_label")

        old_predictions, (challenger, new_predictions) = run_concurrently(
            spark, predict_with_champion, train_challenger
        )
        paired_predictions = materialize(
            holdout.drop("input_label")
            .join(old_predictions, "row_id")
            .join(new_predictions, "row_id")
        )
        version = releases.add(challenger)
        releases.promote(version, count_right(paired_predictions))

        promotion_flags = releases.ledger().select(
            "scope_id", col("version").eqNullSafe(version).alias("is_promoted")
        )
        served_predictions = join_lookup(
            paired_predictions, promotion_flags, "scope_id"
        ).join(predict_holdout(releases.in_service(), "served_label"), "row_id")
        comparison = served_predictions.select(
            *paired_predictions.columns, "is_promoted", "served_label"
        )
        return (
            StoredTable(spark, f"{releases.path}/comparison").replace(comparison).read()
        )


def rank_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each scope's tokens, shape features and matcher features by normalized Gini importance."""
    ranked = train_mapper(*_read_inputs(spark, data_dir)).ranked_importances()
    return ranked.select(
        "scope_id", "stage", "feature_name", "importance", "importance_rank"
    )
