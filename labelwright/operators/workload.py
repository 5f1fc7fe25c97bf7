"""Estimate each scope's workload at a cost linear in its number of labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    contains,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    rint,
    size,
    xxhash64,
)

from labelwright.functions import text
from labelwright.operators.labels import fill_null_labels, normalize_labels
from labelwright.operators.mining import MIN_TOKEN_LENGTH
from labelwright.operators.scaling import join_lookup, materialize, repartition_evenly

SAMPLED_PAIRS_PER_SCOPE = 1000
SKETCH_BITS = 14


def estimate_workload(rows: DataFrame) -> DataFrame:
    """Return ``row_count``, ``distinct_labels``, and estimated ``distinct_keys`` and ``sharing_pairs`` per scope."""
    labels = materialize(
        normalize_labels(
            fill_null_labels(rows).groupBy("scope_id", "input_label").count()
        )
    )
    scope_counts = labels.groupBy("scope_id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_labels"),
        hll_sketch_estimate(hll_sketch_agg(xxhash64("input_key"), SKETCH_BITS)).alias(
            "distinct_keys"
        ),
    )
    return scope_counts.join(
        _estimate_sharing_pairs(labels.drop("count")), "scope_id", "left"
    ).fillna({"sharing_pairs": 0})


def _estimate_sharing_pairs(labels: DataFrame) -> DataFrame:
    """Compute an unbiased estimate of the number of ordered label pairs sharing an n-gram (after Karp and Luby 1983).

    Each n-gram's labels are hashed into enough ``bins`` that only a thousand pairs per scope, plus about
    one per label, collide. Each collision is weighted by ``bins`` divided by the number of n-grams the
    pair shares. Small scopes use a single bin, so their counts are exact.
    """
    labels = repartition_evenly(labels, "scope_id", "input_label")
    ngrams = labels.withColumn(
        "gram", explode(text.distinct_ngrams("input_key", MIN_TOKEN_LENGTH))
    )
    label_count = col("count").cast("double")
    pair_budget = SAMPLED_PAIRS_PER_SCOPE + F.sum(label_count) / 16
    bins_per_scope = (
        ngrams.groupBy("scope_id", "gram")
        .count()
        .groupBy("scope_id")
        .agg(
            greatest(
                ceil(F.sum(label_count * (label_count - 1) / 2) / pair_budget), lit(1)
            ).alias("bins")
        )
    )
    binned = join_lookup(ngrams, bins_per_scope, "scope_id").withColumn(
        "bin", pmod(xxhash64("gram", "input_label"), "bins")
    )
    other_binned = binned.withColumnsRenamed(
        {"input_label": "other_label", "input_key": "other_key"}
    )
    input_ngrams = text.distinct_ngrams("input_key", MIN_TOKEN_LENGTH)
    shared_ngram_count = size(
        F.filter(input_ngrams, lambda ngram: contains("other_key", ngram))
    )
    return (
        binned.join(other_binned, ["scope_id", "gram", "bins", "bin"])
        .filter(col("input_label") < col("other_label"))
        .groupBy("scope_id")
        .agg(
            rint(F.sum(2 * col("bins") / shared_ngram_count))
            .cast("long")
            .alias("sharing_pairs")
        )
    )
