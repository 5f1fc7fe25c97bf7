"""Build, index and extend vocabularies of mined tokens, and match them against labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    size,
    sort_array,
    try_divide,
)

from labelwright.functions import text
from labelwright.operators.containment import (
    TOKEN_COLS,
    find_contained_tokens,
    add_label_tokens,
    find_tokens_per_key,
)
from labelwright.operators.labels import (
    distinct_keys,
    distinct_labels,
    filter_labelled,
    normalize_labels,
)
from labelwright.operators.mining import mine_tokens
from labelwright.operators.scaling import join_lookup, materialize, rank_within


def index_tokens(vocabulary: DataFrame) -> DataFrame:
    """Add ``token_index``, the token's zero-based position within its scope in code point order."""
    return rank_within(vocabulary, ["scope_id"], ["token"], "token_index")


def build_token_vocabulary(rows: DataFrame) -> DataFrame:
    """Build each scope's indexed vocabulary. ``label_count`` counts the distinct raw labels a token was mined from."""
    label_counts = distinct_labels(rows).groupBy("scope_id", "input_key").count()
    by_token = (
        mine_tokens(rows)
        .join(label_counts, ["scope_id", "input_key"])
        .groupBy(*TOKEN_COLS)
    )
    return index_tokens(by_token.agg(F.sum("count").alias("label_count")))


def collect_tokens_per_key(key_tokens: DataFrame, name: str = "tokens") -> DataFrame:
    """Aggregate ``scope_id, input_key, token`` rows into one sorted array per key, bounded by the key's length."""
    return key_tokens.groupBy("scope_id", "input_key").agg(
        sort_array(collect_set("token")).alias(name)
    )


def attach_tokens(
    rows: DataFrame, key_tokens: DataFrame, how: str = "left", name: str = "tokens"
) -> DataFrame:
    """Add the sorted array of each row's tokens. With ``how='inner'``, rows without tokens are dropped."""
    return _attach_arrays(rows, collect_tokens_per_key(key_tokens, name), how, name)


def _attach_arrays(
    rows: DataFrame, tokens_per_key: DataFrame, how: str, name: str
) -> DataFrame:
    joined = join_lookup(
        normalize_labels(rows), tokens_per_key, ["scope_id", "input_key"], how
    )
    return joined.withColumn(name, coalesce(name, array().cast("array<string>")))


def match_vocabulary(
    rows: DataFrame, vocabulary: DataFrame, are_distinct: bool = False
) -> DataFrame:
    """Add ``tokens``, the scope's vocabulary tokens that occur in the row's key.

    Set ``are_distinct`` to reduce shuffling if every row has a scope and labels are unique within each scope.
    """
    if (
        are_distinct
        and (matched := add_label_tokens(normalize_labels(rows), vocabulary))
        is not None
    ):
        return matched
    # The size of the token lists is unknown until both sides are shuffled, when a broadcast would only add a job.
    return _attach_arrays(
        rows,
        find_tokens_per_key(distinct_keys(rows), vocabulary).hint("merge"),
        "left",
        "tokens",
    )


def format_token_list(tokens: Column | str = "tokens") -> Column:
    """Join an array of tokens into a space-separated string."""
    return array_join(tokens, " ")


def token_count(tokens: Column | str = "tokens") -> Column:
    return size(tokens).cast("long")


def with_vocabulary_size(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``vocabulary_size``, the number of tokens in the row's scope."""
    sizes = vocabulary.groupBy("scope_id").agg(count("*").alias("vocabulary_size"))
    return join_lookup(rows, sizes, "scope_id", "left").fillna({"vocabulary_size": 0})


def index_new_tokens(vocabulary: DataFrame, mined: DataFrame) -> DataFrame:
    """Return the ``mined`` tokens missing from ``vocabulary``, indexed from its end so existing indices stay stable."""
    new_tokens = materialize(
        mined.select(*TOKEN_COLS).join(vocabulary, TOKEN_COLS, "left_anti")
    )
    indexed = with_vocabulary_size(index_tokens(new_tokens), vocabulary)
    return indexed.select(
        *TOKEN_COLS, (col("vocabulary_size") + col("token_index")).alias("token_index")
    )


def compute_catch_all_rates(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the labelled rows containing each token, and compute their catch-all rate and lift over the scope rate."""
    per_key = materialize(
        normalize_labels(filter_labelled(rows))
        .groupBy("scope_id", "input_key")
        .agg(
            count("*").alias("labelled_rows"),
            count_if(text.is_catch_all("manual_label")).alias("catch_all_rows"),
        )
    )
    count_cols = ["labelled_rows", "catch_all_rows"]
    totals = [F.sum(name).alias(name) for name in count_cols]
    rate = try_divide("catch_all_rows", "labelled_rows")
    per_token = (
        find_contained_tokens(per_key, vocabulary)
        .join(per_key, ["scope_id", "input_key"])
        .groupBy(*TOKEN_COLS)
        .agg(*totals)
    )
    per_scope = (
        per_key.groupBy("scope_id")
        .agg(*totals)
        .select("scope_id", rate.alias("scope_rate"))
    )
    tokens = (
        vocabulary.select(*TOKEN_COLS)
        .join(per_token, TOKEN_COLS, "left")
        .fillna(0, count_cols)
    )
    return join_lookup(tokens, per_scope, "scope_id", "left").select(
        *TOKEN_COLS,
        *count_cols,
        rate.alias("catch_all_rate"),
        try_divide(rate, "scope_rate").alias("lift"),
    )


def find_unmined_tokens(rows: DataFrame) -> DataFrame:
    """Find labels containing vocabulary tokens not mined from them, with ``mined``, ``contained`` and ``extra`` arrays."""
    mined = materialize(mine_tokens(rows))
    labels = attach_tokens(distinct_labels(rows), mined, name="mined")
    contained = match_vocabulary(
        labels, mined.select(*TOKEN_COLS).distinct()
    ).withColumnRenamed("tokens", "contained")
    return contained.withColumn("extra", array_except("contained", "mined")).filter(
        size("extra") > 0
    )
