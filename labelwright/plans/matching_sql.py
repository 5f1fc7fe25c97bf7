"""DuckDB reference queries for the matching jobs, scoring every key against every dictionary entry."""

from labelwright.plans.common_sql import (
    ARRIVALS_CTE,
    CANDIDATES_CTE,
    CONSENSUS_CTE,
    ENTRIES_CTE,
    LABEL_ROWS_CTE,
    build_common_substrings_cte,
    key,
    build_query,
    build_ranking_cte,
    same_label,
    score,
)

_MATCHED_ROWS_CTES = (
    f"{LABEL_ROWS_CTE},{ENTRIES_CTE},{build_ranking_cte('label_rows')},{CANDIDATES_CTE}"
)
_MATCHED_ARRIVALS_CTES = f"{LABEL_ROWS_CTE},{ARRIVALS_CTE},{ENTRIES_CTE},{build_ranking_cte('arrivals')},{CANDIDATES_CTE}"
_MAX_LENGTH_EXPR = "greatest(length(a), length(b))"
_IS_CORRECT_EXPR = same_label("mapped_label", "manual_label")


def _build_best_match_query(
    score_expr: str,
    score_col: str = "score",
    helpers: tuple[str, ...] = (),
    source: str = "pairs",
) -> str:
    return build_query(
        LABEL_ROWS_CTE,
        ENTRIES_CTE,
        """pairs AS (
            SELECT scope_id, input_key AS a, target_key AS b, target_label, target_ord
            FROM (SELECT DISTINCT scope_id, input_key FROM label_rows) JOIN entries USING (scope_id)
        )""",
        *helpers,
        f"""best AS (
            SELECT scope_id, a AS input_key, target_label, ({score_expr})::DOUBLE AS score FROM {source}
            QUALIFY row_number() OVER (PARTITION BY scope_id, a ORDER BY round(score, 9) DESC, target_ord) = 1
        )""",
        f"""SELECT row_id, scope_id, target_label AS mapped_label, score AS {score_col}
        FROM label_rows LEFT JOIN best USING (scope_id, input_key)""",
    )


BEST_BY_JARO_WINKLER = _build_best_match_query(score("JaroWinkler", "a", "b"))
BEST_BY_DAMERAU = _build_best_match_query(score("DamerauLevenshtein", "a", "b"))
BEST_BY_JACCARD = _build_best_match_query(score("Jaccard", "a", "b"))
FARTHEST_BY_DAMERAU = _build_best_match_query(
    f"coalesce(damerau_levenshtein(a, b) / nullif({_MAX_LENGTH_EXPR}, 0), 1)",
    "edit_ratio",
)

BEST_BY_COMMON_SUBSTRING = _build_best_match_query(
    f"coalesce(length(token) / {_MAX_LENGTH_EXPR}, 0)",
    helpers=(build_common_substrings_cte("shared", "pairs"),),
    source="pairs LEFT JOIN shared USING (a, b)",
)

BEST_BY_COSINE = _build_best_match_query(
    "CASE WHEN a = '' OR b = '' THEN 0 ELSE list_cosine_similarity(x.counts, y.counts) END",
    helpers=(
        """characters AS (
            SELECT k,
                [(length(k) - length(replace(k, chr(code::INT), '')))::DOUBLE FOR code IN range(48, 123)] AS counts
            FROM (SELECT input_key AS k FROM label_rows UNION SELECT target_key FROM entries)
        )""",
    ),
    source="pairs JOIN characters x ON x.k = a JOIN characters y ON y.k = b",
)

TOP_THREE_ENTRIES = build_query(
    _MATCHED_ROWS_CTES,
    """SELECT scope_id, input_key, measure, match_rank, target_label AS mapped_label, score
    FROM ranked WHERE match_rank <= 3""",
)

ROW_CANDIDATES = build_query(
    _MATCHED_ROWS_CTES,
    """SELECT row_id, measure, mapped_label, scope_id, input_key, mapped_key, score
    FROM label_rows JOIN candidates USING (scope_id, input_key)""",
)

ROW_CANDIDATES_WITH_FARTHEST = build_query(
    _MATCHED_ROWS_CTES,
    """nominated AS (
        SELECT scope_id, input_key, measure, target_key, if(measure = 'DamerauLevenshtein', 1 - score, score) AS value
        FROM ranked
        QUALIFY row_number() OVER (
            PARTITION BY scope_id, input_key, measure ORDER BY round(value, 9) DESC, target_ord) = 1
    )""",
    """SELECT row_id, measure, target_label AS mapped_label, scope_id, input_key, target_key AS mapped_key,
        value AS score
    FROM label_rows JOIN nominated USING (scope_id, input_key) JOIN entries USING (scope_id, target_key)""",
)

MATCHER_TRAINING_TABLE = build_query(
    _MATCHED_ROWS_CTES,
    build_common_substrings_cte(
        "shared", "(SELECT input_key AS a, mapped_key AS b FROM candidates)"
    ),
    f"""SELECT row_id, measure, mapped_label, scope_id,
        coalesce(length(token), 0) AS lcs_len, length(input_key) AS key_len,
        coalesce(lcs_len / nullif(key_len, 0), 0) AS lcs_ratio,
        (measure = 'DamerauLevenshtein')::BIGINT AS is_damerau, (measure = 'Jaccard')::BIGINT AS is_jaccard,
        (measure = 'JaroWinkler')::BIGINT AS is_jaro_winkler, {_IS_CORRECT_EXPR}::BIGINT AS is_match
    FROM label_rows JOIN candidates USING (scope_id, input_key) LEFT JOIN shared ON a = input_key AND b = mapped_key
    WHERE manual_label IS NOT NULL""",
)

VOTED_LABELS = build_query(
    _MATCHED_ROWS_CTES,
    """SELECT row_id, scope_id, mapped_label, coalesce(votes, 0) AS votes
    FROM label_rows LEFT JOIN elected USING (scope_id, input_key)""",
)

EXPORTED_ROWS = build_query(
    _MATCHED_ROWS_CTES,
    """SELECT row_id, client, category, label AS input_label, coalesce(prior_label, '') AS prior_label,
        coalesce(manual_label, '') AS manual_label, coalesce(mapped_label, '') AS mapped_label,
        coalesce(votes, 0) AS votes
    FROM label_rows JOIN mapping_scopes USING (scope_id) LEFT JOIN elected USING (scope_id, input_key)""",
)

LOOKUP_THEN_VOTE = build_query(
    _MATCHED_ARRIVALS_CTES,
    CONSENSUS_CTE,
    """exact AS (
        SELECT scope_id, target_key AS input_key, arg_min(target_label, target_ord) AS mapped_label
        FROM entries GROUP BY 1, 2
    )""",
    """SELECT arrival_id, scope_id,
        CASE WHEN input_key <> '' THEN coalesce(c.mapped_label, x.mapped_label, e.mapped_label) END AS mapped_label,
        CASE WHEN input_key = '' THEN 'empty' WHEN c.mapped_label IS NOT NULL THEN 'manual'
            WHEN x.mapped_label IS NOT NULL THEN 'exact' WHEN e.mapped_label IS NOT NULL THEN 'vote'
            ELSE 'none' END AS match_method
    FROM arrivals LEFT JOIN consensus c USING (scope_id, input_key) LEFT JOIN exact x USING (scope_id, input_key)
    LEFT JOIN elected e USING (scope_id, input_key)""",
)

MANUAL_MAPPING_SCORES = build_query(
    LABEL_ROWS_CTE,
    f"""pairs AS (
        SELECT scope_id, label, manual_label, input_key AS a, {key("manual_label")} AS b, count(*) AS row_count
        FROM label_rows WHERE is_catch_all = 0 GROUP BY ALL
    )""",
    build_common_substrings_cte("shared", "pairs"),
    f"""SELECT scope_id, label AS input_label, manual_label, row_count,
        {score("JaroWinkler", "a", "b")} AS jaro_winkler, {score("DamerauLevenshtein", "a", "b")} AS damerau,
        {score("Jaccard", "a", "b")} AS jaccard,
        coalesce(length(token), 0) AS lcs_len, coalesce(length(token) / length(a), 0) AS lcs_ratio
    FROM pairs LEFT JOIN shared USING (a, b)""",
)

_EVALUATED_CANDIDATES_CTE = f"""
judged AS (
    SELECT row_id, measure, score, bool_or({_IS_CORRECT_EXPR}) AS is_right
    FROM label_rows JOIN candidates USING (scope_id, input_key) WHERE manual_label IS NOT NULL GROUP BY 1, 2, 3
)"""

HIT_RATES = build_query(
    _MATCHED_ROWS_CTES,
    _EVALUATED_CANDIDATES_CTE,
    f"""hits AS (
        SELECT row_id, measure AS match_method FROM judged WHERE is_right
        UNION SELECT row_id, 'Any' FROM judged WHERE is_right
        UNION SELECT row_id, 'Prior' FROM label_rows WHERE {same_label("prior_label", "manual_label")}
    )""",
    """tries AS (
        SELECT row_id, scope_id,
            unnest(['JaroWinkler', 'DamerauLevenshtein', 'Jaccard', 'Any', 'Prior']) AS match_method
        FROM label_rows WHERE is_catch_all = 0
    )""",
    """SELECT scope_id, match_method, count(*) AS judged_rows, count(hits.row_id) AS hit_rows,
        hit_rows / judged_rows AS hit_rate
    FROM tries LEFT JOIN hits USING (row_id, match_method) GROUP BY 1, 2""",
)

THRESHOLD_CURVE = build_query(
    _MATCHED_ROWS_CTES,
    _EVALUATED_CANDIDATES_CTE,
    """thresholds AS (
        SELECT unnest(['JaroWinkler', 'DamerauLevenshtein', 'Jaccard']) AS measure, range AS threshold_pct
        FROM range(0, 101, 5)
    )""",
    """SELECT measure, threshold_pct, count(*) FILTER (round(score, 9) >= threshold_pct / 100) AS accepted_rows,
        count(*) FILTER (round(score, 9) >= threshold_pct / 100 AND is_right) AS right_rows,
        accepted_rows / nullif(count(row_id), 0) AS coverage, right_rows / nullif(accepted_rows, 0) AS right_share
    FROM thresholds LEFT JOIN judged USING (measure) GROUP BY 1, 2""",
)

UNLISTED_MANUAL_LABELS = build_query(
    LABEL_ROWS_CTE,
    ENTRIES_CTE,
    f"""unlisted AS (
        SELECT scope_id, manual_label, {key("manual_label")} AS input_key, count(*) AS row_count
        FROM label_rows r
        ANTI JOIN entries e ON r.scope_id = e.scope_id AND {same_label("target_label", "manual_label")}
        WHERE is_catch_all = 0 GROUP BY 1, 2
    )""",
    build_ranking_cte("unlisted"),
    CANDIDATES_CTE,
    """SELECT scope_id, manual_label, row_count, damerau_label AS nearest_target, damerau_score AS score
    FROM unlisted LEFT JOIN winners USING (scope_id, input_key)""",
)

PRECISION_AND_RECALL = build_query(
    _MATCHED_ROWS_CTES,
    "mapped AS (FROM label_rows JOIN elected USING (scope_id, input_key) WHERE manual_label IS NOT NULL)",
    f"""SELECT scope_id, target_label,
        count(*) FILTER ({same_label("target_label", "manual_label")}) AS truth_rows,
        count(*) FILTER (mapped_label = target_label) AS mapped_rows,
        count(*) FILTER (mapped_label = target_label AND {_IS_CORRECT_EXPR}) AS right_rows,
        right_rows / nullif(mapped_rows, 0) AS hit_precision, right_rows / nullif(truth_rows, 0) AS hit_recall
    FROM entries LEFT JOIN mapped USING (scope_id) GROUP BY 1, 2""",
)

REVIEW_QUEUE = build_query(
    _MATCHED_ARRIVALS_CTES,
    CONSENSUS_CTE,
    """SELECT scope_id, input_key,
        row_number() OVER (PARTITION BY scope_id ORDER BY count(*) DESC, input_key) AS queue_rank,
        count(*) AS arrivals, jaro_winkler_label, damerau_label, jaccard_label
    FROM arrivals JOIN winners USING (scope_id, input_key) ANTI JOIN consensus USING (scope_id, input_key)
    WHERE jaro_winkler_label <> damerau_label OR damerau_label <> jaccard_label
    GROUP BY scope_id, input_key, jaro_winkler_label, damerau_label, jaccard_label QUALIFY queue_rank <= 20""",
)

NEAREST_EXAMPLES = build_query(
    LABEL_ROWS_CTE,
    ARRIVALS_CTE,
    CONSENSUS_CTE,
    """
grams AS (
    SELECT input_key, substr(input_key, unnest(range(1, greatest(length(input_key) - 1, 2))), 3) AS gram
    FROM (SELECT input_key FROM arrivals UNION SELECT input_key FROM consensus) WHERE input_key <> ''
),
vectors AS (
    SELECT input_key, gram, count(*) / sqrt(sum(count(*) * count(*)) OVER (PARTITION BY input_key)) AS weight
    FROM grams GROUP BY 1, 2
),
nearest AS (
    SELECT scope_id, a.input_key, e.input_key AS example_key, mapped_label, sum(a.weight * e.weight) AS score
    FROM (FROM (SELECT DISTINCT scope_id, input_key FROM arrivals) JOIN vectors USING (input_key)) a
    JOIN (FROM consensus JOIN vectors USING (input_key)) e USING (scope_id, gram)
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY scope_id, a.input_key ORDER BY round(score, 9) DESC, example_key) = 1
)""",
    """SELECT arrival_id, scope_id, example_key, mapped_label, score
FROM arrivals LEFT JOIN nearest USING (scope_id, input_key)""",
)
