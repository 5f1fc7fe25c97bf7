"""DuckDB reference queries for the token jobs, comparing all pairs of labels."""

from labelwright.plans.common_sql import (
    ARRIVALS_CTE,
    LABEL_ROWS_CTE,
    build_mining_cte,
    build_query,
)

_MINING_CTES = build_mining_cte("label_rows")
_TRAINING_MINING_CTES = build_mining_cte("training_rows")
_TOKEN_LIST_EXPR = "coalesce(string_agg(DISTINCT token, ' ' ORDER BY token), '')"

SHARED_SUBSTRINGS = build_query(
    LABEL_ROWS_CTE,
    _MINING_CTES,
    "SELECT scope_id, label AS left_label, other_label AS right_label, token FROM mined",
)

TOKEN_SETS = build_query(
    LABEL_ROWS_CTE,
    _MINING_CTES,
    f"""SELECT scope_id, label AS input_label, {_TOKEN_LIST_EXPR} AS tokens, count(DISTINCT token) AS token_count
    FROM mined_labels LEFT JOIN mined USING (scope_id, label) GROUP BY 1, 2""",
)

VOCABULARY = build_query(LABEL_ROWS_CTE, _MINING_CTES, "SELECT * FROM mined_vocabulary")

CONTAINED_TOKENS = build_query(
    LABEL_ROWS_CTE,
    ARRIVALS_CTE,
    _MINING_CTES,
    f"""SELECT arrival_id, a.scope_id, {_TOKEN_LIST_EXPR} AS tokens, count(token) AS token_count
    FROM arrivals a LEFT JOIN mined_vocabulary v ON a.scope_id = v.scope_id AND contains(input_key, token)
    GROUP BY 1, 2""",
)

GATE_TRAINING_TABLE = build_query(
    LABEL_ROWS_CTE,
    _TRAINING_MINING_CTES,
    f"""SELECT row_id, scope_id, tokens, label_length, has_digit, has_special_char, is_catch_all,
        count(*) OVER scope / count(DISTINCT is_catch_all) OVER scope
            / count(*) OVER (PARTITION BY scope_id, is_catch_all) AS weight
    FROM training_rows
    JOIN (SELECT scope_id, label, {_TOKEN_LIST_EXPR} AS tokens FROM mined GROUP BY 1, 2) USING (scope_id, label)
    WINDOW scope AS (PARTITION BY scope_id)""",
)

GATE_VECTORS = build_query(
    LABEL_ROWS_CTE,
    _TRAINING_MINING_CTES,
    """SELECT row_id, r.scope_id, token_index AS feature_index, 1::BIGINT AS feature_value
    FROM label_rows r JOIN mined_vocabulary v ON r.scope_id = v.scope_id AND contains(input_key, token)
    UNION ALL
    SELECT row_id, scope_id, coalesce(size, 0) + unnest([0, 1, 2]), unnest([label_length, has_digit, has_special_char])
    FROM label_rows LEFT JOIN (SELECT scope_id, count(*) AS size FROM mined_vocabulary GROUP BY 1) USING (scope_id)""",
)

CATCH_ALL_RATES = build_query(
    LABEL_ROWS_CTE,
    _MINING_CTES,
    """counted AS (
        SELECT v.scope_id, token, count(is_catch_all) AS labelled_rows,
            count(*) FILTER (is_catch_all = 1) AS catch_all_rows, avg(is_catch_all) AS catch_all_rate
        FROM mined_vocabulary v LEFT JOIN label_rows r ON r.scope_id = v.scope_id AND contains(input_key, token)
        GROUP BY 1, 2
    )""",
    """SELECT counted.*, catch_all_rate / nullif(scope_rate, 0) AS lift
    FROM counted JOIN (SELECT scope_id, avg(is_catch_all) AS scope_rate FROM label_rows GROUP BY 1) USING (scope_id)""",
)

UNMINED_TOKENS = build_query(
    LABEL_ROWS_CTE,
    _MINING_CTES,
    """contained AS (
        SELECT l.scope_id, label, token
        FROM mined_labels l JOIN mined_vocabulary v ON l.scope_id = v.scope_id AND contains(input_key, token)
    )""",
    """SELECT scope_id, label AS input_label, count(is_mined) AS mined_count, count(*) AS contained_count,
        string_agg(token, ' ' ORDER BY token) FILTER (is_mined IS NULL) AS extra_tokens
    FROM contained
    LEFT JOIN (SELECT DISTINCT scope_id, label, token, true AS is_mined FROM mined) USING (scope_id, label, token)
    GROUP BY 1, 2 HAVING mined_count < contained_count""",
)

EXTENDED_VOCABULARY = build_query(
    LABEL_ROWS_CTE,
    ARRIVALS_CTE,
    "all_rows AS (FROM label_rows UNION ALL BY NAME FROM arrivals)",
    _MINING_CTES,
    build_mining_cte("all_rows", "grown"),
    """marked AS (
        SELECT scope_id, token, m.token_index, m.token_index IS NULL AS is_new
        FROM grown_vocabulary LEFT JOIN mined_vocabulary m USING (scope_id, token)
    )""",
    """SELECT scope_id, token,
        row_number() OVER (PARTITION BY scope_id ORDER BY is_new, token) - 1 AS token_index, is_new
    FROM marked""",
)
