"""DuckDB reference queries for the preparation jobs."""

from labelwright.plans.common_sql import (
    CATCH_ALL_LABELS_SQL,
    ENTRIES_CTE,
    LABEL_ROWS_CTE,
    seeded_hash,
    build_query,
)

DISTINCT_TARGETS = build_query(
    ENTRIES_CTE,
    "SELECT *, count(*) OVER (PARTITION BY scope_id, target_key) AS labels_with_key FROM entries",
)

SHAPE_FEATURES = build_query(
    LABEL_ROWS_CTE,
    """SELECT row_id, scope_id, input_key, label_length, length(input_key) AS key_len, has_digit, has_special_char,
        is_catch_all
    FROM label_rows""",
)

FIRST_ROWS = """
    SELECT row_id, scope_id, input_label, prior_label, manual_label,
        row_number() OVER (PARTITION BY scope_id ORDER BY row_id) AS row_rank
    FROM input_labels QUALIFY row_rank <= 50"""

EXACT_SAMPLE = build_query(
    LABEL_ROWS_CTE,
    """SELECT row_id, scope_id, input_label, manual_label FROM label_rows
    QUALIFY row_number() OVER (PARTITION BY scope_id ORDER BY draw, row_id)
        <= (7 * count(*) OVER (PARTITION BY scope_id) + 5) // 10""",
)

HOLDOUT_SPLIT = build_query(
    LABEL_ROWS_CTE,
    """SELECT row_id, scope_id, split, bool_or(split = 'train') OVER (PARTITION BY scope_id, input_key) AS key_in_train
    FROM label_rows""",
)

KEY_SPLIT = build_query(
    LABEL_ROWS_CTE,
    f"""SELECT row_id, scope_id, input_key,
        CASE WHEN {seeded_hash("input_key")} % 100 < 70 THEN 'train' ELSE 'holdout' END AS split,
        {seeded_hash("input_key")} % 5 AS fold
    FROM label_rows""",
)

_CLASSES_CTE = """
classes AS (
    SELECT scope_id, is_catch_all, count(*) AS class_rows,
        row_number() OVER (PARTITION BY scope_id ORDER BY is_catch_all) - 1 AS class_code,
        sum(count(*)) OVER scope / (count(*) OVER scope * count(*)) AS weight
    FROM label_rows WHERE manual_label IS NOT NULL GROUP BY 1, 2 WINDOW scope AS (PARTITION BY scope_id)
)"""

CLASS_COUNTS = build_query(LABEL_ROWS_CTE, _CLASSES_CTE, "SELECT * FROM classes")

CLASS_WEIGHTS = build_query(
    LABEL_ROWS_CTE,
    _CLASSES_CTE,
    """SELECT row_id, scope_id, is_catch_all, class_rows, class_code, weight
    FROM label_rows JOIN classes USING (scope_id, is_catch_all)""",
)

BALANCED_SAMPLE = build_query(
    LABEL_ROWS_CTE,
    _CLASSES_CTE,
    """SELECT row_id, scope_id, input_label, is_catch_all
    FROM label_rows
    JOIN (SELECT scope_id, min(class_rows) AS quota FROM classes GROUP BY 1 HAVING count(*) = 2) USING (scope_id)
    WHERE manual_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scope_id, is_catch_all ORDER BY draw, row_id) <= quota""",
)

PRIOR_CONFUSION = build_query(
    LABEL_ROWS_CTE,
    f"""SELECT scope_id, is_catch_all AS actual,
        count(*) FILTER (coalesce(prior_label, '') NOT IN {CATCH_ALL_LABELS_SQL}) AS pred_0,
        count(*) FILTER (prior_label IN {CATCH_ALL_LABELS_SQL}) AS pred_1
    FROM label_rows WHERE manual_label IS NOT NULL GROUP BY 1, 2""",
)

CONFLICTING_KEYS = build_query(
    LABEL_ROWS_CTE,
    """truths AS (
        SELECT scope_id, input_key,
            CASE WHEN is_catch_all = 1 THEN 'ALL OTHER' ELSE replace(manual_label, ' ', '') END AS truth, count(*) AS n
        FROM label_rows WHERE manual_label IS NOT NULL GROUP BY 1, 2, 3
    )""",
    """SELECT scope_id, input_key, sum(n)::BIGINT AS row_count, count(*) AS truth_count,
        first(truth ORDER BY n DESC, truth) AS top_truth, max(n) AS top_rows
    FROM truths GROUP BY 1, 2 HAVING count(*) > 1""",
)
