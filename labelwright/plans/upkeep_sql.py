"""DuckDB reference queries for the maintenance jobs, fully recomputing each result."""

from labelwright.plans.common_sql import (
    ARRIVALS_CTE,
    ENTRIES_CTE,
    LABEL_ROWS_CTE,
    key,
    build_mining_cte,
    build_query,
    build_ranking_cte,
)

REVIEWED_CTES = """
latest_reviews AS (
    FROM label_reviews QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reviewed_at DESC, review_id DESC) = 1
),
reviewed AS (
    SELECT row_id, l.scope_id, l.input_label, prior_label,
        CASE WHEN review_id IS NULL THEN l.manual_label ELSE r.manual_label END AS manual_label,
        CASE WHEN review_id IS NOT NULL AND r.manual_label IS DISTINCT FROM l.manual_label
            THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM input_labels l LEFT JOIN latest_reviews r USING (row_id)
    UNION ALL
    SELECT row_id, scope_id, input_label, NULL, manual_label, 'inserted'
    FROM latest_reviews ANTI JOIN input_labels USING (row_id)
)"""

_EDITED_ENTRIES_CTES = f"""
latest_changes AS (
    FROM target_changes WHERE target_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scope_id, target_label ORDER BY changed_at DESC, change_id DESC) = 1
),
edited AS (
    SELECT scope_id, target_label, {key("target_label")} AS target_key, e.target_ord IS NULL AS is_new,
        row_number() OVER (PARTITION BY scope_id ORDER BY e.target_ord NULLS LAST, change_id) AS target_ord
    FROM entries e FULL JOIN latest_changes USING (scope_id, target_label) WHERE is_removal IS NOT TRUE
)"""

REVIEWED_LABELS = build_query(REVIEWED_CTES, "SELECT * FROM reviewed")

EDITED_DICTIONARIES = build_query(
    ENTRIES_CTE,
    _EDITED_ENTRIES_CTES,
    "SELECT scope_id, target_label, target_ord AS target_rank, is_new FROM edited",
)

CHANGED_NOMINATIONS = build_query(
    LABEL_ROWS_CTE,
    ENTRIES_CTE,
    _EDITED_ENTRIES_CTES,
    build_ranking_cte("label_rows", "entries", "was"),
    build_ranking_cte("label_rows", "edited", "now"),
    """SELECT scope_id, input_key, measure, o.target_label AS old_label, n.target_label AS new_label,
        n.score AS new_score
    FROM (FROM was WHERE match_rank = 1) o
    FULL JOIN (FROM now WHERE match_rank = 1) n USING (scope_id, input_key, measure)
    WHERE old_label IS DISTINCT FROM new_label""",
)

# Treat each arrival as a separate scope with a full snapshot of the dictionary as of `received_at`.
ARRIVALS_AS_OF_RECEIPT = build_query(
    ARRIVALS_CTE,
    ENTRIES_CTE,
    f"""
states AS (
    SELECT scope_id, target_label, is_removal, changed_at, change_id FROM target_changes WHERE target_label IS NOT NULL
    UNION SELECT scope_id, target_label, false, '-infinity', 0 FROM entries
),
decided AS (
    FROM arrivals JOIN states USING (scope_id) WHERE changed_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY arrival_id, target_label ORDER BY changed_at DESC, change_id DESC) = 1
),
listed AS (
    SELECT arrival_id AS scope_id, target_label, {key("target_label")} AS target_key,
        row_number() OVER (PARTITION BY arrival_id ORDER BY entries.target_ord NULLS LAST, change_id) AS target_ord
    FROM decided LEFT JOIN entries USING (scope_id, target_label) WHERE NOT is_removal
)""",
    build_ranking_cte(
        "(SELECT arrival_id AS scope_id, input_key FROM arrivals)", "listed"
    ),
    """
elected AS (
    SELECT scope_id AS arrival_id, target_label, count(*) AS votes FROM ranked WHERE match_rank = 1
    GROUP BY 1, 2, target_ord QUALIFY row_number() OVER (PARTITION BY scope_id ORDER BY votes DESC, target_ord) = 1
),
in_the_end AS (
    SELECT scope_id, target_label, NOT arg_max(is_removal, (changed_at, change_id)) AS still_listed
    FROM states GROUP BY 1, 2
)""",
    """SELECT arrival_id, scope_id, (SELECT count(*) FROM listed WHERE listed.scope_id = arrival_id) AS target_count,
    target_label AS mapped_label, coalesce(votes, 0) AS votes, still_listed
FROM arrivals LEFT JOIN elected USING (arrival_id) LEFT JOIN in_the_end USING (scope_id, target_label)""",
)

PROPOSED_TARGETS = build_query(
    LABEL_ROWS_CTE,
    ARRIVALS_CTE,
    ENTRIES_CTE,
    """
unmatched AS (
    FROM arrivals a ANTI JOIN entries e
        ON a.scope_id = e.scope_id AND target_key <> '' AND contains(input_key, target_key)
)""",
    build_mining_cte("unmatched"),
    """
known AS (SELECT scope_id, input_key FROM label_rows UNION SELECT scope_id, target_key FROM entries),
holdings AS (
    SELECT DISTINCT scope_id, token, input_key
    FROM (FROM mined_vocabulary v ANTI JOIN known k ON v.scope_id = k.scope_id AND contains(input_key, token))
    JOIN unmatched USING (scope_id) WHERE contains(input_key, token)
),
turns(scope_id, proposal_rank, token, claims, claimed) AS (
    SELECT DISTINCT scope_id, 0::BIGINT, NULL::VARCHAR, []::VARCHAR[], []::VARCHAR[] FROM holdings
    UNION ALL
    SELECT scope_id, proposal_rank + 1, h.token, list(input_key), claimed || list(input_key)
    FROM turns JOIN holdings h USING (scope_id) WHERE NOT list_contains(claimed, input_key)
    GROUP BY scope_id, proposal_rank, claimed, h.token HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY scope_id ORDER BY length(h.token) * count(*) DESC, h.token) = 1
)""",
    """SELECT scope_id, token, proposal_rank, count(DISTINCT input_key) AS key_count, count(*) AS arrivals,
        arg_min(label, arrival_id) AS example_label
    FROM (SELECT *, unnest(claims) AS input_key FROM turns) JOIN unmatched USING (scope_id, input_key)
    GROUP BY scope_id, token, proposal_rank""",
)
