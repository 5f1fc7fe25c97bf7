"""DuckDB reference queries for the spelling jobs, comparing all pairs of keys."""

from labelwright.plans.common_sql import (
    ARRIVALS_CTE,
    CONSENSUS_CTE,
    ENTRIES_CTE,
    LABEL_ROWS_CTE,
    build_query,
)

_LINKS_CTE = """
links AS MATERIALIZED (
    SELECT x.scope_id, x.input_key AS a, y.input_key AS b FROM spellings x JOIN spellings y USING (scope_id)
    WHERE CASE WHEN a <> b AND 5 * abs(length(a) - length(b)) <= greatest(length(a), length(b))
        THEN 5 * damerau_levenshtein(a, b) <= greatest(length(a), length(b)) END
)"""

CONFUSABLE_ENTRIES = build_query(
    ENTRIES_CTE,
    """SELECT x.scope_id, x.target_label AS first_label, y.target_label AS second_label,
        damerau_levenshtein(x.target_key, y.target_key) AS edit_distance
    FROM entries x JOIN entries y ON x.scope_id = y.scope_id AND x.target_ord < y.target_ord
    WHERE 5 * edit_distance <= greatest(length(x.target_key), length(y.target_key))""",
)

SPELLING_FAMILIES = build_query(
    LABEL_ROWS_CTE,
    "spellings AS (SELECT scope_id, input_key, count(*) AS n FROM label_rows WHERE input_key <> '' GROUP BY 1, 2)",
    _LINKS_CTE,
    """reach(scope_id, input_key, relative) AS (
        SELECT scope_id, input_key, input_key FROM spellings
        UNION SELECT r.scope_id, input_key, b FROM reach r JOIN links l ON l.scope_id = r.scope_id AND a = relative
    )""",
    """SELECT scope_id, input_key, family_key, count(*) OVER family AS family_keys,
        (sum(n) OVER family)::BIGINT AS family_rows
    FROM spellings
    JOIN (SELECT scope_id, input_key, min(relative) AS family_key FROM reach GROUP BY 1, 2) USING (scope_id, input_key)
    WINDOW family AS (PARTITION BY scope_id, family_key)""",
)

PROPAGATED_LABELS = build_query(
    LABEL_ROWS_CTE,
    ARRIVALS_CTE,
    CONSENSUS_CTE,
    """spellings AS (
        FROM (SELECT scope_id, input_key FROM label_rows UNION SELECT scope_id, input_key FROM arrivals)
        WHERE input_key <> ''
    )""",
    _LINKS_CTE,
    """reach(scope_id, input_key, source_key, hops) USING KEY (scope_id, input_key) AS (
        SELECT scope_id, input_key, input_key, 0::BIGINT FROM consensus
        UNION ALL
        SELECT r.scope_id, b, min(r.source_key), min(r.hops) + 1
        FROM reach r JOIN links l ON l.scope_id = r.scope_id AND a = r.input_key
        ANTI JOIN recurring.reach seen ON seen.scope_id = r.scope_id AND seen.input_key = b
        GROUP BY 1, 2
    )""",
    """SELECT s.scope_id, s.input_key, source_key, hops, mapped_label
    FROM spellings s LEFT JOIN reach USING (scope_id, input_key)
    LEFT JOIN consensus c ON c.scope_id = s.scope_id AND c.input_key = source_key""",
)
