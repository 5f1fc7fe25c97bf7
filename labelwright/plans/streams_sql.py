"""DuckDB reference queries for the streaming output tables after all available input is processed."""

from labelwright.plans.common_sql import (
    ARRIVALS_CTE,
    CANDIDATES_CTE,
    CATCH_ALL_LABELS_SQL,
    ENTRIES_CTE,
    LABEL_ROWS_CTE,
    build_mining_cte,
    build_query,
    build_ranking_cte,
)
from labelwright.plans.upkeep_sql import REVIEWED_CTES

ARRIVAL_NOMINATIONS = build_query(
    ARRIVALS_CTE,
    ENTRIES_CTE,
    build_ranking_cte("arrivals"),
    CANDIDATES_CTE,
    """SELECT arrival_id, scope_id, winners.* EXCLUDE (scope_id, input_key)
    FROM arrivals LEFT JOIN winners USING (scope_id, input_key)""",
)

NEW_KEYS = build_query(
    LABEL_ROWS_CTE,
    ARRIVALS_CTE,
    """SELECT scope_id, input_key, count(*) AS arrivals, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
        arg_min(label, arrival_id) AS example_label
    FROM arrivals ANTI JOIN label_rows USING (scope_id, input_key) GROUP BY 1, 2""",
)

DAILY_COVERAGE = build_query(
    LABEL_ROWS_CTE,
    ARRIVALS_CTE,
    build_mining_cte("label_rows"),
    """marked AS (
        SELECT scope_id, make_timestamp(epoch_us(coalesce(sent_at, received_at)))::DATE AS sent_day,
            EXISTS (FROM label_rows r WHERE r.scope_id = a.scope_id AND r.input_key = a.input_key) AS known,
            EXISTS (FROM mined_vocabulary v WHERE v.scope_id = a.scope_id AND contains(a.input_key, token)) AS covered
        FROM arrivals a
    )""",
    """SELECT scope_id, sent_day, count(*) AS arrivals, count(*) FILTER (known) AS known_arrivals,
        count(*) FILTER (covered) AS covered_arrivals
    FROM marked GROUP BY 1, 2""",
)

REVIEWED_CLASS_COUNTS = build_query(
    REVIEWED_CTES,
    f"""SELECT scope_id, count(*) FILTER (manual_label IN {CATCH_ALL_LABELS_SQL}) AS catch_all_rows,
        count(*) FILTER (manual_label NOT IN {CATCH_ALL_LABELS_SQL}) AS other_rows,
        count(*) FILTER (manual_label IS NULL) AS unlabelled_rows
    FROM reviewed GROUP BY 1""",
)
