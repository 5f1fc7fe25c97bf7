"""DuckDB SQL fragments shared by the reference queries. They favour clarity over speed."""

CATCH_ALL_LABELS_SQL = "('ALL OTHER', 'ALL_OTHER')"


def key(label: str) -> str:
    return f"regexp_replace(coalesce({label}, ''), '[^0-9A-Za-z]', '', 'g')"


def seeded_hash(value: str, seed: int = 101) -> str:
    return f"('0x' || substr(md5('{seed}:' || {value}), 1, 8))::BIGINT"


def same_label(left: str, right: str) -> str:
    return f"(replace({left}, ' ', '') = replace({right}, ' ', ''))"


def build_query(*parts: str) -> str:
    """Build a query from any number of CTEs followed by the final SELECT."""
    *ctes, select = parts
    return f"WITH RECURSIVE {','.join(ctes)}\n{select}"


LABEL_ROWS_CTE = f"""
label_rows AS (
    SELECT *, coalesce(input_label, '') AS label, {key("input_label")} AS input_key,
        length(label) AS label_length,
        regexp_matches(label, '[0-9]')::BIGINT AS has_digit,
        regexp_matches(label, '[^0-9A-Za-z ]')::BIGINT AS has_special_char,
        (manual_label IN {CATCH_ALL_LABELS_SQL})::BIGINT AS is_catch_all,
        {seeded_hash("row_id")} AS draw,
        CASE WHEN draw % 100 < 70 THEN 'train' ELSE 'holdout' END AS split
    FROM input_labels
),
training_rows AS (SELECT * FROM label_rows WHERE split = 'train' AND manual_label IS NOT NULL)"""

ARRIVALS_CTE = f"""
arrivals AS (
    SELECT DISTINCT *, coalesce(input_label, '') AS label, {key("input_label")} AS input_key FROM incoming_labels
)"""

ENTRIES_CTE = f"""
entries AS (
    SELECT scope_id, target_label, min(target_ord) AS target_ord, count(*) AS listed_times,
        {key("target_label")} AS target_key
    FROM target_labels WHERE target_label IS NOT NULL GROUP BY scope_id, target_label
)"""

CONSENSUS_CTE = """
consensus AS (
    SELECT scope_id, input_key, CASE WHEN is_catch_all = 1 THEN 'ALL OTHER' ELSE manual_label END AS mapped_label
    FROM label_rows WHERE manual_label IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY scope_id, input_key ORDER BY count(*) DESC, mapped_label) = 1
)"""


def build_common_substrings_cte(
    name: str, pairs_table: str, min_length: int = 1
) -> str:
    """Build the CTE ``name(a, b, token)`` with the longest common substring of each pair in ``pairs_table(a, b)``.

    Ties resolve to the earliest position in ``a``, and pairs without a match are omitted. Matching n-grams of
    ``min_length`` characters form the cells of a matrix, in which a common substring is a diagonal run.
    """
    return f"""
{name}_pairs AS (SELECT DISTINCT a, b FROM {pairs_table}),
{name}_left AS (SELECT a, b, unnest(range(1, length(a) - {min_length} + 2)) AS i FROM {name}_pairs),
{name}_right AS (
    SELECT b, unnest(range(1, length(b) - {min_length} + 2)) AS j FROM (SELECT DISTINCT b FROM {name}_pairs)
),
{name}_cells AS (
    SELECT a, b, i, i - j AS diagonal, i - row_number() OVER (PARTITION BY a, b, i - j ORDER BY i) AS run
    FROM (SELECT *, substr(a, i, {min_length}) AS gram FROM {name}_left)
    JOIN (SELECT *, substr(b, j, {min_length}) AS gram FROM {name}_right) USING (b, gram)
),
{name} AS (
    SELECT a, b, substr(a, min(i), count(*) + {min_length} - 1) AS token FROM {name}_cells GROUP BY a, b, diagonal, run
    QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY count(*) DESC, min(i)) = 1
)"""


def build_mining_cte(source_table: str, name: str = "mined") -> str:
    """Build the CTEs ``name`` (the token of each label pair in ``source_table``) and ``<name>_vocabulary``."""
    return f"""
{name}_labels AS (SELECT DISTINCT scope_id, label, input_key FROM {source_table}),
{name}_label_pairs AS (
    SELECT x.scope_id, x.label, y.label AS other_label, x.input_key AS a, y.input_key AS b
    FROM {name}_labels x JOIN {name}_labels y ON x.scope_id = y.scope_id AND x.label <> y.label
),{build_common_substrings_cte(f"{name}_shared", f"{name}_label_pairs", 4)},
{name} AS (SELECT scope_id, label, other_label, token FROM {name}_label_pairs JOIN {name}_shared USING (a, b)),
{name}_vocabulary AS (
    SELECT scope_id, token, row_number() OVER (PARTITION BY scope_id ORDER BY token) - 1 AS token_index,
        count(DISTINCT label) AS label_count
    FROM {name} GROUP BY scope_id, token
)"""


def score(measure: str, a: str, b: str) -> str:
    formula = {
        "JaroWinkler": f"jaro_winkler_similarity({a}, {b})",
        "DamerauLevenshtein": f"1 - damerau_levenshtein({a}, {b}) / greatest(length({a}), length({b}))",
        "Jaccard": f"jaccard({a}, {b})",
    }[measure]
    return f"CASE WHEN {a} = '' OR {b} = '' THEN 0 ELSE {formula} END"


def build_ranking_cte(
    source_table: str, entries_table: str = "entries", name: str = "ranked"
) -> str:
    """Build the CTE ``name``, ranking a scope's entries for each key in ``source_table`` by each nominating measure."""
    measures = ("JaroWinkler", "DamerauLevenshtein", "Jaccard")
    scores = ", ".join(
        score(measure, "input_key", "target_key") for measure in measures
    )
    return f"""
{name} AS (
    SELECT *, row_number() OVER (
        PARTITION BY scope_id, input_key, measure ORDER BY round(score, 9) DESC, target_ord) AS match_rank
    FROM (
        SELECT scope_id, input_key, target_label, target_key, target_ord,
            unnest({list(measures)}) AS measure, unnest([{scores}]) AS score
        FROM (SELECT DISTINCT scope_id, input_key FROM {source_table}) JOIN {entries_table} USING (scope_id)
    )
)"""


CANDIDATES_CTE = """
candidates AS (
    SELECT scope_id, input_key, measure, score, target_key AS mapped_key, e.target_label AS mapped_label, e.target_ord
    FROM ranked JOIN entries e USING (scope_id, target_key) WHERE match_rank = 1
),
elected AS (
    SELECT scope_id, input_key, mapped_label, count(*) AS votes FROM candidates GROUP BY 1, 2, 3, target_ord
    QUALIFY row_number() OVER (PARTITION BY scope_id, input_key ORDER BY votes DESC, target_ord) = 1
),
winners AS (
    SELECT scope_id, input_key,
        max(target_label) FILTER (measure = 'JaroWinkler') AS jaro_winkler_label,
        max(score) FILTER (measure = 'JaroWinkler') AS jaro_winkler_score,
        max(target_label) FILTER (measure = 'DamerauLevenshtein') AS damerau_label,
        max(score) FILTER (measure = 'DamerauLevenshtein') AS damerau_score,
        max(target_label) FILTER (measure = 'Jaccard') AS jaccard_label,
        max(score) FILTER (measure = 'Jaccard') AS jaccard_score
    FROM ranked WHERE match_rank = 1 GROUP BY 1, 2
)"""
