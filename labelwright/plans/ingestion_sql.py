"""DuckDB reference queries for the ingestion jobs."""

from labelwright.plans.common_sql import key, build_query

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"][^,]*|)'


def build_parsed_lines_ctes(
    file_kind: str, table: str, required_cols: list[str]
) -> str:
    """Build CTEs ending in ``<file_kind>_lines``, which parse and classify each line of ``table``."""
    return f"""
{file_kind}_fields AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN},)*') THEN [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM {table}
),
{file_kind}_headers AS (
    SELECT scope_id, fields AS header,
        coalesce(list_sort([f FOR f IN fields IF f IN {required_cols}]) = {sorted(required_cols)}, false) AS accepted
    FROM {file_kind}_fields WHERE line_text <> '' QUALIFY line_id = min(line_id) OVER (PARTITION BY scope_id)
),
{file_kind}_lines AS (
    SELECT *, '{file_kind}' AS file_kind, CASE
        WHEN line_text = '' THEN 'empty'
        WHEN NOT accepted THEN 'bad_header'
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN fields = header THEN 'header'
        ELSE 'data' END AS kind
    FROM {file_kind}_fields LEFT JOIN {file_kind}_headers USING (scope_id)
)"""


_LABEL_LINES_CTES = build_parsed_lines_ctes(
    "labels", "label_csv_lines", ["inputLabel", "bfmMappedLabel", "manualMappedLabel"]
)
_TARGET_LINES_CTES = build_parsed_lines_ctes(
    "targets", "target_csv_lines", ["targetLevel"]
)
_ALL_LINES_CTE = "all_lines AS (FROM labels_lines UNION ALL FROM targets_lines)"

LABEL_RECORDS = build_query(
    _LABEL_LINES_CTES,
    """SELECT line_id, scope_id, fields[list_position(header, 'inputLabel')] AS input_label,
        fields[list_position(header, 'bfmMappedLabel')] AS prior_label,
        fields[list_position(header, 'manualMappedLabel')] AS manual_label
    FROM labels_lines WHERE kind = 'data'""",
)

DICTIONARY_ENTRIES = build_query(
    _TARGET_LINES_CTES,
    f"""SELECT scope_id, target_label, min(line_id) AS target_ord, {key("target_label")} AS target_key
    FROM (SELECT *, fields[list_position(header, 'targetLevel')] AS target_label FROM targets_lines WHERE kind = 'data')
    GROUP BY scope_id, target_label""",
)

FILE_REPORT = build_query(
    _LABEL_LINES_CTES,
    _TARGET_LINES_CTES,
    _ALL_LINES_CTE,
    """SELECT scope_id, file_kind,
        CASE bool_or(accepted) WHEN true THEN 'ok' WHEN false THEN 'bad_header' ELSE 'missing' END AS status,
        count(line_id) AS total_lines,
        count(*) FILTER (kind = 'empty') AS empty_lines,
        CASE WHEN status = 'ok' THEN count(*) FILTER (kind = 'header') END AS header_lines,
        CASE WHEN status = 'ok' THEN count(*) FILTER (kind IN ('broken_quoting', 'field_count')) END AS malformed_lines,
        CASE WHEN status = 'ok' THEN count(*) FILTER (kind = 'data') END AS data_lines
    FROM (SELECT scope_id, unnest(['labels', 'targets']) AS file_kind FROM mapping_scopes)
    LEFT JOIN all_lines USING (scope_id, file_kind) GROUP BY scope_id, file_kind""",
)

REJECTED_LINES = build_query(
    _LABEL_LINES_CTES,
    _TARGET_LINES_CTES,
    _ALL_LINES_CTE,
    """SELECT scope_id, file_kind, line_id, line_text, kind AS reason
    FROM all_lines WHERE kind NOT IN ('empty', 'header', 'data')""",
)
