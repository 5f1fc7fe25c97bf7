"""Small test tables covering as many edge cases as possible. All names and malformed text are synthetic."""

from datetime import UTC, datetime

WATER_TARGETS = ["AQUA PURA", "BLUE SPRING", "GLACIER PEAK", "AQUA PURA", "BLUE-SPRING"]
WATER_LABELS = [
    ("AQUA PURA 500ML", "AQUA PURA"),
    ("AQUA-PURA", "AQUA PURA"),
    ("AQUA PURA", "AQUAPURA"),
    ("AQAU PURA", "AQUA PURA"),
    ("BLUE SPRING 1.5L", "BLUE SPRING"),
    ("SPRING, BLUE", "BLUE SPRING"),
    ("Blue Spring", "BLUE SPRING"),
    ("GLACIER PK", "GLACIER PEAK"),
    ("STORE BRAND 24PK", "ALL OTHER"),
    ("STORE BRAND", "ALL_OTHER"),
    ("STORE BRAND", "ALL OTHER"),
    ("XYZ", "All Other"),
    ("***", "ALL OTHER"),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  padded  ",
    "tab\there",
    "NULL",
    "\\N",
    '"',
    '""',
    '12" PIZZA, "BIG"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "crlf\r\nline",
    "lone\rreturn",
    "\n",
    "#comment",
    "nul\x00byte",
    "\ufeffmarked",
    "CAFÉ",
    "CAFE\u0301",
    "٣ 🍋",
    "\uffee",
    "a/b=c%20",
    "0",
    "PURE",
    "Pure",
    "xPURE",
    "y" + "PURE" * 60,
    "y" + "PURE" * 59 + "PUER",
    "A" * 300,
    "A" * 260 + "B",
    "ABCDxWXYZ",
    "WXYZyABCD",
    "ABCDE",
    "XABCD",
    "XABCDE",
    "ALL OTHER",
    "ALL_OTHER",
]

WATER = 901
ODD = 902
NO_TARGETS = 903
UNNAMED = -904
EMPTIED = 905
NO_ROWS = 906
HUGE = 2**63 - 1


def make_timestamp(day: int, hour: int = 0, year: int = 2025) -> datetime:
    return datetime(year, 3, day, hour, tzinfo=UTC)


def _with_row_ids(rows):
    return [(5_000_000 + index, *row) for index, row in enumerate(rows)]


def _rotate_texts(offset):
    return EDGE_CASE_TEXTS[offset:] + EDGE_CASE_TEXTS[:offset]


LABEL_HEADER = "inputLabel,bfmMappedLabel,manualMappedLabel"
EDGE_CASE_LINES = [
    "a,b,c",
    "a,b,c",
    ",,",
    '"",""," "',
    '"x,y","say ""hi""",12"',
    'a\\,"b\\",c',
    " a , b ,c ",
    "",
    " ",
]
MALFORMED_LINES = [
    '"open,b,c',
    '"a"b,c,d',
    '"a" ,c,d',
    'a,b,"c""',
    "a,b",
    "a,b,c,",
    '"',
    'a,b,"',
]

TABLES = {
    "mapping_scopes": [
        (WATER, "Eaux/Société, S.A.", "Water & Ice"),
        (ODD, "", ".."),
        (NO_TARGETS, "ab", "c"),
        (EMPTIED, "a", "bc"),
        (NO_ROWS, "A", "bc"),
        (HUGE, "007", "x" * 400),
    ],
    "input_labels": _with_row_ids(
        [
            (scope, label, "", manual)
            for scope in (WATER, NO_TARGETS, UNNAMED, EMPTIED, HUGE)
            for label, manual in WATER_LABELS * 2
        ]
        + [
            (ODD, *row)
            for offset in (0, 1, 2)
            for row in zip(
                EDGE_CASE_TEXTS, _rotate_texts(offset * 2), _rotate_texts(offset)
            )
        ]
    ),
    "target_labels": _with_row_ids(
        [
            (scope, label)
            for scope in (WATER, UNNAMED, NO_ROWS, HUGE)
            for label in WATER_TARGETS
        ]
        + [(ODD, label) for label in reversed(EDGE_CASE_TEXTS)]
        + [(NO_TARGETS, None), (EMPTIED, "ONLY"), (WATER, "AQUAPURA")]
    )[::-1],
    "label_csv_lines": _with_row_ids(
        [
            (WATER, line)
            for line in [
                LABEL_HEADER,
                *(f'"{label}",,{manual}' for label, manual in WATER_LABELS * 2),
            ]
        ]
        + [
            (ODD, line)
            for line in [
                "",
                LABEL_HEADER,
                *EDGE_CASE_LINES,
                '"inputLabel"' + LABEL_HEADER[10:],
                *MALFORMED_LINES,
            ]
        ]
        + [
            (UNNAMED, line)
            for line in ["x,manualMappedLabel,x,inputLabel,bfmMappedLabel", "1,2,3,4,5"]
        ]
        + [(NO_TARGETS, line) for line in [LABEL_HEADER + ",inputLabel", "a,b,c,d"]]
        + [(EMPTIED, line) for line in ['"' + LABEL_HEADER, LABEL_HEADER, "a,b,c"]]
        + [(NO_ROWS, ""), (HUGE, LABEL_HEADER)]
    )[::-1],
    "target_csv_lines": _with_row_ids(
        [(WATER, line) for line in ["targetLevel", *WATER_TARGETS]]
        + [
            (ODD, line)
            for line in [
                "targetLevel",
                '""',
                " ",
                '"targetLevel"',
                "targetlevel",
                "a,b",
                '"a,b"',
                '"',
            ]
        ]
        + [(NO_TARGETS, " targetLevel"), (HUGE, "targetLevel")]
    ),
    "incoming_labels": 2
    * _with_row_ids(
        [
            (scope, None, label, None, make_timestamp(2, 23))
            for scope in (WATER, ODD, 999)
            for label in EDGE_CASE_TEXTS
        ]
        + [
            (
                scope,
                "feed",
                f"{label} 6PK",
                make_timestamp(1, 23, 1969),
                make_timestamp(9),
            )
            for scope in (WATER, NO_TARGETS, UNNAMED, NO_ROWS)
            for label, _ in WATER_LABELS
        ]
    ),
    "label_reviews": 2
    * _with_row_ids(
        [
            (5_000_000, ODD, "other label", "LATER", make_timestamp(3)),
            (5_000_000, WATER, None, "EARLIER", make_timestamp(2)),
            (5_000_001, WATER, None, "LESSER ID", make_timestamp(2)),
            (5_000_001, WATER, None, None, make_timestamp(2)),
            (5_000_002, WATER, None, "AQUAPURA", make_timestamp(2)),
            (-1, 998, "NEW", "ALL OTHER", make_timestamp(1)),
            (-1, 997, None, None, make_timestamp(2)),
        ]
    ),
    "target_changes": 2
    * _with_row_ids(
        [
            (WATER, "AQUA PURA", False, make_timestamp(3)),
            (WATER, "AQUA PURA", True, make_timestamp(2)),
            (WATER, "BLUE SPRING", False, make_timestamp(2)),
            (WATER, "BLUE SPRING", True, make_timestamp(2)),
            (WATER, "STORE BRAND", False, make_timestamp(9)),
            (WATER, "STORE-BRAND", False, make_timestamp(1)),
            (WATER, "UNKNOWN", True, make_timestamp(1)),
            (WATER, None, False, make_timestamp(1)),
            (NO_TARGETS, "", False, make_timestamp(1)),
            (EMPTIED, "ONLY", True, make_timestamp(1)),
            (HUGE, "GLACIER PEAK", False, make_timestamp(1)),
        ]
    ),
}
