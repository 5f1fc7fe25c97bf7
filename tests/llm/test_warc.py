"""Test lossless WARC round trips across split sizes, including payloads that look like WARC records."""

import gzip
import hashlib
from collections import Counter

import duckdb
import pytest

from labelwright.llm import jobs
from labelwright.llm.jobs_sql import PAGE_RECORDS
from labelwright.llm.warc import read_pages, read_records, write_archives
from labelwright.llm.warc_records import format_record
from tests.llm.corpus import EDGE_CASE_ROWS, make_pages_df, generate_text
from tests.support import assert_same_table, collect_row_counts

# A fake record to embed in payloads. When it ends a payload without its trailing CRLFs, a real record follows it.
DECOY_RECORD = format_record(
    {"WARC-Type": "response", "WARC-Page-ID": 666}, b"decoy"
).decode()
ROWS = [
    (1, DECOY_RECORD * 40, "http://example.org/\r\nWARC-Type: revisit"),
    (2, f"<pre>{DECOY_RECORD}{DECOY_RECORD[:-4]}", None),
    (3, "WARC/1.1\r\nContent-Length: 999999999\r\n\r\n", ""),
    *((page_id, "é" * 50, "u") for page_id in (12, 10, 11, None)),
    *((page_id, "x" * 99, "u") for page_id in (20, 21)),
    *((page_id, generate_text(40, page_id % 7), "u") for page_id in range(100, 160)),
    *EDGE_CASE_ROWS,
]


def expected_pages(rows) -> Counter:
    expected = Counter()
    for page_id, html, _ in rows:
        payload = (html or "").encode()
        first_id = min(
            (
                other_id
                for other_id, other_html, _ in rows
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id not in (None, page_id)
            else ("response", None)
        )
        expected[
            page_id,
            *type_and_ref,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            payload,
        ] += 1
    return expected


@pytest.mark.parametrize(
    ("compress", "split_bytes"), [(False, 1 << 24), (False, 1500), (True, 5000)]
)
def test_pages_round_trip_and_embedded_records_are_ignored(
    spark, tmp_path, compress, split_bytes
):
    archive_dir = f"{tmp_path}/web archives"
    assert write_archives(make_pages_df(spark, ROWS), archive_dir, compress) == len(
        ROWS
    )
    pages_df = read_pages(spark, archive_dir, split_bytes)
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert collect_row_counts(pages_df, *columns) == expected_pages(ROWS)
    assert (
        pages_df.filter("page_id = 1").first().url
        == "http://example.org/%0D%0AWARC-Type:%20revisit"
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, ROWS), archive_dir)


def test_reads_third_party_archives_and_reports_corrupt_records(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: a\r\n b\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    outer_record = format_record({"WARC-Type": "resource"}, gzip.compress(record))
    # The first file is truncated on purpose; the second embeds a complete gzip member in a stored block.
    (tmp_path / "cut.warc").write_bytes(record * 2 + record[:-9])
    (tmp_path / "nested.warc.gz").write_bytes(gzip.compress(outer_record, 0))
    assert set(
        collect_row_counts(
            read_records(spark, str(tmp_path), 100),
            "offset",
            "record_type",
            "payload_bytes",
        )
    ) == {
        (0, "resource", 2),
        (len(record), "resource", 2),
        (2 * len(record), "damaged", None),
        (0, "resource", len(gzip.compress(record))),
    }


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(PAGE_RECORDS).to_arrow_table()
    assert_same_table(jobs.page_archives(spark, sample_dir).toArrow(), expected)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), f"{tmp_path}/none") == 0
    assert read_pages(spark, f"{tmp_path}/none").isEmpty()


@pytest.mark.parametrize("compress", [False, True])
def test_very_long_url_round_trips(spark, tmp_path, compress):
    rows = [
        (1, "before", "u"),
        (2, "long", "data:" + generate_text(400_000, 0).replace(" ", "+")),
        (3, "after", "u"),
    ]
    write_archives(make_pages_df(spark, rows).coalesce(1), f"{tmp_path}/long", compress)
    pages = read_pages(spark, f"{tmp_path}/long", 1 << 19).collect()
    assert sorted((row.page_id, hash(row.url)) for row in pages) == [
        (page_id, hash(url)) for page_id, _, url in rows
    ]
