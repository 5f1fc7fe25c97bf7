"""Tests for CSV ingestion by path, stored tables, exports, and idempotent merges."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from labelwright import StoredTable, cli
from labelwright.plans import ingestion, preparation
from labelwright.sources import stored, tables
from tests.support import collect_row_counts


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "id long, value string").coalesce(1)


def test_ingests_multiple_files_by_path_and_stores_rejected_rows(spark, tmp_path):
    paths = {1: tmp_path / "first é.csv", 2: tmp_path / "100% second.csv"}
    paths[1].write_text("targetLevel\nA\nB,C\nA")
    paths[2].write_text("\ntargetLevel\nD")
    targets_df = ingestion.ingest_target_csv(spark, "", f"{tmp_path}/stored", paths)
    assert set(
        collect_row_counts(targets_df, "scope_id", "target_ord", "target_label")
    ) == {(1, 2, "A"), (2, 3, "D")}
    assert set(
        collect_row_counts(StoredTable(spark, tmp_path / "stored/rejects").read())
    ) == {(3, 1, "B,C", "field_count")}


def test_upserts_overwrite_by_key_and_are_eventually_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_PARTS", 3)
    table = StoredTable(spark, tmp_path, ["id"], live=col("value").isNotNull())
    table.replace(pairs(spark, (1, "a"), (2, "b")))
    table.upsert(pairs(spark, (2, "c"), (3, "d"))).upsert(
        pairs(spark, (3, "e"), (1, None)), batch=7
    )
    assert set(collect_row_counts(StoredTable(spark, tmp_path).read())) == {
        (2, "c"),
        (3, "e"),
    }
    table.upsert(pairs(spark, (4, "f")))
    assert set(collect_row_counts(table.read())) == {(2, "c"), (3, "e"), (4, "f")}
    assert ([part.writes for part in table.current()], len(table.superseded())) == (
        [1, 3],
        3,
    )
    assert table.has_batch(7) and not table.has_batch(8)


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "ROWS_PER_BUCKET", 1)
    values_by_id = {row_id: f"value {row_id}" for row_id in range(20)}
    table = StoredTable(spark, tmp_path, ["id"], live=col("value").isNotNull())
    table.replace_in_buckets(pairs(spark, *values_by_id.items())).upsert(
        pairs(spark, (1, "new"), (2, None), (50, "added"))
    )
    expected = {
        row for row in (values_by_id | {1: "new", 50: "added"}).items() if row[0] != 2
    }
    assert sorted(
        collect_row_counts(StoredTable(spark, tmp_path).read()).elements()
    ) == sorted(expected)

    for keys in ([1, 2, 3, 50], [], range(10, 60)):
        pruned_df = table.read_around(
            spark.createDataFrame([(key,) for key in keys], "id int").coalesce(1)
        )
        assert (
            {row for row in expected if row[0] in keys}
            <= set(collect_row_counts(pruned_df))
            <= expected
        )
        assert len(
            {Path(path).parent for path in pruned_df.inputFiles() if "_bucket=" in path}
        ) <= len(keys)
    assert set(
        collect_row_counts(
            table.replace(pairs(spark, (3, "plain"))).read_around(pairs(spark, (3, "")))
        )
    ) == {(3, "plain")}


def test_part_count_stays_bounded_as_batches_are_appended(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PARTS", 4)
    for batch_id in range(14):
        table = StoredTable(spark, tmp_path).append(
            spark.range(batch_id, batch_id + 1, 1, 1), batch_id
        )
        assert (
            len(table.current()) <= 4
            and table.has_batch(batch_id)
            and not table.has_batch(batch_id + 1)
        )
    assert sorted(collect_row_counts(table.read()).elements()) == [
        (batch_id,) for batch_id in range(14)
    ]


def test_failed_write_preserves_existing_data_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = StoredTable(spark, tmp_path, ["id"]).replace(pairs(spark, (1, "a")))
    with pytest.raises(PySparkException):
        table.replace(
            pairs(spark, (1, "b")).withColumn(
                "value", raise_error("value").cast("string")
            )
        )
    assert set(collect_row_counts(table.read())) == {(1, "a")}
    assert set(collect_row_counts(table.replace(pairs(spark, (2, "c"))).read())) == {
        (2, "c")
    }
    assert (tmp_path / "notes.txt").read_text() == "not ours"


@pytest.mark.parametrize("job", [ingestion.ingest_label_csv])
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = collect_row_counts(job(spark, awkward_dir, str(tmp_path)))
    assert collect_row_counts(job(spark, awkward_dir, str(tmp_path))) == first_result


def test_cli_runs_job_by_name(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["run", "class_counts", awkward_dir, str(tmp_path)]) == 0
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_row_counts(result_df) == collect_row_counts(
        preparation.class_counts(spark, awkward_dir)
    )
