"""Test training, saving, loading and resuming model bundles on a few handcrafted scopes."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from labelwright import (
    StoredTable,
    cli,
)
from labelwright.operators.gate import prepare_gate
from tests import awkward
from tests.support import make_df, collect_row_counts, make_targets_df


@pytest.fixture(scope="module")
def scopes(spark):
    return make_df(
        spark,
        "mapping_scopes",
        [(1, "ab", "c/É"), (2, "a", "bc/É"), (3, "no", "targets")],
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [
        (scope_id, label, "", manual)
        for scope_id in (1, 2, 3)
        for label, manual in awkward.WATER_LABELS * 4
    ]
    return make_df(
        spark, "input_labels", [(row_id, *row) for row_id, row in enumerate(rows)]
    )


@pytest.fixture(scope="module")
def targets(spark):
    return make_targets_df(spark, awkward.WATER_TARGETS).union(
        make_targets_df(spark, awkward.WATER_TARGETS[:2], scope_id=2)
    )


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize("mined_only", [False, True])
def test_prepare_gate_keeps_only_scopes_with_labels_and_dictionary_entries(
    spark, labels, mined_only
):
    dictionary_df = make_df(
        spark,
        "target_labels",
        [(1, 1, "AQUA PURA"), (2, 2, None), (3, 9, "WITHOUT LABELS")],
    )
    gate_data = prepare_gate(labels, labels, mined_only, dictionary=dictionary_df)
    assert gate_data.scopes.columns == ["scope_id", "train_rows"]
    for df in (
        gate_data.scopes,
        gate_data.vocabulary,
        gate_data.examples,
        gate_data.to_score,
    ):
        assert set(collect_row_counts(df, "scope_id")) == {(1,)}


def test_cli_trains_from_files_and_maps_new_labels(spark, tmp_path, capsys):
    lines = [f'{manual},"{label}",' for label, manual in awkward.WATER_LABELS * 4]
    labels_csv, targets_csv, new_csv, output_dir = (
        tmp_path / name for name in ("labels.csv", "targets.csv", "new.csv", "output")
    )
    labels_csv.write_text(
        "\n".join(["manualMappedLabel,inputLabel,bfmMappedLabel", *lines, "too,few"])
    )
    targets_csv.write_text("\n".join(["targetLevel", *awkward.WATER_TARGETS]))
    new_csv.write_text("inputLabel\nAQUA PURA 2L\nSTORE BRAND 6PK\ntoo,many\n")

    def run_cli(command, first_path, second_path, category="Water"):
        bundle_args = [
            "--client",
            "Acme",
            "--category",
            category,
            "--models",
            str(tmp_path / "models"),
        ]
        return cli.main([command, str(first_path), str(second_path), *bundle_args])

    assert run_cli("train", labels_csv, targets_csv) == 0
    report = json.loads(capsys.readouterr().out)
    assert (report["status"], report["label_rows"], report["target_count"]) == (
        "trained",
        52,
        4,
    )
    rejects_df = StoredTable(spark, report["rejects_table"]).read()
    assert report["rejected_lines"] == 1
    assert set(collect_row_counts(rejects_df, "line_text", "reason")) == {
        ("too,few", "field_count")
    }
    assert run_cli("map", new_csv, output_dir) == 0
    assert json.loads(capsys.readouterr().out) == {"mapped": 2, "field_count": 1}
    mapped = collect_row_counts(
        spark.read.csv(f"{output_dir}/mapped/current", header=True),
        "line_number",
        "mapped_label",
    )
    assert set(mapped) == {("2", "AQUA PURA"), ("3", "ALL OTHER")}
    assert set(
        collect_row_counts(
            StoredTable(spark, output_dir / "unmapped").read(),
            "line_number",
            "line_text",
        )
    ) == {(4, "too,many")}

    assert (
        run_cli("train", targets_csv, labels_csv, "Juice") == 1
        and "bad_files" in capsys.readouterr().out
    )
    assert (
        run_cli("map", new_csv, output_dir, "Juice") == 1
        and "no bundle" in capsys.readouterr().err
    )
