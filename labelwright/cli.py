"""Train a client category's bundle from two CSV files, map new labels with it, or run a ready-made job."""

import argparse
import json
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from labelwright.mapping import map_files
from labelwright.operators.gate import GATE_FOREST
from labelwright.operators.mapper import TrainingSettings
from labelwright.operators.matcher import MATCHER_FOREST
from labelwright.plans.catalog import JOBS
from labelwright.session import build_session
from labelwright.sources import csv_files
from labelwright.sources.bundles import NAME, BundleStore
from labelwright.sources.stored import StoredTable
from labelwright.training import single_scope, train_from_files


def _run_training(spark: SparkSession, options: argparse.Namespace) -> int:
    settings = TrainingSettings(
        gate=replace(GATE_FOREST, trees=options.gate_trees),
        matcher=replace(MATCHER_FOREST, trees=options.matcher_trees),
        use_score=options.use_score,
    )
    bundle_key = options.client, options.category
    report = train_from_files(
        spark, options.labels, options.targets, *bundle_key, options.models, settings
    ).first()
    print(json.dumps(report.asDict(), ensure_ascii=False))
    return 0 if report.status == "trained" else 1


def _run_mapping(spark: SparkSession, options: argparse.Namespace) -> int:
    scope = single_scope(spark, options.client, options.category)
    if (
        BundleStore(spark, options.models)
        .catalog()
        .join(scope, NAME, "left_semi")
        .isEmpty()
    ):
        raise ValueError(
            f"{options.models} has no bundle for {options.client!r}, {options.category!r}."
        )
    lines = map_files(spark, {0: options.labels}, options.models, options.output, scope)
    outcome_counts = dict(lines.groupBy("outcome").count().collect())
    print(json.dumps(outcome_counts, sort_keys=True))
    return 1 if "bad_header" in outcome_counts else 0


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    (stored,) = (
        StoredTable(spark, options.output)
        .replace(JOBS[options.job](spark, options.data))
        .current()
    )
    print(stored.path)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    bundle_parser = argparse.ArgumentParser(add_help=False)
    bundle_parser.add_argument("--client", required=True)
    bundle_parser.add_argument("--category", required=True)
    bundle_parser.add_argument(
        "--models", required=True, help="the folder that holds the bundles"
    )

    parser = argparse.ArgumentParser(prog="labelwright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    train_parser = commands.add_parser(
        "train",
        parents=[bundle_parser],
        help="train and store a bundle, and print a report",
    )
    train_parser.add_argument(
        "labels", help=f"CSV file with the columns {', '.join(csv_files.LABEL_HEADER)}"
    )
    train_parser.add_argument(
        "targets", help=f"CSV file with the column {', '.join(csv_files.TARGET_HEADER)}"
    )
    train_parser.add_argument("--gate-trees", type=int, default=GATE_FOREST.trees)
    train_parser.add_argument("--matcher-trees", type=int, default=MATCHER_FOREST.trees)
    train_parser.add_argument(
        "--use-score",
        action="store_true",
        help="make the similarity score a matcher feature",
    )
    train_parser.set_defaults(run=_run_training)
    map_parser = commands.add_parser(
        "map",
        parents=[bundle_parser],
        help="map a file, and count its lines by outcome",
    )
    map_parser.add_argument(
        "labels",
        help=f"CSV file with the column {', '.join(csv_files.UNMAPPED_HEADER)}",
    )
    map_parser.add_argument(
        "output",
        help="the folder for the mapped CSV files and the lines that were not mapped",
    )
    map_parser.set_defaults(run=_run_mapping)
    job_parser = commands.add_parser(
        "run",
        help="run a job over a data folder, and print the result's path",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}\n      {job.__doc__.splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those below"
    )
    job_parser.add_argument("data", help="the folder that holds the input tables")
    job_parser.add_argument("output", help="the folder for the Parquet result")
    job_parser.set_defaults(run=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 for invalid input, otherwise 0."""
    options = _build_parser().parse_args(argv)
    try:
        return options.run(SparkSession.getActiveSession() or build_session(), options)
    except (ValueError, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1
