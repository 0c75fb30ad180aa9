"""Command-line interface for the file-based batch jobs: ``python -m termloom --help``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs import indexing, inventory, scoring
from termloom.operators.ranking import PREVIEW_ROWS, preview, rank_order
from termloom.session import build_session
from termloom.sources import line_files
from termloom.sources.filesystem import literal_pattern
from termloom.sources.reports import MalformedInputError, read_reject_report


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termloom", description="Index and score text files."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, job, summary, *path_args):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        subparser.add_argument(
            "--overwrite", action="store_true", help="replace existing output"
        )
        subparser.add_argument(
            "--show", action="store_true", help="print the first 100 rows"
        )
        return subparser

    index = add_command(
        "index", indexing.index_folder, "build an inverted index", "folder", "output"
    )
    rank = add_command(
        "rank", indexing.rank_index, "rank the terms of an index", "index", "output"
    )
    tfidf = add_command(
        "tfidf",
        scoring.score_folder,
        "score in two stages",
        "folder",
        "intermediate",
        "output",
    )
    score = add_command(
        "score",
        scoring.score_intermediate,
        "run the second stage alone",
        "intermediate",
        "output",
    )
    add_command(
        "inventory",
        inventory.take_inventory,
        "check a folder's files",
        "folder",
        "output",
    )
    for subparser in (index, rank, tfidf, score):
        subparser.add_argument(
            "--single-file", action="store_true", help="write one part file"
        )
    tfidf.add_argument(
        "--n-docs", type=int, help="corpus size; by default the folder's entries"
    )
    for subparser in (index, rank):
        subparser.add_argument(
            "--glob", action="store_true", help="take the input as a path pattern"
        )
    for subparser in (rank, score):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )
    return parser


def _preview_output(spark: SparkSession, command: str, output: str) -> DataFrame:
    if command == "index":
        return preview(line_files.read_index(spark, output), ["term"])
    if command == "inventory":
        return preview(spark.read.parquet(literal_pattern(output)), ["status", "doc"])
    if command == "rank":
        return preview(line_files.read_ranking(spark, output), rank_order())
    return preview(line_files.read_tfidf(spark, output), ["doc", "term"])


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    command, job, show = (args.pop(name) for name in ("command", "job", "show"))
    spark = spark or build_session(f"termloom {command}")
    try:
        job(spark, **args)
    except (FileExistsError, FileNotFoundError, MalformedInputError) as error:
        print(f"termloom: {error}", file=sys.stderr)
        return 1
    output = args["output"]
    if command != "inventory" and (
        n_rejected := read_reject_report(spark, output).count()
    ):
        print(
            f"termloom: {n_rejected} set aside, reported in {output}", file=sys.stderr
        )
    if show:
        _preview_output(spark, command, output).show(PREVIEW_ROWS, truncate=100)
    return 0
