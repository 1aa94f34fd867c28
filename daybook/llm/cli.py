"""Apply one corpus operator to a Parquet table and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.decontamination import drop_contaminated, find_contamination
from daybook.llm.html_extraction import extract_main_text
from daybook.llm.language_id import LanguageIdentifier
from daybook.llm.language_model import LanguageModel
from daybook.llm.licenses import scan_licenses
from daybook.llm.line_dedup import dedup_lines, drop_common_lines
from daybook.llm.mixing import mix_sources
from daybook.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from daybook.llm.quality import drop_low_quality, judge_quality
from daybook.llm.secret_scan import find_secrets


def _train_and_score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Train an n-gram model on the training texts and score each document."""
    return LanguageModel.train(training).score(docs)


def _train_and_identify(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Train a classifier on the training set's ``lang`` labels and predict each document's language."""
    return LanguageIdentifier.train(training).predict(docs)


# Maps each command to its operator and the additional tables passed after the input.
_COMMANDS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "judge-quality": (judge_quality, []),
    "drop-low-quality": (drop_low_quality, []),
    "dedup-lines": (dedup_lines, []),
    "drop-common-lines": (drop_common_lines, []),
    "scan-licenses": (scan_licenses, []),
    "group-near-duplicates": (near_duplicate_groups, []),
    "similar-pairs": (similar_pairs, []),
    "drop-near-duplicates": (drop_near_duplicates, []),
    "find-contamination": (find_contamination, ["benchmark"]),
    "drop-contaminated": (drop_contaminated, ["benchmark"]),
    "score": (_train_and_score, ["training"]),
    "mix": (mix_sources, []),
    "identify-languages": (_train_and_identify, ["training"]),
    "extract-text": (extract_main_text, []),
    "find-secrets": (find_secrets, []),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, failing if the output path already exists."""
    options = _build_parser().parse_args(argv)
    operator, extra_tables = _COMMANDS[options.command]
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    input_dfs = [
        spark.read.parquet(getattr(options, name)) for name in ("input", *extra_tables)
    ]
    kwargs = {"weights": dict(options.weight)} if options.weight else {}
    operator(*input_dfs, **kwargs).write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daybook.llm", description=__doc__)
    parser.set_defaults(weight=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (operator, extra_tables) in _COMMANDS.items():
        summary = operator.__doc__.partition("\n")[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=operator.__doc__
        )
        for table in ("input", *extra_tables):
            subparser.add_argument(
                f"--{table}", required=True, help="a Parquet file or folder"
            )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    subparsers.choices["mix"].add_argument(
        "--weight",
        action="append",
        type=_parse_weight,
        metavar="SOURCE=WEIGHT",
        help="once for each source to take; by default all are taken, weighted by their size",
    )
    return parser


def _parse_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)
