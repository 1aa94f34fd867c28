"""Pipeline that turns raw documents into a cleaned, deduplicated and mixed training stream.

Every stage takes the Spark session, the previous stage's output and the input table directory.
All stages but the last return the columns of ``documents``. Extra columns pass through, texts are
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.decontamination import drop_contaminated
from daybook.llm.line_dedup import drop_common_lines
from daybook.llm.mixing import mix_sources
from daybook.llm.near_duplicates import drop_near_duplicates
from daybook.llm.quality import drop_low_quality
from daybook.llm.queries import read_table
from daybook.sources.scratch import ScratchDir
from daybook.sources.storage import ProgressCheckpoint


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop quality outliers per language and source, treating null as a group of its own.

    Null and empty texts are dropped. Rows with null or duplicate ids are still evaluated separately.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping them in the one with the largest id.

    Documents left with no words are dropped. Texts that were already null or empty are unchanged,
    and duplicate rows count once.
    """
    return drop_common_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each group of exact and near duplicates.

    Null and empty texts never count as duplicates, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item.

    Null and empty texts are kept. Rows with null or duplicate ids are still evaluated separately.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row its positions in the training stream according to the target source weights.

    Null counts as its own source, text is ignored, and duplicate rows count separately. The added
    columns overwrite existing columns of the same name.
    """
    return mix_sources(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = ScratchDir(spark, name)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, str]:
    """Like ``run``, but checkpoint each stage under ``folder`` and return the output paths by stage.

    A stage is complete once it is recorded in the checkpoint, so an interrupted job resumes at the
    first incomplete stage. Each attempt writes to a new path and nothing is deleted. The tables in
    ``sf_dir`` must not change between attempts, and a checkpoint from another input is rejected.
    """
    checkpoint = ProgressCheckpoint(spark, f"{folder}/progress")
    state = checkpoint.read()
    if state.get("input", sf_dir) != sf_dir:
        raise ValueError(f"{folder} holds a corpus built from {state['input']}.")
    output_paths = state.get("results", {})
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in output_paths:
            output_paths[name] = f"{folder}/{name}-{uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(output_paths[name])
            checkpoint.update({"input": sf_dir, "results": output_paths})
        docs = spark.read.parquet(output_paths[name])
    return output_paths


def main() -> None:
    """Build a corpus and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped job"
    )
    options = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    for name, path in run_with_checkpoints(
        spark, options.input, options.output
    ).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
