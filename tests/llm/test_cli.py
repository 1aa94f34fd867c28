"""Tests that CLI commands pass tables and options to the operators and write the results."""

import pytest
from pyspark.errors import AnalysisException

from daybook.llm.cli import main
from tests.llm.corpora import TextGenerator, create_documents_df
from tests.support import collect_sorted_rows


def test_cli_reads_benchmark_table_and_does_not_overwrite_output(spark, tmp_path):
    generator = TextGenerator()
    item_text = generator.text(20)
    clean_text = generator.text(50)
    create_documents_df(
        spark, [(1, clean_text), (2, f"{clean_text} {item_text}")]
    ).write.parquet(f"{tmp_path}/docs")
    create_documents_df(
        spark, [(7, item_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/items")
    path_args = ["--input", f"{tmp_path}/docs", "--output", f"{tmp_path}/out"]

    main(["drop-contaminated", *path_args, "--benchmark", f"{tmp_path}/items"])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["find-secrets", *path_args])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (1, clean_text)
    ]


def test_mix_applies_source_weights(spark, tmp_path):
    rows = [(doc_id, "abc"[doc_id % 3]) for doc_id in range(24)]
    create_documents_df(spark, rows, "doc_id long, source string").write.parquet(
        f"{tmp_path}/docs"
    )
    path_args = ["--input", f"{tmp_path}/docs", "--output", f"{tmp_path}/out"]

    main(["mix", *path_args, "--weight", "a=3", "--weight", "b=1"])
    mixed_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_rows(mixed_df.select("source", "weight").distinct()) == [
        ("a", 0.75),
        ("b", 0.25),
    ]


@pytest.mark.parametrize(
    "arguments", [["mix", "--weight", "a"], ["score"], ["unknown"]]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, "--input", "docs", "--output", "out"])
