"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(
    spark, data_dir, doc_rows: list[tuple], benchmark_rows: list[tuple]
) -> list[str]:
    docs = with_conflicting_columns(
        create_documents_df(spark, doc_rows, DOCUMENTS_SCHEMA)
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_documents_df(
        spark, benchmark_rows, "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs.columns


def test_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    generator = TextGenerator()
    boilerplate = generator.text(60)
    benchmark_text = generator.text(30)
    clean_texts = {n: generator.text(100) for n in range(30)} | {
        30: generator.text(50_000),
        None: generator.text(90),
    }
    bad_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(f"{word}###" for word in generator.words(100)),
        clean_texts[0],
        f"{boilerplate}\n{generator.edited(clean_texts[20], 1)}",
        f"{generator.text(100)} {benchmark_text}\n{boilerplate}",
    ]
    texts = (
        clean_texts
        | {n: f"{boilerplate}\n{clean_texts[n]}" for n in range(5)}
        | dict(enumerate(bad_texts, 100))
    )
    texts |= dict.fromkeys(range(-6, 0), clean_texts[10])
    rows = [
        (doc_id, text, "en", [None, "a", "b"][n % 3], text and len(text) or 0)
        for n, (doc_id, text) in enumerate(texts.items())
    ]
    columns = write_tables(spark, tmp_path, [*rows, rows[9]], [(1, benchmark_text)])

    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns[: len(columns)] == columns
    actual = collect_sorted_rows(
        mixed_df.filter("epoch = 0").select("doc_id", "text", "n_chars")
    )
    assert actual == [(doc_id, text, len(text)) for doc_id, text in clean_texts.items()]


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_interrupted_run_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    write_tables(spark, tmp_path, [(n, "text", "en", "a", 4) for n in range(4)], [])
    stage_calls = []

    def first_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.filter("doc_id > 0")

    def second_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        is_retry = stage_calls.count("second") > 1
        return docs.filter(
            "doc_id < 3" if is_retry else "assert_true(doc_id < 3, 'stop') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    args = spark, str(tmp_path), f"{tmp_path}/corpus"
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run_with_checkpoints(*args)
    checkpoint_paths = corpus_pipeline.run_with_checkpoints(*args)
    assert corpus_pipeline.run_with_checkpoints(*args) == checkpoint_paths
    assert stage_calls == ["first", "second", "second"]
    assert collect_sorted_rows(
        spark.read.parquet(checkpoint_paths["second"]).select("doc_id")
    ) == [(1,), (2,)]
    with pytest.raises(ValueError, match="built from"):
        corpus_pipeline.run_with_checkpoints(
            spark, f"{tmp_path}/other", f"{tmp_path}/corpus"
        )
