"""Tests for the built-in corpus queries: output schemas, SQL parity and empty inputs."""

import duckdb
import pyarrow.parquet as pq
import pytest

from daybook.llm import queries
from tests.support import plan, collect_sorted_rows

EXPECTED_SCHEMAS = {
    queries.quality_rules: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean, reasons string"
    ),
    queries.line_dedup: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    queries.license_scan: (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,"
        " base_labels string, labels string, score double"
    ),
    queries.near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.decontamination: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string,"
        " contaminated boolean"
    ),
    queries.lm_scoring: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double"
    ),
    queries.source_mix: (
        "doc_id bigint, source string, position bigint, slot bigint, block bigint, release bigint,"
        " deadline bigint, epoch bigint, weight double"
    ),
    queries.language_id: (
        "doc_id bigint, held_out boolean, lang_pred string, score double, rejected boolean"
    ),
    queries.html_extraction: "page_id bigint, url string, text string, n_chars bigint",
    queries.secret_scan: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string,"
        " spans string"
    ),
}
SQL_STATEMENTS = {
    queries.quality_rules: queries.QUALITY_COUNTS_SQL,
    queries.line_dedup: queries.LINE_DEDUP_SQL,
    queries.near_duplicates: queries.NEAR_DUPLICATES_SQL,
    queries.decontamination: queries.DECONTAMINATION_SQL,
}
TABLES = ("documents", "benchmark", "pages")


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_query_schema_plan_and_results_on_sample_tables(spark, sample_tables, query):
    data_dir = sample_tables / "sf0.01"
    result_df = query(spark, str(data_dir))
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes)
        == EXPECTED_SCHEMAS[query]
    )
    assert "CartesianProduct" not in plan(result_df) and "NestedLoop" not in plan(
        result_df
    )

    actual = result_df.toArrow()
    table = "pages" if query is queries.html_extraction else "documents"
    assert set(actual[0].to_pylist()) == set(
        pq.read_table(data_dir / f"{table}.parquet")[0].to_pylist()
    )
    if query in SQL_STATEMENTS:
        with duckdb.connect() as conn:
            for name in TABLES:
                conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
            expected = conn.sql(SQL_STATEMENTS[query]).to_arrow_table()
        assert collect_sorted_rows(
            actual.select(expected.column_names)
        ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_query_handles_empty_tables(spark, sample_tables, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(sample_tables / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == []


@pytest.fixture(scope="module")
def broken_folder(spark, tmp_path_factory) -> str:
    """Write synthetic tables containing invalid UTF-8 text and return their directory."""
    data_dir = tmp_path_factory.mktemp("broken")
    text_expr = "concat(repeat('a word ', 9), string(X'FFC328'), ' pwd: k9#Lq2!xZ7@w ', string(X'E2'))"
    id_columns = (f"id AS {name}" for name in ("doc_id", "item_id", "page_id"))
    text_columns = (f"{text_expr} AS {name}" for name in ("text", "html", "url"))
    df = spark.range(3).selectExpr(
        *id_columns, *text_columns, "'en' AS lang", "'web' AS source"
    )
    for name in TABLES:
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_query_handles_invalid_utf8(spark, broken_folder, query):
    assert {row[0] for row in query(spark, broken_folder).collect()} == {0, 1, 2}
