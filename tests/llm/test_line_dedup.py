"""Tests that common lines are removed from all but one document, regardless of batching."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5, unhex

from daybook.llm.line_dedup import dedup_delivery, dedup_lines, drop_common_lines
from daybook.llm.line_index import LineIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    lowercase_ascii,
    with_conflicting_columns,
)
from tests.support import sort_rows, plan, collect_sorted_rows

BANNER = "Subscribe to the newsletter of this site"


def deduplicate_lines_reference(docs: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return lowercase_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                doc_ids_by_line[normalize(line)].add(doc_id)
    result = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(doc_ids_by_line[normalize(x)]) < 5
            or doc_id == max(doc_ids_by_line[normalize(x)])
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(result)


@pytest.mark.parametrize("n_batches", [1, 5])
def test_matches_reference_implementation(spark, n_batches):
    generator = TextGenerator()
    line_pool = [
        *(generator.text(12) for _ in range(40)),
        *(BANNER, f" \t{BANNER.upper()}\r", BANNER[:-1], f" {BANNER}", ""),
        *("é" * 40, "É" * 40, "\U0001f600" * 39),
    ]
    docs = [
        *(
            (doc_id, "\n".join(generator.choices(line_pool, k=4)))
            for doc_id in range(-5, 55)
        ),
        *enumerate(EDGE_CASE_TEXTS, 100),
        *((doc_id, f"{BANNER}\n{BANNER}") for doc_id in range(200, 205)),
        *[(300, "x" * 50)] * 6,
        (200, "another text under the same id"),
        (None, f"{BANNER}\nown"),
        (150, "\n".join([BANNER, "own"] * 30_000)),
    ]
    assert collect_sorted_rows(
        dedup_lines(create_documents_df(spark, docs), n_batches=n_batches)
    ) == deduplicate_lines_reference(docs)


def test_drop_common_lines_changes_only_text_and_length(spark):
    rows = [*((doc_id, f"own\n{BANNER}", 44) for doc_id in range(5)), (5, None, None)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows, "doc_id long, text string, n_chars long")
    )
    cleaned_df = drop_common_lines(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert [row[1:3] for row in collect_sorted_rows(cleaned_df)] == [("own", 3)] * 4 + [
        row[1:] for row in rows[4:]
    ]


def test_drops_only_documents_emptied_by_deduplication(spark):
    emptied_rows = [
        (0, BANNER),
        (1, f"{BANNER}\n \n{BANNER}\n"),
        (2, BANNER),
        (None, BANNER),
    ]
    unchanged_rows = [(4, BANNER), (5, None), (6, ""), (7, " \n")]
    docs_df = create_documents_df(
        spark, [*emptied_rows, (3, f"{BANNER}\nown"), *unchanged_rows]
    )
    assert collect_sorted_rows(drop_common_lines(docs_df)) == [
        (3, "own"),
        *unchanged_rows,
    ]


def test_index_runs_are_compacted_sorted_disjoint_and_join_without_shuffle(
    spark, tmp_path
):
    with LineIndex(spark, str(tmp_path), fan_out=2) as index:
        levels = []
        for batch in range(5):
            hashes = unhex(md5(col("id").cast("string"))).alias("line_hash")
            doc_id = lit(batch).cast("long").alias("doc_id")
            index.add(
                spark.range(10 * batch, 10 * batch + 30).select(hashes, doc_id),
                str(batch),
            )
            levels.append([run.level for run in index.runs])
        assert levels == [[0], [1], [1, 0], [2], [2, 0]]

        old_run_df, new_run_df = map(index.hashes, index.runs)
        hashes_per_file = [
            pq.read_table(file)["line_hash"].to_pylist()
            for file in old_run_df.union(new_run_df).inputFiles()
        ]
        assert all(hashes == sorted(hashes) for hashes in hashes_per_file)
        assert sum(map(len, hashes_per_file)) == 70
        assert "Exchange" not in plan(
            new_run_df.join(old_run_df.hint("merge"), "line_hash", "left_anti")
        )
        common_lines = collect_sorted_rows(
            index.common_lines(3).select("n_docs", "last_doc")
        )
        assert common_lines == [
            (3, last_doc_id) for last_doc_id in (2, 3, 4) for _ in range(10)
        ]
    assert not any(spark.catalog.tableExists(run.name) for run in index.runs)
    assert len(list(tmp_path.glob("line_run_*"))) == 2


def test_incremental_dedup_persists_across_sessions_and_is_idempotent(spark, tmp_path):
    dropped_counts = []
    for first_id in (10, 20, 20, 30):
        docs_df = create_documents_df(
            spark, [(first_id, BANNER), (first_id + 1, BANNER)]
        )
        with LineIndex(spark, f"{tmp_path}/the corpus's index") as index:
            dropped_counts.append(
                [
                    row[3]
                    for row in collect_sorted_rows(
                        dedup_delivery(docs_df, index, str(first_id))
                    )
                ]
            )
    assert dropped_counts == [[0, 0], [0, 0], [0, 0], [1, 0]]
