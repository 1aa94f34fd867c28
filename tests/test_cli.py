"""End-to-end CLI tests, from an input folder to reports."""

import shutil
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from daybook.cli import main
from daybook.queries import catalogue
from tests import ledgers
from tests.support import collect_sorted_rows

TIME_RANGE_ARGS = "--from 2024-01-01T12:00:00 --to 2024-01-03T15:00:00+03:00"


@pytest.fixture
def delivery(tmp_path) -> str:
    return ledgers.write_ledger_tables(tmp_path / "delivery", ledgers.SMALL_LEDGER)


@pytest.fixture
def run(spark, tmp_path, tmp_path_factory):
    """Provide a function that runs a command on the test's warehouse and returns its output rows."""

    def run_command(command: str) -> list[tuple]:
        output = tmp_path_factory.mktemp("output") / "rows"
        path_args = [
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--output",
            str(output),
        ]
        assert main([*command.split(), *path_args]) == 0
        return collect_sorted_rows(pq.read_table(output)) if output.exists() else []

    return run_command


def test_load_consolidate_and_report(run, delivery):
    run(f"load --input {delivery}")
    assert len(run("consolidate-day --day 2024-01-02")) == 9
    run("consolidate --as-of 2024-01-04 --since 2024-01-01 --by-currency")
    assert len(report := run(f"period-report {TIME_RANGE_ARGS}")) == 11
    assert run(f"reconciled-report {TIME_RANGE_ARGS}") == report
    assert len(run(f"user-report --user 2 {TIME_RANGE_ARGS}")) == 2
    assert {row[0] for row in run(f"segmented-report {TIME_RANGE_ARGS}")} == {
        "head",
        "middle",
        "tail",
    }


def test_post_and_summarise(run, delivery):
    run(f"open-books --input {delivery}")
    assert run(f"post --input {delivery}") == run(f"post --input {delivery}")
    assert [row[1:4] for row in run(f"post-days --input {delivery}")] == [(5, 3, 8)]
    assert (
        sum(row[2] for row in run(f"merge --from-books --input {delivery}")) == 11 + 5
    )


def test_all_jobs_share_one_ledger_across_catalogs(
    spark, run, delivery, tmp_path, capsys
):
    def run_in_new_database(command: str) -> list[tuple]:
        nonlocal database
        database = f"run_{uuid4().hex}"
        return run(f"{command} --database {database}")

    def get_net_total() -> int:
        [total] = [
            row
            for row in run_in_new_database(f"period-report {full_range_args}")
            if row[0] == "TOTAL"
        ]
        return total[-1]

    database, full_range_args = None, "--from 2024-01-01 --to 2024-01-04"
    run_in_new_database(f"load --input {delivery}")
    initial_net = get_net_total()
    run_in_new_database(f"post --requests {delivery}/requests.parquet")
    assert get_net_total() - initial_net == (50 + 150 - 5 - 20) + 50 * 100
    assert spark.table(f"{database}.log_users").count() == 6 + 12
    assert (
        spark.table(f"{database}.journal").select("id_operation").distinct().count()
        == 12 + 5
    )
    summary = run_in_new_database("consolidate --as-of 2024-01-02")
    assert [row[3] for row in summary if str(row[1]) == "2024-01-01"] == [330, 145, 60]
    assert run_in_new_database("totals")[0][:2] == (17, 5)

    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert main(["load", "--input", delivery, *warehouse_args]) == 1
    assert main(["rotate-log", "--as-of", "2024-01-10", *warehouse_args]) == 1
    assert "was not removed" in capsys.readouterr().err
    run_in_new_database(f"migrate-log --input {delivery}")
    assert spark.table(f"{database}.log_users").count() == 2
    assert [row[0] for row in run_in_new_database("log-partitions") if row[1]] == [
        "p20240103",
        "p20240110",
    ]


def test_migrate_and_rotate(run, delivery):
    assert [row[2] for row in run(f"migrate-log --input {delivery}")] == [1, 2, 1, 1]
    assert [row[2] for row in run("rotate-log --as-of 2024-01-10 --plan")].count(
        "drop"
    ) == 2
    assert len(run("read-partition p20240102")) == 2
    run("rotate-log --as-of 2024-01-10")
    assert run("read-partition p20240102") == []


@pytest.mark.parametrize(
    ("command", "n_rows"),
    [
        ("merge", 8),
        ("repair-summary", 3),
        ("store-log --delivery history", 4),
        ("cut-over", 4),
        ("restore-journal", 0),
        (f"historical-report {TIME_RANGE_ARGS}", 11),
        (f"revalue {TIME_RANGE_ARGS}", 6),
        ("stream-posting --inbox {}/requests", 16),
        ("stream-consolidation --inbox {}/user_operations", 2 + 6),
        ("stream-report --inbox {}/user_operations", 8),
        ("stream-log --inbox {}/log_users --files-per-batch 1", 5),
        ("stream-denials --inbox {}/log_users", 0),
        (
            "stream-unlogged --inbox {0}/user_operations --log-inbox {0}/log_users --ended",
            12,
        ),
        ("learn-segments --segments 2 --model {}/model", 3),
        ("learn-denials --as-of 2024-01-20 --model {}/model", 2),
        ("forecast --as-of 2024-01-04", 4 * 14),
    ],
)
def test_remaining_commands_return_expected_row_counts(
    run, tmp_path, delivery, command, n_rows
):
    for table in ("requests", "user_operations", "log_users"):
        (tmp_path / table).mkdir()
        shutil.copy(f"{delivery}/{table}.parquet", tmp_path / table)
    assert len(run(f"{command.format(tmp_path)} --input {delivery}")) == n_rows


def test_model_is_saved_to_requested_path(run, tmp_path, awkward_folder):
    scores = run(
        f"learn-dormancy --input {awkward_folder} --as-of 2026-03-25 --model {tmp_path}/m"
    )
    assert scores and (tmp_path / "m" / "stages").is_dir()


def test_lists_and_runs_builtin_queries(run, delivery, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalogue())
    assert len(run(f"query ledger_integrity --input {delivery}")) == 12


def test_missing_warehouse_argument_reports_error(spark, capsys):
    assert main(["load"]) == 1
    assert "needs --warehouse" in capsys.readouterr().err


def test_warehouse_without_ledger_reports_error(spark, capsys, tmp_path):
    assert main(["totals", "--warehouse", str(tmp_path)]) == 1
    assert "No ledger has been loaded" in capsys.readouterr().err
