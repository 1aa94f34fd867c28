"""Tests for session configuration, scratch storage and stream replay."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from daybook import Ledger, prepare
from daybook.functions.days import calendar
from daybook.sources import schemas
from daybook.sources.batches import Batches
from daybook.sources.replay import Feed, replay
from daybook.sources.scratch import briefly_staged, create_scratch_dir, materialize
from tests.support import collect_sorted_rows, settings


def test_dates_use_utc_regardless_of_session_time_zone(spark, awkward_folder):
    expected = collect_sorted_rows(
        calendar(Ledger.from_folder(spark, awkward_folder).log)
    )
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        assert (
            collect_sorted_rows(calendar(Ledger.from_folder(spark, awkward_folder).log))
            == expected
        )


def test_external_dataframes_are_conformed_to_declared_schema(spark, small):
    external_df = small.log.selectExpr(
        "dt", "int(iduser) AS idUser", "idaction", "params AS Params"
    )
    assert (
        Ledger.from_frames(spark, log_users=external_df).log.dtypes == small.log.dtypes
    )


def test_prepare_preserves_explicit_tuning(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert prepare(spark).conf.get("spark.sql.shuffle.partitions") == "13"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_staged_files_are_deleted_on_context_exit(spark):
    with briefly_staged(spark.range(3), "test") as staged_df:
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_scratch_dir_requires_shared_storage_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_replay_delivers_rows_exactly_once_in_order(small, tmp_path):
    batches = []

    def build_writer(stream):
        writer = stream.writeStream.foreachBatch(
            lambda batch, _: batches.append(collect_sorted_rows(batch))
        )
        return writer.option("checkpointLocation", str(tmp_path))

    replay(build_writer, Feed(schemas.OPERATIONS, small.operations, "dt"))
    assert len(batches) == 3 and all(batches)
    assert [row for batch in batches for row in batch] == collect_sorted_rows(
        small.operations
    )


@pytest.mark.parametrize("n_bytes", [0, 9])
def test_progress_recovers_from_truncated_write(warehouse, n_bytes):
    progress = warehouse.progress("job")
    for step in range(1, 5):
        progress.update({"step": step})
    latest_file = Path(warehouse.location, "progress", "job", "even.json")
    latest_file.write_bytes(latest_file.read_bytes()[:n_bytes])
    assert progress.read()["step"] == 3
    progress.update({"other": True})
    assert progress.read() == {"step": 3, "other": True, "version": 4}


def test_concurrent_write_conflict_rejects_earlier_writer(warehouse):
    first_writer, second_writer = (Batches(warehouse, "job", {}) for _ in range(2))
    with pytest.raises(RuntimeError, match="Another job"), first_writer.begin(by="one"):
        with second_writer.begin(by="other"):
            pass
    assert first_writer.notes() == {"by": "other"}
