"""Test that streams produce the expected rows regardless of micro-batch boundaries or restarts."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from aquagrade.cli import JOBS
from aquagrade.rules import GradingRules
from aquagrade.session import run_in_parallel
from aquagrade.sources.target import Target
from aquagrade.sources.versions import VersionedFolder
from aquagrade.statements import render_statement
from aquagrade.streaming.runner import Pacing
from tests.building import TableBuilder, add_parquet_file
from tests.comparing import collect_rows, run_sql
from tests.messy import generate_messy_tables

# Job name -> (streamed input tables, output whose second write triggers a simulated crash).
STREAMS = {
    "stream_review_table": (["result_changes"], "review_table"),
    "stream_group_grades": (["results"], "running_cells"),
    "stream_anomaly_counts": (["anomalies"], "anomaly_counts"),
    "stream_review_alerts": (["results", "anomalies"], None),
    "stream_precision_drops": (["results"], "worst_precision"),
    "stream_weekly_duplicate_rate": (["activities"], "weekly_rates"),
    "stream_sampling_trips": (["activities"], "shift_stops"),
    "stream_upload_receipts": (["activity_uploads"], "receipt_parts"),
}


def follow(spark, job: str, folder: Path) -> tuple[Target, list[dict]]:
    """Run a stream on two of three input batches, then add the last batch and restart it.

    The first run is expected to crash if the job has a crash point.
    """
    streamed_tables, crash_point = STREAMS[job]
    tables = generate_messy_tables(seed=1)
    rows_by_table = {name: tables.rows.pop(name) for name in streamed_tables}
    source = tables.write(folder / "source")
    run_stream = partial(
        JOBS[job], spark, source, folder / "target", pacing=Pacing(files_per_batch=1)
    )

    def write_batch(batch_index: int) -> None:
        for name, rows in rows_by_table.items():
            add_parquet_file(source, name, rows[batch_index::3])

    write_batch(0)
    write_batch(1)
    if crash_point:
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_stream()
    else:
        run_stream()
    write_batch(2)
    return Target(spark, folder / "target"), collect_rows(run_stream())


@pytest.fixture(scope="module")
def followed(spark, tmp_path_factory) -> dict:
    original_publish = VersionedFolder.publish
    write_counts = Counter()
    job_dirs = {job: tmp_path_factory.mktemp(job) for job in STREAMS}
    crash_points = {
        f"{job_dirs[job]}/target/{output}" for job, (_, output) in STREAMS.items()
    }

    def publish_then_crash(folder: VersionedFolder, write, **options) -> str:
        path = original_publish(folder, write, **options)
        write_counts[folder.path] += 1
        if folder.path in crash_points and write_counts[folder.path] == 2:
            raise RuntimeError("made-up crash")
        return path

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "publish", publish_then_crash)
        runs = [partial(follow, spark, job, job_dirs[job]) for job in STREAMS]
        return dict(zip(STREAMS, run_in_parallel(spark, *runs), strict=True))


@pytest.mark.parametrize(
    ("table", "statuses"),
    [
        ("accepted_lines", ["ok"]),
        ("quarantined_lines", ["malformed", "no_id", "bad_date"]),
    ],
)
def test_uploaded_lines_are_stored_exactly_once(followed, messy_dir, table, statuses):
    stored_rows = collect_rows(
        followed["stream_upload_receipts"][0].table(table, ["line_id"]).read()
    )
    lines = run_sql(messy_dir, render_statement("load_activity_uploads"))
    assert sorted(row["line_id"] for row in stored_rows) == sorted(
        line["line_id"] for line in lines if line["line_status"] in statuses
    )


def test_state_store_defaults_apply_without_changing_session_conf(
    spark, messy_dir, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    original_conf = session.conf.getAll
    JOBS["stream_anomaly_counts"](session, messy_dir, tmp_path)
    assert session.conf.getAll == original_conf
    state_dir = tmp_path / "checkpoints/anomaly_counts/state/0"
    assert (
        len(list(state_dir.glob("*/1.changelog")))
        == spark.sparkContext.defaultParallelism
    )


def test_processing_time_trigger_polls_for_files_until_stopped(spark, tmp_path):
    spark = spark.newSession()
    (tmp_path / "anomalies.parquet").mkdir()
    table = Target(spark, tmp_path).table("anomaly_counts", ["result_id"])
    with ThreadPoolExecutor(1) as pool:
        trigger = Pacing(interval="1 second")
        future = pool.submit(
            JOBS["stream_anomaly_counts"], spark, tmp_path, tmp_path, pacing=trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            add_parquet_file(
                tmp_path, "anomalies", [{"result_id": "r", "anomaly_type": "BelowLOQ"}]
            )
            while query.isActive and not table.exists():
                query.processAllAvailable()
            query.stop()
        assert [row["anom_below_loq"] for row in collect_rows(future.result())] == [1]


@pytest.mark.parametrize("job", STREAMS)
def test_empty_source_directory_returns_empty_table(spark, followed, tmp_path, job):
    tables = TableBuilder()
    for name in STREAMS[job][0]:
        del tables.rows[name]
        (tmp_path / f"{name}.parquet").mkdir()
    actual_df = JOBS[job](spark, tables.write(tmp_path))
    assert (collect_rows(actual_df), actual_df.columns) == (
        [],
        list(followed[job][1][0]),
    )


def test_stream_rejects_restart_with_different_rules(spark, followed, messy_dir):
    target = followed["stream_group_grades"][0].path
    with pytest.raises(ValueError, match="begun under the rules"):
        JOBS["stream_group_grades"](
            spark, messy_dir, target, rules=GradingRules(status="Final")
        )
