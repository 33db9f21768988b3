"""Tests that stored tables reach the same state after batched, out-of-order or replayed loads."""

import random
from functools import partial

import pytest

from aquagrade.cli import JOBS
from aquagrade.jobs.diagnostics import input_integrity_report
from aquagrade.jobs.review import load_review_returns, write_back_final_grades
from aquagrade.jobs.updates import regrade_after_changes, run_grading_cycle
from aquagrade.plans import regrading
from aquagrade.plans.grading import GradingRun
from aquagrade.rules import GradingRules
from aquagrade.schemas import REVIEW_PASSTHROUGH_COLUMNS
from aquagrade.session import run_in_parallel
from aquagrade.sources.readers import read_table
from aquagrade.sources.target import Target
from aquagrade.statements import render_statement
from aquagrade.streaming.grades import stream_group_grades
from tests.building import TableBuilder, add_parquet_file, make_date
from tests.comparing import (
    get_input_bytes,
    collect_as_map,
    read_published_csv,
    collect_rows,
    run_sql,
)
from tests.messy import generate_messy_tables

FEEDS = {
    "load_review_returns": "review_returns",
    "upsert_activities": "activity_uploads",
    "apply_result_changes": "result_changes",
    "regrade_after_changes": "result_changes",
}


@pytest.fixture(scope="module")
def loaded_in_pieces(spark, tmp_path_factory) -> dict:
    def load_in_batches(job: str, base_dir) -> tuple[Target, list[dict]]:
        tables = generate_messy_tables(seed=1)
        feed_rows = tables.rows[FEEDS[job]]
        for batch_id, batch in enumerate(
            (feed_rows[1::2], feed_rows[::2], feed_rows[1::2])
        ):
            tables.rows[FEEDS[job]] = batch
            result_df = JOBS[job](
                spark, tables.write(base_dir / str(batch_id)), base_dir / "target"
            )
        return Target(spark, base_dir / "target"), collect_rows(result_df)

    tasks = [
        partial(load_in_batches, job, tmp_path_factory.mktemp(job)) for job in FEEDS
    ]
    return dict(zip(FEEDS, run_in_parallel(spark, *tasks), strict=True))


def test_every_review_return_is_accepted_or_quarantined(loaded_in_pieces, messy_dir):
    target = loaded_in_pieces["load_review_returns"][0]
    accepted, quarantined = (
        collect_as_map(
            target.table(name, ["return_id"]).read(), "return_id", "reject_reason"
        )
        for name in ("accepted_returns", "quarantined_returns")
    )
    source_rows = run_sql(
        messy_dir, "SELECT DISTINCT return_id FROM review_returns ORDER BY 1"
    )
    assert sorted([*accepted, *quarantined]) == [
        row["return_id"] for row in source_rows
    ]
    assert set(quarantined.values()) == {"invalid_grade", "no_time", "unknown_result"}


def test_quarantined_return_is_accepted_once_its_result_arrives(spark, tmp_path):
    tables = TableBuilder()
    tables.add(
        "review_returns",
        return_id=1,
        result_id="late",
        decided_at=make_date(1),
        reviewed_dql="b",
    )
    quarantine = Target(spark, tmp_path).table("quarantined_returns", ["return_id"])
    assert load_review_returns(
        spark, tables.write(tmp_path / "first"), tmp_path
    ).isEmpty()
    assert quarantine.read().count() == 1
    tables.add("results", result_id="late")
    decisions_df = load_review_returns(
        spark, tables.write(tmp_path / "second"), tmp_path
    )
    assert collect_as_map(decisions_df, "result_id", "reviewed_dql") == {"late": "B"}
    assert quarantine.read().isEmpty()


def test_apply_changes_preserves_other_columns_and_quarantines_invalid_rows(
    loaded_in_pieces, messy_dir
):
    target = loaded_in_pieces["apply_result_changes"][0]
    comments = collect_as_map(
        target.table("results", ["result_id"]).read(), "result_id", "org_comment"
    )
    for row in run_sql(messy_dir, "FROM results"):
        assert comments[row["result_id"]] == row["org_comment"]

    quarantined = collect_rows(
        target.table("quarantined_changes", ["change_id"]).read()
    )
    processed = [*quarantined, *run_sql(messy_dir, render_statement("valid_changes"))]
    source_rows = run_sql(
        messy_dir, "SELECT DISTINCT change_id FROM result_changes ORDER BY 1"
    )
    assert sorted(row["change_id"] for row in processed) == [
        row["change_id"] for row in source_rows
    ]
    reasons = {row["reject_reason"] for row in quarantined}
    assert reasons == {"unknown_operation", "no_result_id", "no_time"}


def test_invalid_input_rows_are_quarantined_once_per_failed_check(spark, tmp_path):
    tables = TableBuilder()
    tables.sample(groups=("g", "g", "g"))
    tables.add("anomalies", result_id="gone", anomaly_type="Other")
    input_integrity_report(spark, tables.write(tmp_path), tmp_path)
    quarantine = Target(spark, tmp_path).table("quarantine", ["check_name", "record"])
    assert sorted(tuple(row.values()) for row in collect_rows(quarantine.read())) == [
        ("anomaly_unknown_type", 1, '{"result_id":"gone","anomaly_type":"Other"}'),
        ("anomaly_without_result", 1, '{"result_id":"gone","anomaly_type":"Other"}'),
        ("membership_repeated", 2, '{"activity_id":"a000000","group_id":"g"}'),
    ]


def add_result_change(
    tables: TableBuilder, result_key: str, day: float, **overrides: object
) -> None:
    """Append an update to the change log, copying other fields from the result if it exists."""
    existing = next(
        (row for row in tables.rows["results"] if row["result_id"] == result_key), {}
    )
    change_id = len(tables.rows["result_changes"])
    change = {
        "change_id": change_id,
        "change_op": "U",
        "changed_at": make_date(day),
        "result_id": result_key,
    }
    tables.add("result_changes", **(existing | change | overrides))


def add_review_return(
    tables: TableBuilder, result_id: str, day: float, grade: str
) -> None:
    return_id = len(tables.rows["review_returns"])
    decision = {
        "result_id": result_id,
        "decided_at": make_date(day),
        "reviewed_dql": grade,
    }
    tables.add("review_returns", return_id=return_id, **decision)


def last_delta(spark, target, name: str, column: str) -> list:
    latest_version = Target(spark, target).folder(name).current()[-1]
    assert latest_version.amends is not None
    return sorted(
        row[column] for row in collect_rows(spark.read.parquet(latest_version.path))
    )


def make_disjoint_group_tables() -> TableBuilder:
    tables = TableBuilder()
    for i in range(20):
        group_kwargs = {"groups": (f"g{i}",), "sub": f"s{i // 2}"}
        tables.sample("ec", "QLQD", "A", name=f"duplicate{i}", **group_kwargs)
        tables.sample("ec", name=f"routine{i}", **group_kwargs)
    return tables


def test_rule_change_rebuilds_review_table_and_retains_applied_changes(spark, tmp_path):
    tables = TableBuilder()
    duplicate_id = tables.sample("ec", "QLQD", "A")
    routine_id = tables.sample("ec", groups=("g",) * 5)
    source_without_log = tables.write(tmp_path / "without log")
    add_result_change(tables, duplicate_id, 9, prec_grade="B")
    review_table = Target(spark, tmp_path / "target").table(
        "review_table", ["result_id"]
    )

    regrade_after_changes(
        spark, tables.write(tmp_path / "with log"), tmp_path / "target"
    )
    assert collect_as_map(review_table.read(), "result_id", "prelim_dql") == {
        duplicate_id: "B",
        routine_id: "B",
    }
    stricter_rules = GradingRules(min_duplicate_percent=25)
    regrade_after_changes(
        spark, source_without_log, tmp_path / "target", rules=stricter_rules
    )
    assert collect_as_map(review_table.read(), "result_id", "prelim_dql") == {
        duplicate_id: "B",
        routine_id: "QC 20%",
    }


def test_single_change_writes_only_affected_keys(spark, tmp_path):
    tables = make_disjoint_group_tables()
    add_result_change(tables, "duplicate7", 9, prec_grade="C")
    regrade_after_changes(spark, tables.write(tmp_path / "source"), tmp_path)
    written_keys = partial(last_delta, spark, tmp_path)
    assert written_keys("review_seats", "actgrp_char") == ["g7-ec"]
    assert written_keys("review_cells", "actgrp_char") == ["g7-ec"]
    assert written_keys("review_submissions", "sub_char") == ["s3-ec"]
    assert written_keys("placed_results", "result_id") == ["duplicate7"]
    assert written_keys("review_table", "result_id") == ["duplicate7", "routine7"]


def test_single_streamed_result_writes_only_affected_keys(spark, tmp_path):
    tables = make_disjoint_group_tables()
    late_row = tables.rows["results"].pop(14)
    source = tables.write(tmp_path / "source")
    stream_group_grades(spark, source, tmp_path)
    add_parquet_file(source, "results", [late_row])
    grades_df = stream_group_grades(spark, source, tmp_path)
    assert set(collect_as_map(grades_df, "actgrp_char", "group_dql").values()) == {"A"}
    written_keys = partial(last_delta, spark, tmp_path)
    assert written_keys("running_cells", "actgrp_char") == ["g7-ec"]
    assert written_keys("running_submissions", "sub_char") == ["s3-ec"]
    assert written_keys("group_grades", "actgrp_char") == ["g7-ec"]


def test_bytes_read_per_change_do_not_grow_with_table_size(
    spark, tmp_path, monkeypatch
):
    def build_review(n_groups: int) -> tuple[regrading.IncrementalReview, str]:
        session = spark.newSession()
        tables = TableBuilder()
        rng = random.Random(0)
        session.conf.set("spark.aquagrade.bucketBytes", "60000")
        for _ in range(n_groups):
            name = rng.randbytes(8).hex()
            sample_kwargs = {"groups": (name,), "sub": name, "flags": ("BelowLOQ",)}
            tables.sample("ec", "QLQD", "A", name=name, **sample_kwargs)
        for row in tables.rows["results"][:2]:
            add_result_change(tables, row["result_id"], 9, prec_grade="C")
        source = tables.write(tmp_path / f"source{n_groups}")
        run = GradingRun(session, source, carry=REVIEW_PASSTHROUGH_COLUMNS)
        incremental = regrading.IncrementalReview(
            run, Target(session, tmp_path / f"target{n_groups}")
        )
        incremental.apply(
            read_table(session, source, "result_changes").filter("change_id = 0")
        )
        return incremental, source

    small, large = run_in_parallel(
        spark, partial(build_review, 10_000), partial(build_review, 50_000)
    )
    df_class = type(spark.range(0))
    bytes_by_session = {small[0].run.spark: [], large[0].run.spark: []}
    original_write = df_class.write.fget

    def instrumented_write(df):
        if df.sparkSession in bytes_by_session:
            bytes_by_session[df.sparkSession].append(get_input_bytes(df))
        return original_write(df)

    def apply_second_change(
        incremental: regrading.IncrementalReview, source: str
    ) -> int:
        incremental.apply(
            read_table(incremental.run.spark, source, "result_changes").filter(
                "change_id = 1"
            )
        )
        assert (
            incremental.review.read()
            .filter("final_dql = 'C' AND anom_below_loq = 1")
            .count()
            == 2
        )
        return sum(bytes_by_session[incremental.run.spark])

    monkeypatch.setattr(df_class, "write", property(instrumented_write))
    small_bytes, large_bytes = run_in_parallel(
        spark, *(partial(apply_second_change, *args) for args in (small, large))
    )
    assert 0 < large_bytes < 1.2 * small_bytes


def test_cohort_is_salted_when_changes_make_it_skewed(splitting_spark, tmp_path):
    tables = TableBuilder()
    original_id = tables.sample("ec", "QLQD", "A")
    for i in range(300):
        add_result_change(tables, original_id, 9, result_id=f"new{i}")
    regraded_df = regrade_after_changes(
        splitting_spark, tables.write(tmp_path / "source"), tmp_path
    )
    assert [row["new_final_dql"] for row in collect_rows(regraded_df)] == ["A"] * 300
    salted_df = Target(splitting_spark, tmp_path).table("review_seats", ["salt"]).read()
    bucket_sizes = collect_as_map(salted_df, "salt", "n_results").values()
    assert (sum(bucket_sizes), max(bucket_sizes) < 30) == (301, True)


def test_reviewed_grade_persists_across_loads_but_automatic_grade_is_recomputed(
    spark, tmp_path
):
    tables = TableBuilder()
    reviewed_id, auto_graded_id = (tables.sample("ec", "QLQD", "A") for _ in range(2))
    add_review_return(tables, reviewed_id, 5, "C")
    write_back_final_grades(spark, tables.write(tmp_path / "first"), tmp_path)
    tables.rows["review_returns"].clear()
    tables.add("anomalies", result_id=auto_graded_id, anomaly_type="ViolatesWQStandard")
    merged_df = write_back_final_grades(
        spark, tables.write(tmp_path / "second"), tmp_path
    )
    assert collect_as_map(merged_df, "result_id", "agency_dql") == {
        reviewed_id: "C",
        auto_graded_id: None,
    }


def test_grading_cycle_matches_hand_computed_output(spark, tmp_path):
    tables = TableBuilder()
    for name in ("by rule", "judged", "changed after", "changed at once"):
        tables.sample("ec", "QLQD", "A", name=name)
    tables.sample("do", name="unchecked")
    for name in ("judged", "changed after", "changed at once", "inserted", "nobody"):
        add_review_return(tables, name, 5, " b")
    add_result_change(tables, "changed after", 6)
    add_result_change(tables, "changed at once", 5)
    add_result_change(
        tables, "inserted", 4, activity_id="uploaded", rslt_status="Preliminary"
    )
    add_result_change(tables, "judged", 7, change_op="?")
    for line_id, line in enumerate(
        ("uploaded,late,FM,8/3/2019,1", "undated,late,FM,soon,1")
    ):
        upload = {"file_name": "f", "received_at": make_date(1), "raw_line": line}
        tables.add("activity_uploads", line_id=line_id, **upload)

    released_df = run_grading_cycle(spark, tables.write(tmp_path / "source"), tmp_path)
    assert sorted(tuple(row.values()) for row in collect_rows(released_df)) == [
        ("by rule", "s", "A", "A", "rules", "A"),
        ("changed after", "s", "A", "A", "reopened", None),
        ("changed at once", "s", "A", "A", "reviewer", "B"),
        ("inserted", "late", "QC 0%", "Anom", "reviewer", "B"),
        ("judged", "s", "A", "A", "reviewer", "B"),
        ("unchecked", "s", "QC 0%", "Anom", "pending", None),
    ]
    review_records = read_published_csv(spark, tmp_path / "review")
    assert sorted(record["result_id"] for record in review_records) == [
        "changed after",
        "unchecked",
    ]
    for name, key_col, reason_col, expected in (
        ("quarantined_lines", "line_id", "line_status", {1: "bad_date"}),
        ("quarantined_changes", "change_id", "reject_reason", {3: "unknown_operation"}),
        ("quarantined_returns", "return_id", "reject_reason", {4: "unknown_result"}),
    ):
        assert (
            collect_as_map(
                Target(spark, tmp_path).table(name, [key_col]).read(),
                key_col,
                reason_col,
            )
            == expected
        )
