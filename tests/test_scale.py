"""Test query plan properties that only matter on large or skewed data."""

import re

import pytest
from pyspark.sql import DataFrame

from aquagrade.jobs.diagnostics import inspect_group_timeline, inspect_results
from aquagrade.jobs.grading import final_grade_totals, grade_csv_exports
from aquagrade.jobs.stages import anomaly_counts
from aquagrade.operators.integrity import find_violations
from aquagrade.operators.relational import (
    aggregate,
    null_safe_join,
    repeat_rows,
    salt_hot_keys,
)
from aquagrade.plans.grading import GradingRun
from aquagrade.rules import DEFAULT_RULES
from aquagrade.schemas import GRADING_COLUMNS
from aquagrade.sources.csv_files import write_csv
from aquagrade.sources.readers import read_table
from tests.building import TableBuilder, make_date
from tests.comparing import collect_as_map, collect_rows


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_stats(df: DataFrame) -> list[tuple[str, int]]:
    """Execute `df` and return the output columns and row count of each shuffle."""
    df.collect()
    stats = []
    nodes = [df._jdf.queryExecution().executedPlan().finalPhysicalPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange":
            n_rows = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append((node.output().toString(), n_rows))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += (node.children().apply(i) for i in range(node.children().size()))
    return stats


@pytest.fixture
def written(shuffling_spark, monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames that `shuffling_spark` writes during a test."""
    written_dfs = []
    df_class = type(shuffling_spark.range(0))
    original_write = df_class.write.fget

    def spy_write(df: DataFrame):
        if df.sparkSession is shuffling_spark:
            written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    return written_dfs


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    """Return a session that plans queries as if all tables were large."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        "spark.sql.maxMetadataStringLength": "1000",
    }.items():
        session.conf.set(name, value)
    return session


def test_skew_join_optimization_applies_when_joining_to_aggregate(shuffling_spark):
    df = shuffling_spark.range(50_000).selectExpr(
        "if(id % 9 > 0, NULL, id) AS key", "id"
    )
    joined_df = null_safe_join(df, aggregate(df, ["key"], size="count(*)"), ["key"])
    assert "skew=true" in get_final_plan(joined_df)


def test_null_safe_join_sorts_by_hash_and_handles_collisions(shuffling_spark):
    """The hash function skips nulls, so these two rows collide."""
    df = shuffling_spark.sql(
        "SELECT * FROM VALUES ('x', NULL, 1), (NULL, 'x', 2) AS t(a, b, id)"
    )
    joined_df = null_safe_join(df, df.withColumnRenamed("id", "partner"), ["a", "b"])
    assert collect_as_map(joined_df, "id", "partner") == {1: 1, 2: 2}
    assert joined_df.count() == 2
    assert re.search(
        r"Join \[_hash#\d+L\], \[_right_hash#\d+L\]", get_final_plan(joined_df)
    )


def test_null_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        null_safe_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_only_hot_keys_are_salted(splitting_spark):
    df = splitting_spark.range(6000).selectExpr("if(id % 3 = 0, NULL, id) AS key", "id")
    salt_counts = collect_rows(
        aggregate(salt_hot_keys(df, ["key"], "id"), ["key", "salt"], n="count(*)")
    )
    assert max(row["n"] for row in salt_counts) < 200
    assert {row["salt"] for row in salt_counts if row["key"] is not None} == {0}


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [(n,) for n in (1, 1000, 1001, 20_500)], "copies long"
    )
    copies = collect_rows(
        repeat_rows(counts_df).selectExpr("*", "spark_partition_id() AS task")
    )
    for n in (1, 1000, 1001, 20_500):
        assert sorted(row["copy_no"] for row in copies if row["copies"] == n) == [
            *range(1, n + 1)
        ]
    assert len({row["task"] for row in copies if row["copies"] == 20_500}) == 8


def test_status_filter_is_pushed_down_and_columns_are_pruned(
    shuffling_spark, messy_dir
):
    plan = get_final_plan(GradingRun(shuffling_spark, messy_dir).place())
    assert "EqualTo(rslt_status,Preliminary)" in plan
    assert "org_comment" not in plan


def test_grading_plan_avoids_unscalable_operators(shuffling_spark, messy_dir):
    run = GradingRun(shuffling_spark, messy_dir)
    for step_df in (run.place(), run.seat(run.placed), run.mixed_seats, run.graded):
        plan = get_final_plan(step_df)
        for operator in ("Broadcast", "Cartesian", "Python", "SinglePartition"):
            assert operator not in plan


def test_null_ids_and_shared_groups_do_not_cause_join_explosion(spark, tmp_path):
    """Joining results pairwise to memberships, cells or duplicates would yield billions of rows."""
    n = 40_000
    tables = TableBuilder()
    for i in range(n):
        tables.sample(
            "ec", "QLQD", "AB"[i % 2], groups=(), sub=str(i), time=make_date(1)
        )
        tables.sample("ec", groups=(), sub=str(i), time=make_date(2))
    for i in range(n):
        tables.add(
            "results", result_id=f"lost{i}", char_id="do", rslt_status="Preliminary"
        )
        tables.add("memberships", group_id=f"lost{i}")
    totals_df = final_grade_totals(spark, tables.write(tmp_path))
    assert collect_as_map(totals_df, "final_dql", "n_results") == {
        "A": n + n // 2,
        "B": n // 2,
        None: n,
    }


def test_activity_with_many_groups_is_expanded_across_partitions(
    shuffling_spark, tmp_path
):
    tables = TableBuilder()
    tables.add("results", result_id="lost", char_id="do", rslt_status="Preliminary")
    for i in range(40_000):
        tables.add("memberships", group_id=f"lost{i}")
    run = GradingRun(shuffling_spark, tables.write(tmp_path))
    for df in (run.seat(run.placed), run.by_group(run.place())):
        partition_ids = df.selectExpr(
            "group_id", "spark_partition_id() AS task"
        ).toArrow()["task"]
        assert len(partition_ids) == 40_000
        assert max(partition_ids.value_counts().field("counts").to_pylist()) < 15_000


def test_anomaly_counts_shuffles_each_table_once(shuffling_spark, messy_dir):
    assert len(get_shuffle_stats(anomaly_counts(shuffling_spark, messy_dir))) == 2


def test_inspection_filter_pushdown_preserves_colliding_keys(
    shuffling_spark, written, tmp_path
):
    """Group and characteristic (`a-b`, `c`) share a key with (`a`, `b-c`); null maps to NA."""
    tables = TableBuilder()
    tables.sample("c", "QLQD", "A", groups=("a-b",), name="first")
    tables.sample("b-c", "QLQD", "C", groups=("a",), name="second", time=make_date(2))
    tables.sample("c", groups=("a-b",), name="sought", time=make_date(3))
    tables.sample(None, "QLQD", "B", name="nameless")
    tables.sample("NA", name="sought too")
    tables.sample("abc", "QLQD", "E", groups=("a",))
    source_dir = tables.write(tmp_path)

    for char_id, expected_grades in (("c", ["A", "C"]), ("NA", ["B"])):
        actual_df = inspect_results(
            shuffling_spark, source_dir, id_pattern="sought", char_id=char_id
        )
        assert [
            row["candidate_dql"] for row in collect_rows(actual_df)
        ] == expected_grades
    assert "StringEndsWith(char_id,-c)" in get_final_plan(written[0])

    written.clear()
    timeline_df = inspect_group_timeline(shuffling_spark, source_dir, group_key="a-b-c")
    assert [row["result_id"] for row in collect_rows(timeline_df)] == ["first"] * 2 + [
        "second"
    ] * 2
    assert "StringEndsWith(char_id,-c)" in get_final_plan(written[0])


def test_find_violations_shuffles_comment_columns_for_few_rows(
    shuffling_spark, data_dir
):
    source_dir = data_dir / "sf0.01"
    tables = {
        name: read_table(shuffling_spark, source_dir, name) for name in GRADING_COLUMNS
    }
    shuffle_stats = get_shuffle_stats(find_violations(tables, DEFAULT_RULES))
    for name, comment_col in (
        ("results", "org_comment"),
        ("memberships", "member_comment"),
    ):
        n_shuffled = sum(
            n_rows for columns, n_rows in shuffle_stats if comment_col in columns
        )
        assert 0 < n_shuffled < 0.1 * tables[name].count()


def test_csv_comment_column_is_pruned_from_grading(
    shuffling_spark, written, messy_dir, tmp_path
):
    for name in GRADING_COLUMNS:
        write_csv(
            read_table(shuffling_spark, messy_dir, name), f"{tmp_path}/{name}.csv", ""
        )
    grade_csv_exports(shuffling_spark, tmp_path)
    grading_dfs = [df for df in written if "group_set" in df.columns]
    assert len(grading_dfs) >= 2
    assert all("org_comment" not in get_final_plan(df) for df in grading_dfs)
