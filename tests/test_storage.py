"""Test atomic writes, keyed tables and scratch tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from aquagrade.sources import stored_table
from aquagrade.sources.files import HadoopPath
from aquagrade.sources.scratch import materialize, scratch_scope, get_shared_folder
from aquagrade.sources.target import Target
from aquagrade.sources.versions import DamagedOutputError
from tests.comparing import get_input_bytes, collect_as_map, collect_rows


@pytest.fixture
def table(spark, tmp_path):
    return Target(spark, tmp_path).table("table", ["site", "day"])


def make_grades_df(spark, values_sql: str):
    return spark.sql(
        f"SELECT string(site), day, grade FROM VALUES {values_sql} AS t(site, day, grade)"
    )


def read_sorted_rows(table) -> list[tuple]:
    return sorted((tuple(row.values()) for row in collect_rows(table.read())), key=str)


def test_interrupted_write_preserves_previous_version(spark, table):
    table.replace(make_grades_df(spark, "('a', 1, 'old')"))

    def write_then_interrupt(path: str) -> None:
        make_grades_df(spark, "('a', 1, 'half')").write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        table.folder.publish(write_then_interrupt)
    assert read_sorted_rows(table) == [("a", 1, "old")]
    table.replace(make_grades_df(spark, "('a', 1, 'new')"))
    assert read_sorted_rows(table) == [("a", 1, "new")]


def test_reading_unpublished_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_upsert_matches_null_keys_and_compacts_at_delta_limit(
    spark, table, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_DELTAS", 3)
    table.upsert(make_grades_df(spark, "('a', 1, 'kept'), (NULL, 1, '0')"))
    for i in range(1, 5):
        table.upsert(make_grades_df(spark, f"(NULL, 1, '{i}')"))
        assert read_sorted_rows(table) == [("a", 1, "kept"), (None, 1, str(i))]
    assert [version.amends for version in table.folder.current()] == [None, 5]


def test_small_deltas_are_compacted_without_rewriting_large_base(
    spark, table, tmp_path
):
    table.replace(
        spark.range(50_000).selectExpr(
            "md5(string(id)) site", "int(id) day", "'' grade"
        )
    )
    for i in range(stored_table.MAX_DELTAS - 1):
        table.upsert(make_grades_df(spark, f"('a', 1, '{i}')"))
    table.replace_within(
        spark.sql("SELECT 7 AS day"), make_grades_df(spark, "('b', 7, 'new')")
    )

    assert [version.number for version in table.folder.current()] == [1, 14]
    assert collect_as_map(
        table.read().filter("grade != '' OR day = 7"), "site", "grade"
    ) == {
        "a": "10",
        "b": "new",
    }
    superseded_paths = Target(spark, tmp_path).superseded()
    assert superseded_paths == [f"{tmp_path}/table/v{i:06d}" for i in range(2, 14)]


@pytest.mark.parametrize("lost", ["v000001/*", "v000001/*.parquet", "v000002/*"])
def test_missing_files_raise_on_read_and_upsert(spark, table, tmp_path, lost):
    for grade in ("first", "second", "third"):
        table.upsert(make_grades_df(spark, f"('{grade}', 1, '{grade}')"))
    for file in (tmp_path / "table").glob(lost):
        file.unlink()
    for action in (
        table.read,
        lambda: table.upsert(make_grades_df(spark, "('a', 1, 'more')")),
    ):
        with pytest.raises(DamagedOutputError, match=lost[:7]):
            action()


@pytest.fixture
def bucketing_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.aquagrade.bucketBytes", "20000")
    return session


def test_lookup_prunes_buckets_and_reflects_moved_rows(bucketing_spark, tmp_path):
    spark, input_bytes = bucketing_spark, []
    for n_rows in (20_000, 80_000):
        table = Target(spark, tmp_path).table(
            f"of_{n_rows}", ["day"], [["site"], ["day"]]
        )
        df = spark.range(n_rows).selectExpr(
            "string(id DIV 3) site", "int(id) day", "'' grade"
        )
        table.replace(df)
        moved_df = make_grades_df(
            spark, "('elsewhere', 15, 'left'), ('5', 98, 'came'), ('5', 99, 'came')"
        )
        table.upsert(df.filter("day > 100").union(moved_df))
        table.replace_within(
            spark.sql("SELECT explode(array(16, 98)) AS day"), moved_df.limit(0)
        )

        matched_df = table.matching(spark.sql("SELECT '5' AS site"), ["site"])
        assert collect_as_map(matched_df, "day", "grade") == {17: "", 99: "came"}
        assert collect_rows(table.matching(df.limit(0), ["day"])) == []
        input_bytes.append(get_input_bytes(matched_df))
    assert input_bytes[1] < 1.5 * input_bytes[0]
    assert input_bytes[1] < get_input_bytes(table.read()) / 5


def test_replace_within_writes_only_changed_rows(spark, table):
    initial_values = (
        "('a', 1, 'same'), ('a', 2, 'old'), ('a', 3, 'gone'), ('b', 1, 'far')"
    )
    table.replace(make_grades_df(spark, initial_values))
    new_df = make_grades_df(spark, "('a', 1, 'same'), ('a', 2, NULL), ('a', 4, 'new')")
    table.replace_within(new_df.select("site"), new_df)
    assert read_sorted_rows(table) == [
        ("a", 1, "same"),
        ("a", 2, None),
        ("a", 4, "new"),
        ("b", 1, "far"),
    ]
    assert spark.read.parquet(table.folder.current()[-1].path).count() == 3


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_storage_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_storage_dir(materialize(spark.range(3)))
    with scratch_scope():
        inner_dir = get_storage_dir(materialize(spark.range(3)))
        assert inner_dir.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert outer_dir.exists()
    assert not inner_dir.exists()


def test_delete_skips_unowned_directory(spark, tmp_path):
    HadoopPath(spark, str(tmp_path)).delete()
    assert tmp_path.exists()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"


def test_local_session_falls_back_to_default_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        [get_shared_folder(session)] == [get_shared_folder(session)] == checkpoint_dirs
    )
