"""Test grading from file, catalog and JDBC sources with custom names and string timestamps."""

import json
from collections.abc import Iterator
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader

from aquagrade.cli import main
from aquagrade.jobs.grading import grade_into_catalog
from aquagrade.operators.relational import union_all
from aquagrade.schemas import GRADING_COLUMNS, SchemaError
from aquagrade.sources.csv_files import write_csv
from aquagrade.sources.databases import JdbcSource
from aquagrade.sources.readers import (
    CatalogSource,
    CsvSource,
    RenamedSource,
    read_table,
)
from aquagrade.sources.target import Target
from tests.building import TableBuilder, make_date
from tests.comparing import (
    assert_same_rows,
    collect_as_map,
    read_published_csv,
    collect_rows,
)

NAME_MAPPING = {
    "results": "readings",
    "activities": "visits",
    "result_id": "Reading No.",
    "anomalies.result_id": "flagged",
    "start_time": "SampledOn",
}
TIMES = ["8/3/2019 07:05", "08/13/2019", "8/3/2019 23:00", "8/4/2019", "2019-08-04"]

# At day granularity, the third sample is not after the first duplicate. The last date is invalid.
GRADES = ["A", "B", "A", "B", "Anom"]


@pytest.fixture(scope="module")
def their_tables(spark, tmp_path_factory) -> dict:
    tables = TableBuilder()
    for activity_type, grade in (
        ("QLQD", "A"),
        ("QLQD", "B"),
        ("FM", ""),
        ("FM", None),
        ("FM", None),
    ):
        tables.sample("ec", activity_type, grade)
    for row, qualifier in zip(tables.rows["results"], ("NA", ""), strict=False):
        row["storet_qual"] = qualifier
    source_dir = tables.write(tmp_path_factory.mktemp("ours"))
    canonical_dfs = {
        name: read_table(spark, source_dir, name) for name in GRADING_COLUMNS
    }
    sampled_on_expr = f"array{tuple(TIMES)}[int(right(activity_id, 1))] AS SampledOn"
    return {
        "readings": canonical_dfs["results"].withColumnRenamed(
            "result_id", "Reading No."
        ),
        "visits": canonical_dfs["activities"].selectExpr(
            "* EXCEPT (start_time)", sampled_on_expr
        ),
        "memberships": canonical_dfs["memberships"],
        "anomalies": canonical_dfs["anomalies"].withColumnRenamed(
            "result_id", "flagged"
        ),
    }


@pytest.fixture
def catalog(spark, their_tables):
    session = spark.newSession()
    for name, df in their_tables.items():
        session.createDataFrame(df.toArrow(), df.schema).createTempView(name)
    return session


@pytest.fixture
def slices_read(catalog) -> Iterator[list[int]]:
    """Mock JDBC reads with the views in `catalog` and record each partition's row count."""
    catalog.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")

    def fake_jdbc(_reader, _url, table, predicates, properties):
        partitions = [
            catalog.sql(f"SELECT * FROM {table} WHERE {predicate}")
            for predicate in predicates or [True]
        ]
        partition_sizes.extend(df.count() for df in partitions if predicates)
        return union_all(partitions)

    partition_sizes = []
    with patch.object(DataFrameReader, "jdbc", fake_jdbc):
        yield partition_sizes


def test_grade_into_catalog_overwrites_output_table_on_rerun(catalog, tmp_path):
    initial_tables = TableBuilder()
    initial_tables.sample(time=make_date(1.5))
    source_dir = initial_tables.write(tmp_path / "earlier")
    initial_df = grade_into_catalog(catalog, source_dir, tmp_path, review_table="t1")
    assert collect_as_map(initial_df, "start_text", "final_dql") == {
        "2020-06-01 12:00:00": "Anom"
    }

    grade_into_catalog(
        catalog, CatalogSource(), tmp_path, NAME_MAPPING, review_table="t1"
    )
    rows = collect_rows(catalog.table("t1").orderBy("result_id"))
    assert [row["final_dql"] for row in rows] == GRADES
    assert [row["start_text"] for row in rows] == TIMES
    assert [row["storet_qual"] for row in rows] == ["NA", "", None, None, None]


@pytest.mark.parametrize(
    ("changed", "error", "message"),
    [
        ({"memberships": "nowhere"}, AnalysisException, "nowhere"),
        ({"group_id": "team"}, SchemaError, "memberships: team is missing"),
        ({"start_time": "station_id"}, SchemaError, "start_time is bigint"),
        ({"resultid": "x"}, ValueError, "no input table or column is called resultid"),
    ],
)
def test_invalid_name_mapping_fails_before_writing(
    catalog, tmp_path, changed, error, message
):
    with pytest.raises(error, match=message):
        grade_into_catalog(
            catalog, CatalogSource(), tmp_path / "out", NAME_MAPPING | changed
        )
    assert not (tmp_path / "out").exists()


def test_rejects_source_table_as_output(catalog, tmp_path):
    with pytest.raises(SchemaError, match="other columns"):
        grade_into_catalog(
            catalog, CatalogSource(), tmp_path, NAME_MAPPING, review_table="visits"
        )


@pytest.mark.parametrize(
    ("definition", "reason"),
    [
        (
            "TABLE {name} USING parquet PARTITIONED BY (day) {place} {marked}",
            "partitioned",
        ),
        (
            "TABLE {name} USING parquet CLUSTERED BY (day) INTO 2 BUCKETS {place}",
            "bucketed",
        ),
        ("TABLE {name} USING orc {place} {marked}", "not stored as Parquet"),
        ("TABLE {name} USING parquet {place}", "lacks the property"),
        ("VIEW {name} {marked}", "is a view"),
        ("TEMPORARY VIEW {name}", "is a view"),
    ],
)
def test_unowned_table_is_rejected_and_left_unchanged(
    catalog, tmp_path, definition, reason
):
    name = tmp_path.name
    properties_clause = "TBLPROPERTIES ('aquagrade.output' = 'true')"
    ddl = definition.format(
        name=name, place=f"LOCATION '{tmp_path}/theirs'", marked=properties_clause
    )
    catalog.sql(f"CREATE {ddl} AS SELECT 'old' AS grade, 1 AS day")
    with pytest.raises(SchemaError, match=reason):
        df = catalog.sql("SELECT 'new' AS grade, 1 AS day")
        Target(catalog, tmp_path / "out").publish_in_catalog(name, df)
    assert collect_rows(catalog.table(name)) == [{"grade": "old", "day": 1}]
    assert not (tmp_path / "out").exists()


def test_publishing_refreshes_cached_table(catalog, tmp_path):
    for grade in ("old", "new"):
        df = catalog.sql(f"SELECT '{grade}' AS grade")
        published_df = Target(catalog, tmp_path / grade).publish_in_catalog(
            "cached_output", df
        )
        assert collect_rows(published_df.cache()) == [{"grade": grade}]


def test_jdbc_table_is_read_in_balanced_key_ranges(catalog, slices_read):
    keys = [
        *(f"0050-{n}" for n in range(700)),
        *(f"{n}-x" for n in range(200)),
        None,
        "",
        "é",
    ]
    keys += ["0050-5"] * 47 + ["9' OR 'a' = 'a"] * 50
    catalog.createDataFrame(zip(keys), "`Visit No` string").createTempView("batches")
    # The JDBC URL is a placeholder; the patched reader mocks the database.
    jdbc_source = JdbcSource("jdbc:example:lab", rows_per_slice=100)
    source = RenamedSource(
        jdbc_source, {"memberships": "batches", "activity_id": "visit no"}
    )
    actual = collect_rows(read_table(catalog, source, "memberships", ["activity_id"]))
    assert_same_rows(actual, [{"activity_id": key} for key in keys])
    assert len(slices_read) >= 9
    assert max(slices_read) <= 200


@pytest.mark.parametrize("kind", ["parquet", "csv", "catalog", "database"])
@pytest.mark.usefixtures("slices_read")
def test_cli_reads_all_source_types(spark, their_tables, tmp_path, kind):
    for name, df in their_tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
        df.createOrReplaceGlobalTempView(f"their_{name}")
        write_csv(df.coalesce(1), str(tmp_path / name), "NA")
        (part_file,) = (tmp_path / name).glob("*.csv")
        (tmp_path / f"{name}.csv").write_bytes(
            part_file.read_bytes().replace(b"\n", b"\r\n")
        )
    catalog_names = {
        name: f"their_{NAME_MAPPING.get(name, name)}" for name in GRADING_COLUMNS
    }
    # The JDBC URL is a placeholder; the patched reader mocks the database.
    source, settings = {
        "parquet": (tmp_path, {}),
        "csv": (tmp_path, {"format": "csv", "null_text": "NA"}),
        "catalog": ("catalog:global_temp", {"names": NAME_MAPPING | catalog_names}),
        "database": (
            "jdbc:example:lab",
            {"properties": {"user": "grader"}, "rows_per_slice": 2},
        ),
    }[kind]
    (tmp_path / "source.json").write_text(
        json.dumps({"names": NAME_MAPPING} | settings)
    )

    cli_args = [f"--source={source}", f"--source-settings={tmp_path / 'source.json'}"]
    main(["grade_results_for_review", *cli_args, f"--target={tmp_path / 'out'}"])
    records = read_published_csv(spark, tmp_path / "out/review")
    records.sort(key=lambda record: record["result_id"])
    assert [record["final_dql"] for record in records] == GRADES
    assert records[2]["start_time"] == "2019-08-03 00:00:00"


def test_csv_round_trip_preserves_time_of_day(spark, messy_dir, tmp_path):
    activities_df = read_table(spark, messy_dir, "activities")
    write_csv(activities_df, str(tmp_path / "visits.csv"), null_text="")
    source = RenamedSource(CsvSource(str(tmp_path)), {"activities": "visits"})
    reloaded_df = read_table(spark, source, "activities")
    assert_same_rows(collect_rows(reloaded_df), collect_rows(activities_df))
