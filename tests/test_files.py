"""Tests for input sources and the CSV output of jobs."""

import csv
import io
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from aquagrade.jobs import grading, stages
from aquagrade.schemas import GRADING_COLUMNS, REVIEW_SCHEMA, SchemaError
from aquagrade.sources.csv_files import read_csv, write_csv, write_records
from aquagrade.sources.databases import JdbcSource
from aquagrade.sources.readers import CsvSource, read_table
from tests.building import TableBuilder
from tests.comparing import (
    assert_same_rows,
    read_published_csv,
    read_published_texts,
    collect_rows,
)
from tests.messy import EDGE_CASE_STRINGS


@pytest.fixture(scope="module")
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    return session


@pytest.mark.parametrize("null_text", [{}, {"null_text": ""}])
def test_csv_round_trip_preserves_edge_case_strings(small_splits, tmp_path, null_text):
    char_combinations = map(
        "".join, product(("", "a", " ", ",", '"', "\\", "\n", "\r", "\0"), repeat=4)
    )
    texts = [
        *EDGE_CASE_STRINGS,
        *char_combinations,
        "\t",
        "\ufeff",
        "long," * 50_000,
        "line\n" * 20_000,
    ]
    rows = [*((text, text) for text in (None, "NA", *texts)), ("first", "last")]
    df = small_splits.createDataFrame(rows, "first string, last string")
    write_csv(df.repartition(3), str(tmp_path / "out"), **null_text)
    reloaded_df = read_csv(small_splits, str(tmp_path / "out"), df.schema, **null_text)
    assert_same_rows(collect_rows(reloaded_df), collect_rows(df))


def test_large_file_is_split_into_partitions_without_shuffle(small_splits, tmp_path):
    df = small_splits.range(20_000).selectExpr("id", "'a, \"b\"' AS text")
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    reloaded_df = read_csv(small_splits, str(tmp_path / "out"), df.schema)
    assert reloaded_df.select(spark_partition_id()).distinct().count() > 8
    assert "Exchange" not in reloaded_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(collect_rows(reloaded_df), collect_rows(df))


@pytest.mark.parametrize(
    ("second_file", "message"),
    [
        ("id,text\n2\n", "malformed CSV record: 2"),
        ("id,text\n2,b,c\n", "malformed CSV record"),
        ('id,text\n2,"b"c\n', "malformed CSV record"),
        ("id,text\ntwo,b\n", "id is not a bigint: two"),
        ('id,text\n2,"b\n', "unclosed quote"),
        ('id,text\n2,5" pipe\n3,"b\nc"\n', r'2\.csv .* not in quotes, .*2,5" pipe'),
        ("text,id\nb,2\n", "another header"),
    ],
)
def test_rejects_malformed_csv(spark, tmp_path, second_file, message):
    (tmp_path / "1.csv").write_text("\ufeffid,text\n1,a\n")
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises(Exception, match=message):
        collect_rows(
            read_csv(spark, str(tmp_path), StructType.fromDDL("id long, text string"))
        )


def test_csv_round_trip_preserves_results_table(spark, messy_dir, tmp_path):
    results_df = read_table(spark, messy_dir, "results")
    write_csv(results_df, str(tmp_path / "results.csv"), null_text="")
    reloaded_df = read_table(spark, CsvSource(str(tmp_path)), "results")
    assert_same_rows(collect_rows(reloaded_df), collect_rows(results_df))


def test_writes_null_as_unquoted_na_and_avoids_scientific_notation(spark, tmp_path):
    rows = [(None, None), ("", 1.2e-7), ("NA", 9e9)]
    write_csv(
        spark.createDataFrame(rows, "t string, x double").coalesce(1),
        str(tmp_path / "out"),
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_text() == 't,x\nNA,NA\n"",0.00000012\n"NA",9000000000\n'


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize("n_records", [0, 50])
def test_every_part_file_starts_with_header(spark, tmp_path, single_file, n_records):
    records_df = spark.range(n_records, numPartitions=4).selectExpr("string(id)")
    write_records(records_df, "header", str(tmp_path / "out"), single_file)
    files = [
        part_file.read_text().splitlines()
        for part_file in (tmp_path / "out").glob("part-*")
    ]
    assert len(files) == 1 or not single_file
    assert {lines[0] for lines in files} == {"header"}
    assert sorted(int(line) for lines in files for line in lines[1:]) == [
        *range(n_records)
    ]


def test_grading_writes_three_outputs_and_overwrites_on_rerun(
    spark, messy_dir, tmp_path
):
    first_run_tables = TableBuilder()
    first_run_tables.sample()
    grading.grade_results_for_review(
        spark, first_run_tables.write(tmp_path / "earlier"), tmp_path
    )
    review_rows = collect_rows(
        grading.grade_results_for_review(spark, messy_dir, tmp_path)
    )

    records = read_published_csv(spark, tmp_path / "review")
    assert list(records[0]) == REVIEW_SCHEMA.names
    compared_columns = ("result_id", "storet_qual", "final_dql", "dql_cmt")
    assert sorted(
        [record[name] for name in compared_columns] for record in records
    ) == sorted(
        ["NA" if row[name] is None else row[name] for name in compared_columns]
        for row in review_rows
    )
    totals = read_published_csv(spark, tmp_path / "grade_totals")
    assert sum(int(total["n_results"]) for total in totals) == len(review_rows)
    (reconciliation,) = read_published_csv(spark, tmp_path / "reconciliation")
    assert (reconciliation["graded"], reconciliation["pct_successful"]) == (
        str(len(review_rows)),
        "100",
    )


def test_import_file_matches_returned_lines(spark, messy_dir, tmp_path):
    lines = collect_rows(
        grading.review_file_lines(spark, messy_dir, tmp_path, single_file=True)
    )
    (text,) = read_published_texts(spark, tmp_path / "review_import")
    header, _, body = text.partition("\n")
    assert header == '"' + '","'.join(REVIEW_SCHEMA.names) + '"'
    assert len(body) == sum(len(line["csv_line"]) + 1 for line in lines)
    assert all(f"\n{line['csv_line']}\n" in text for line in lines)
    assert {len(record) for record in csv.reader(io.StringIO(text, newline=""))} == {18}


def write_csv_exports(
    export_dir: Path, memberships_header: str = "activity_id,group_id"
) -> CsvSource:
    files = {
        "results": [
            "rslt_status,result_id,activity_id,char_id,prec_grade,result_value,rslt_qual,"
            "storet_qual,unit,qc_orig_dql,org_comment,unused",
            "Preliminary,001,01,ec,A,1,,,,,,x",
            "Preliminary,002,02,ec,B,2,,,,,,x",
            'Preliminary,003,03,ec,"",0.0000003,,NA,,,"say ""hi"", twice",x',
        ],
        "activities": [
            "activity_id,sub_id,activity_type,start_time",
            "01,0050,QLQD,8/3/2019 07:05",
            "02,0050,QLQD,08/13/2019",
            "03,0050,FM,8/3/2019 23:00",
        ],
        "memberships": [memberships_header, "01,g", "02,g", "03,g"],
        "anomalies": ["result_id,anomaly_type"],
    }
    for name, lines in files.items():
        (export_dir / f"{name}.csv").write_text("\r\n".join([*lines, ""]), newline="")
    return CsvSource(str(export_dir))


def test_exports_are_graded_by_date_and_preserve_timestamp_strings(spark, tmp_path):
    graded_df = grading.grade_csv_exports(
        spark, write_csv_exports(tmp_path), tmp_path / "out"
    )
    (row,) = collect_rows(graded_df.filter("result_id = '003'"))
    assert list(row.values()) == [
        "003",
        "8/3/2019 23:00",
        3e-7,
        "NA",
        'say "hi", twice',
        "A",
        "A",
    ]
    start_times = {
        record["start_time"]
        for record in read_published_csv(spark, tmp_path / "out/review")
    }
    assert start_times == {"8/3/2019 07:05", "08/13/2019", "8/3/2019 23:00"}


def test_export_missing_required_column_raises_schema_error(spark, tmp_path):
    source = write_csv_exports(tmp_path, memberships_header="activity_id,team")
    with pytest.raises(SchemaError, match="group_id is missing"):
        grading.grade_csv_exports(spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_invalid_schema_fails_before_writing_output(spark, messy_dir, tmp_path):
    for name in GRADING_COLUMNS:
        df = read_table(spark, messy_dir, name)
        if name == "anomalies":
            df = df.drop("anomaly_type").withColumn("result_id", lit(1))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    expected_error = "result_id is int, expected string; anomaly_type is missing"
    with pytest.raises(SchemaError, match=expected_error):
        grading.grade_results_for_review(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_jdbc_read_uses_partition_predicates(spark, messy_dir):
    # The JDBC URL is a placeholder; the mock replaces the database.
    mock_session = Mock()
    mock_session.read.jdbc.return_value = read_table(spark, messy_dir, "results")
    predicates = ["result_id < '5'", "result_id >= '5'"]
    source = JdbcSource(
        "jdbc:example:monitoring", {"user": "grader"}, {"results": predicates}
    )
    assert read_table(mock_session, source, "results", ["char_id"]).columns == [
        "char_id"
    ]
    mock_session.read.jdbc.assert_called_once_with(
        "jdbc:example:monitoring",
        "results",
        predicates=predicates,
        properties={"preferTimestampNTZ": "true", "user": "grader"},
    )
