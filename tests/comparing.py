"""Helpers for comparing Spark output with expected rows and running reference SQL in DuckDB."""

import csv
import io
import math
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from aquagrade.schemas import TABLE_SCHEMAS
from aquagrade.sources.versions import VersionedFolder


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    return {row[key_col]: row[value_col] for row in collect_rows(df)}


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's input files."""
    return sum(
        Path(unquote(urlparse(file).path)).stat().st_size for file in df.inputFiles()
    )


def read_published_texts(spark: SparkSession, output_dir: Path) -> list[str]:
    """Return the contents of each part file in the current version of an output."""
    (version,) = VersionedFolder(spark, str(output_dir)).current()
    return [
        part.read_bytes().decode() for part in sorted(Path(version.path).glob("part-*"))
    ]


def read_published_csv(spark: SparkSession, output_dir: Path) -> list[dict]:
    files = (
        io.StringIO(text, newline="")
        for text in read_published_texts(spark, output_dir)
    )
    return [record for file in files for record in csv.DictReader(file)]


def run_sql(base_dir: Path | str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(base_dir) / f"{name}.parquet"
            if path.exists():
                # Read through Arrow, because DuckDB assumes Parquet statistics rule out NaN.
                connection.from_arrow(pq.read_table(path)).create(name)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, including duplicates. Column order must also match."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    for got, want in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(map(_values_match, got.values(), want.values())), f"{got} != {want}"
    assert len(actual) == len(expected)
