"""Read input tables with their declared schemas from files, a catalog or a database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from aquagrade.functions.text import parse_start_time
from aquagrade.schemas import (
    START_TEXT_COLUMN,
    TABLE_SCHEMAS,
    SchemaError,
    get_declared_schema,
    require_columns,
)
from aquagrade.sources.csv_files import read_csv

# Timestamp format in untyped files such as CSV.
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"


class TableSource(Protocol):
    """A data source that loads input tables by name."""

    has_types: bool

    def load(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        """Load the table `name`. Untyped sources take their column types from `schema`."""


# A plain path is treated as a folder of Parquet tables.
Source = str | PathLike | TableSource


@dataclass(frozen=True)
class FileSource:
    """A folder with one file or folder `<table>.<format>` per table, in Parquet or ORC."""

    folder: str
    format: str = "parquet"
    has_types = True

    def load(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        return spark.read.format(self.format).load(
            f"{self.folder}/{name}.{self.format}"
        )


@dataclass(frozen=True)
class CsvSource:
    """A folder with one file or folder `<table>.csv` per table. Empty fields are read as null."""

    folder: str
    null_text: str = ""
    has_types = False

    def load(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        return read_csv(spark, f"{self.folder}/{name}.csv", schema, self.null_text)


@dataclass(frozen=True)
class CatalogSource:
    """A catalog namespace, such as `lake.monitoring`. Defaults to the session's current one."""

    namespace: str = ""
    has_types = True

    def load(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        return spark.table(f"{self.namespace}.{name}" if self.namespace else name)


@dataclass(frozen=True)
class RenamedSource:
    """A wrapper for a source whose table or column names differ from the declared ones.

    `names` maps a table such as `results`, a column such as `result_id`, or a qualified column
    such as `anomalies.result_id` to its name in the source. Unmapped names are used as they are.
    """

    source: Source
    names: Mapping[str, str]

    def __post_init__(self) -> None:
        columns = [
            (table, column)
            for table, schema in TABLE_SCHEMAS.items()
            for column in schema.names
        ]
        known = {name for pair in columns for name in (*pair, ".".join(pair))}
        if unknown := sorted(self.names.keys() - known):
            raise ValueError(f"no input table or column is called {', '.join(unknown)}")

    @property
    def has_types(self) -> bool:
        return as_table_source(self.source).has_types

    def load(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        source_columns = [
            self.names.get(f"{name}.{x}", self.names.get(x, x)) for x in schema.names
        ]
        source_table = self.names.get(name, name)
        source_schema = StructType(
            list(map(StructField, source_columns, (f.dataType for f in schema)))
        )
        df = as_table_source(self.source).load(spark, source_table, source_schema)

        positions = {column.lower(): i for i, column in enumerate(df.columns)}
        if missing := [
            column for column in source_columns if column.lower() not in positions
        ]:
            raise SchemaError(
                f"{source_table}: {'; '.join(f'{x} is missing' for x in missing)}"
            )
        # Select by position to avoid quoting column names that contain spaces or dots.
        positional_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
        return positional_df.select(
            [f"c{positions[x.lower()]}" for x in source_columns]
        ).toDF(*schema.names)


def as_table_source(source: Source) -> TableSource:
    return FileSource(str(source)) if isinstance(source, str | PathLike) else source


def read_table(
    spark: SparkSession, source: Source, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table's declared columns, or a subset, raising SchemaError on a schema mismatch.

    Sampling times may also be month/day/year strings, which parse to midnight on that date, or to
    null if the date is invalid. The extra activities column START_TEXT_COLUMN holds the raw value.
    """
    source = as_table_source(source)
    schema = get_declared_schema(name, columns)
    if {"start_time", START_TEXT_COLUMN}.isdisjoint(schema.names):
        df = source.load(spark, name, schema)
    else:
        base_schema = StructType(
            [f for f in schema if f.name not in ("start_time", START_TEXT_COLUMN)]
        )
        df = source.load(spark, name, base_schema.add("start_time", StringType()))
        df = _parse_sampling_times(df, source.has_types)
    require_columns(name, df.schema, schema)
    return df.selectExpr(*schema.names)


def _parse_sampling_times(activities: DataFrame, has_types: bool) -> DataFrame:
    raw_time = col("start_time")
    parsed_time = raw_time.try_cast("timestamp_ntz")
    raw_text = raw_time.cast("string")
    match {f.name.lower(): f.dataType for f in activities.schema}.get("start_time"):
        case StringType() if has_types:
            parsed_time = parse_start_time("start_time")
        case StringType():
            is_timestamp = raw_time.rlike(_TIMESTAMP_PATTERN)
            parsed_time = when(is_timestamp, parsed_time).otherwise(
                parse_start_time("start_time")
            )
        case TimestampType() | TimestampNTZType():
            pass
        case _:
            return activities
    return activities.withColumns(
        {"start_time": parsed_time, START_TEXT_COLUMN: raw_text}
    )
