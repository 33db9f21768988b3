"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, xxhash64

from aquagrade.session import apply_default_settings
from aquagrade.sources.scratch import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the `text` column as a string, with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash the seed columns to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / float(2**52)


def pack_row(rows: DataFrame, *carried: str, **extra_cols: Column) -> DataFrame:
    """Nest the `carried` columns (default: all) in a `row` struct and add `extra_cols` beside it.

    Nesting prevents name collisions between input columns and intermediate columns.
    """
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    return rows.select(F.struct(*(carried or ["*"])).alias("row"), *aliased_cols)


def unpack_row(df: DataFrame, *output_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `output_cols`, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *output_cols)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column."""
    packed_df = pack_row(rows, found=struct)
    return unpack_row(
        packed_df.select("row", "found.*"), *packed_df.schema["found"].dataType.names
    )


def store(frame: DataFrame) -> DataFrame:
    """Materialise `frame` to a shared scratch table and clean up its shuffle files."""
    return materialize_result(frame.sparkSession, lambda: frame)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `build_df` and delete the intermediate scratch tables it made."""
    path = create_scratch_folder(spark)
    with scratch_scope():
        df = build_df()
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless it is already configured.

    By default, Spark keeps shuffle files until their query plan is garbage collected.
    """
    applied_keys = apply_default_settings(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
