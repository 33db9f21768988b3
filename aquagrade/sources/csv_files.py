"""CSV reading and writing that keeps null, the empty string and the literal string NA distinct."""

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    nvl2,
    raise_error,
    rtrim,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from aquagrade.functions.text import NULL_TEXT, csv_fields, csv_value, plain_decimal
from aquagrade.operators.relational import aggregate, with_sql_columns
from aquagrade.schemas import SchemaError, require_columns
from aquagrade.sources.scratch import materialize

# Quotes are escaped by doubling, and whitespace is preserved as part of the value.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# monotonically_increasing_id stores the row number within each partition in the lower 33 bits.
_IDS_PER_PARTITION = 2**33

_RECORDS_PER_COMPRESSED_FILE = 500_000

_SPLIT_KEYS = ["file", "start"]


def write_csv(
    frame: DataFrame, path: str, null_text: str = NULL_TEXT, *, compressed: bool = False
) -> None:
    """Write CSV files with headers, an unquoted `null_text` for null and no scientific notation.

    `compressed` files are gzipped. Gzip is not splittable, so their record count is capped.
    """
    renamed = frame.toDF(*(f"c{index}" for index in range(len(frame.columns))))
    fields = [_format_csv_field(field, null_text) for field in renamed.schema]
    options = {**_CSV_OPTIONS, "lineSep": "\n"}
    if compressed:
        options |= {
            "compression": "gzip",
            "maxRecordsPerFile": _RECORDS_PER_COMPRESSED_FILE,
        }
    if null_text:
        options["nullValue"] = f'"{null_text}"'
    renamed.select(fields).toDF(*frame.columns).write.options(**options).csv(path)


def _format_csv_field(field: StructField, null_text: str) -> Column:
    if isinstance(field.dataType, DoubleType):
        text = plain_decimal(field.name)
    else:
        text = col(field.name).cast("string")
    if not null_text:
        return text
    # Spark cannot quote one specific value, but it writes its nullValue option verbatim. So swap
    # the two: null becomes the unquoted token, and the literal token becomes null, written quoted.
    token = lit(null_text)
    if isinstance(field.dataType, StringType):
        return nvl2(text, nullif(text, token), token)
    return coalesce(text, token)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, null_text: str = NULL_TEXT
) -> DataFrame:
    """Read the columns of `schema` by their header names, and fail on a malformed record.

    An unquoted field is null if it is empty or equals `null_text`. Records may end in LF or CRLF.
    The files are read as text lines because Spark's CSV reader cannot distinguish a quoted
    `null_text` from an unquoted one, and reads each file in a single task in multiline mode.
    """
    header, records = _read_header_and_records(spark, path)
    names = [name.lower() for name in next(csv.reader([header]))]
    require_columns(
        path,
        StructType([field for field in schema if field.name.lower() in names]),
        schema,
    )

    is_well_formed = f"size(fields) = {len(names)} AND fields[{len(names) - 1}] != ''"
    error_sql = "raise_error('malformed CSV record: ' || left(record, 200))"
    parsed = records.withColumn("fields", csv_fields("record"))
    validated = parsed.selectExpr(
        f"if({is_well_formed}, fields, {error_sql}) AS fields"
    )
    indices = [names.index(name.lower()) for name in schema.names]
    string_cols = [expr(csv_value(f"fields[{index}]", null_text)) for index in indices]
    return validated.select(*map(_cast_or_raise, string_cols, schema)).toDF(
        *schema.names
    )


def _cast_or_raise(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return text
    message = concat(
        lit(f"{field.name} is not a {field.dataType.simpleString()}: "), text
    )
    cast_error = when(text.isNotNull(), raise_error(message))
    return coalesce(text.try_cast(field.dataType), cast_error)


def _read_header_and_records(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the header shared by all files, and each `record` without its line terminator."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "value AS text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
    )
    record = rtrim("text", lit("\r")).alias("record")
    (header,) = lines.filter("start = 0").select(record).first() or ("",)

    annotated = lines.withColumn("is_header", record == header)
    annotated = with_sql_columns(annotated, n="monotonically_increasing_id()")
    count_exprs = {"n_odd": "sum(odd)", "n_headers": "count_if(is_header)"}
    split_stats = materialize(
        aggregate(
            annotated, _SPLIT_KEYS, **count_exprs, has_header="min_by(is_header, n)"
        )
    )
    file_stats = aggregate(
        split_stats,
        ["file"],
        headless="if(min_by(has_header, start), NULL, file)",
        unclosed="if(sum(n_odd) % 2 = 0, NULL, file)",
        is_plain="sum(n_odd) = 0 AND sum(n_headers) = 1",
    )
    summary = file_stats.selectExpr("min(headless)", "min(unclosed)", "every(is_plain)")
    bad_header_file, unclosed_quote_file, all_plain = summary.first()
    if bad_header_file:
        raise SchemaError(f"{bad_header_file} has another header than {header!r}")
    if unclosed_quote_file:
        raise SchemaError(
            f"{unclosed_quote_file} {_describe_unmatched_quote(lines.filter(lines.file == unclosed_quote_file))}"
        )
    body = (
        lines.filter(record != header)
        if all_plain
        else _merge_multiline_records(annotated, split_stats)
    )
    return header, body.select(record).filter("record != ''")


def _describe_unmatched_quote(lines: DataFrame) -> str:
    """Build an error message citing the line most likely to contain a file's unmatched quote."""
    has_bare_quote = col("text").rlike('^("[^"]*",|[^",]*,)*[^",]+"[^",]')
    candidates = lines.filter("odd = 1").select(
        has_bare_quote.alias("is_bare"), "start", "text"
    )
    (text,) = candidates.selectExpr("left(max_by(text, (is_bare, start)), 200)").first()
    return f"has an unclosed quote, or one in a value that is not in quotes, probably in {text!r}"


def _merge_multiline_records(lines: DataFrame, split_stats: DataFrame) -> DataFrame:
    """Return the `text` of each non-header record, merging records that span lines and splits.

    Lines with an `odd` number of quotes alternately open and close a multiline record.
    """
    offset_sql = "sum(n_odd) OVER (PARTITION BY file ORDER BY start) - n_odd AS carried"
    # Safe to broadcast: there is one row per split, and the driver already holds the list of splits.
    split_offsets = broadcast(split_stats.selectExpr(*_SPLIT_KEYS, offset_sql))
    counted = with_sql_columns(
        _count_odd_quote_lines(lines).join(split_offsets, _SPLIT_KEYS),
        odd_before="carried + odd_in_split",
    ).filter("NOT (start = 0 AND opens_split)")
    fragments = with_sql_columns(
        counted.filter("odd + odd_before % 2 > 0"), record_no="odd_before DIV 2"
    )
    sorted_lines_sql = "sort_array(collect_list(struct(start, n, text))).text"
    merged = aggregate(
        fragments, ["file", "record_no"], text=rf"array_join({sorted_lines_sql}, '\n')"
    )
    return (
        counted.filter("odd + odd_before % 2 = 0")
        .select("text")
        .union(merged.select("text"))
    )


def _count_odd_quote_lines(lines: DataFrame) -> DataFrame:
    """Add `opens_split` (first line of a split) and `odd_in_split` (its preceding `odd` lines).

    A task reads each split in order, so a running count avoids the shuffle a window would need.
    """

    def add_running_count(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_split, n_odd = None, 0
        for batch in filter(len, batches):
            file_ids = batch["file"].dictionary_encode().indices.to_numpy()
            boundaries = (
                np.flatnonzero(np.diff(file_ids) | np.diff(batch["start"].to_numpy()))
                + 1
            )
            for begin, end in zip(
                [0, *boundaries], [*boundaries, len(batch)], strict=True
            ):
                chunk = batch.slice(begin, end - begin)
                is_split_start = np.zeros(len(chunk), bool)
                if (
                    split_key := (chunk["file"][0].as_py(), chunk["start"][0].as_py())
                ) != current_split:
                    current_split, n_odd, is_split_start[0] = split_key, 0, True
                odd = chunk["odd"].to_numpy()
                running_count = n_odd + np.cumsum(odd, dtype=np.int64)
                n_odd = running_count[-1]
                chunk = chunk.append_column("opens_split", pa.array(is_split_start))
                yield chunk.append_column("odd_in_split", pa.array(running_count - odd))

    projected = lines.select(*_SPLIT_KEYS, "n", "text", "odd")
    schema = f"{projected.schema.toDDL()}, opens_split BOOLEAN, odd_in_split BIGINT"
    return projected.mapInArrow(add_running_count, schema)


def write_records(
    records: DataFrame, header: str, path: str, single_file: bool = False
) -> None:
    """Write one column of preformatted records verbatim, with `header` at the top of each file.

    `single_file` sends all records through one task, so it is only suitable for small outputs.
    """
    # The null placeholder record ensures that an empty table still gets its header.
    placeholder = records.sparkSession.sql("SELECT CAST(NULL AS STRING) AS record")
    lines = placeholder.union(records)
    if single_file:
        lines = lines.repartition(1)
    is_first_in_file = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    (
        lines.withColumn("header", when(is_first_in_file, header))
        .filter("header IS NOT NULL OR record IS NOT NULL")
        .select(concat_ws("\n", "header", "record"))
        .write.option("maxRecordsPerFile", 0)
        .text(path)
    )
