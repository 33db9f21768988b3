"""Parse, validate and merge uploaded activity files, given as one raw line per row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aquagrade.functions.text import csv_fields, csv_value, parse_start_time
from aquagrade.operators.relational import (
    aggregate,
    with_sql_columns,
    get_latest_per_key,
    full_join_for_merge,
)

PARSED_FIELDS = ("activity_id", "sub_id", "activity_type", "start_time", "station_id")
REJECTED_STATUSES = ("malformed", "no_id", "bad_date")


def parse_lines(uploads: DataFrame) -> DataFrame:
    """Add `line_status` and, for valid lines, the parsed fields. Supports streaming DataFrames."""
    raw_fields = {
        name: f"nullif({csv_value(f'get(fields, {index})', '')}, '')"
        for index, name in enumerate(PARSED_FIELDS)
    }
    raw_fields = with_sql_columns(
        uploads.withColumn("fields", csv_fields("raw_line")), **raw_fields
    )
    validated = with_sql_columns(
        raw_fields.withColumn("start_time", parse_start_time("start_time")),
        station_id=r"if(station_id RLIKE r'\A[0-9]{1,18}\z', try_cast(station_id AS BIGINT), NULL)",
        line_status=f"""
            CASE WHEN coalesce(raw_line, '') = '' THEN 'blank'
                 WHEN startswith(raw_line, 'activity_id,') THEN 'header'
                 WHEN size(fields) != {len(PARSED_FIELDS)} OR array_contains(fields, '')
                     THEN 'malformed'
                 WHEN activity_id IS NULL THEN 'no_id'
                 WHEN start_time IS NULL THEN 'bad_date'
                 ELSE 'ok' END""",
    )
    null_if_invalid = {
        name: f"if(line_status = 'ok', {name}, NULL)" for name in PARSED_FIELDS
    }
    return with_sql_columns(validated, **null_if_invalid).drop("fields")


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines with their typed fields."""
    return parsed.filter("line_status = 'ok'").select(
        "line_id", "file_name", "received_at", *PARSED_FIELDS
    )


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text."""
    return parsed.filter(col("line_status").isin(*REJECTED_STATUSES)).select(
        "line_id", "file_name", "received_at", "raw_line", "line_status"
    )


def build_file_receipts(parsed: DataFrame) -> DataFrame:
    """Build a receipt per file with line counts by status and the time range of valid lines."""
    return aggregate(
        parsed,
        ["file_name"],
        **{
            f"n_{status}": f"count_if(line_status = '{status}')"
            for status in ("ok", *REJECTED_STATUSES)
        },
        n_skipped="count_if(line_status IN ('blank', 'header'))",
        first_time="min(start_time)",
        last_time="max(start_time)",
    )


def merge_receipts(receipts: DataFrame) -> DataFrame:
    """Merge partial receipts from `build_file_receipts` into one receipt per file."""
    return aggregate(
        receipts,
        ["file_name"],
        **{
            f"n_{status}": f"sum(n_{status})"
            for status in ("ok", *REJECTED_STATUSES, "skipped")
        },
        first_time="min(first_time)",
        last_time="max(last_time)",
    )


def get_applied_lines(merged: DataFrame) -> DataFrame:
    """Recover the applied upload lines from the output of `merge_activities`."""
    return merged.filter("line_id IS NOT NULL").selectExpr(
        "line_id", "loaded_at AS received_at", *PARSED_FIELDS
    )


def get_latest_lines(accepted: DataFrame) -> DataFrame:
    """Return the latest accepted line for each activity."""
    return get_latest_per_key(accepted, ["activity_id"], ["received_at", "line_id"])


def merge_activities(activities: DataFrame, latest_lines: DataFrame) -> DataFrame:
    """Upsert at most one line per activity, adding its `line_id` and the merge `outcome`."""
    column_mapping = {name: name for name in PARSED_FIELDS} | {
        "loaded_at": "received_at"
    }
    merged = with_sql_columns(
        full_join_for_merge(activities, latest_lines, "activity_id"),
        **{
            name: f"if(edit IS NULL, {name}, edit.{field})"
            for name, field in column_mapping.items()
        },
        outcome="CASE WHEN is_new THEN 'inserted' WHEN edit IS NULL THEN 'kept' ELSE 'updated' END",
    )
    return merged.selectExpr(*activities.columns, "outcome", "edit.line_id")
