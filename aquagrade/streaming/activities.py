"""Streaming jobs for sampling activities and their uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aquagrade.operators import field_work, uploads
from aquagrade.rules import DEFAULT_RULES, GradingRules
from aquagrade.session import run_in_parallel
from aquagrade.sources.target import Target
from aquagrade.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pacing,
    deduplicate_stream,
    run_foreach_batch,
    read_stream,
)


def stream_weekly_duplicate_rate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pacing: Pacing = CATCH_UP_TRIGGER,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain each submission's duplicate rate in `weekly_rates` to show gaps within a season."""
    weekly_rates = field_work.aggregate_weekly_activities(
        read_stream(spark, source, "activities", pacing), rules
    )
    outputs = Target(spark, target)
    outputs.insist_on_rules("weekly_rates", rules)
    table = outputs.table("weekly_rates", field_work.WEEK_KEYS)
    return run_foreach_batch(
        table, weekly_rates, lambda batch_df, _: table.upsert(batch_df), outputs, pacing
    )


def stream_sampling_trips(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pacing: Pacing = CATCH_UP_TRIGGER,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Sessionize incoming activities into `trips`, ending a trip at a gap of over twelve hours.

    A late activity may extend a trip or merge two; the superseded rows are then deleted.
    """
    activities = read_stream(spark, source, "activities", pacing)
    outputs = Target(spark, target)
    outputs.insist_on_rules("trips", rules)
    stops = outputs.table("shift_stops", field_work.SHIFT_STOP_KEYS, [["sub_id"]])
    trips = outputs.table("trips", ["sub_id", "trip_start"], [["sub_id"]])

    def update_trips(batch_df: DataFrame, _batch_id: int) -> None:
        stops.upsert(batch_df)
        history = stops.matching(batch_df, ["sub_id"])
        trips.replace_within(
            batch_df.select("sub_id"), field_work.sessionize_trips(history)
        )

    stop_counts = field_work.count_shift_stops(activities, rules)
    return run_foreach_batch(trips, stop_counts, update_trips, outputs, pacing)


def stream_upload_receipts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pacing: Pacing = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Route uploaded lines to `accepted_lines` or `quarantined_lines`, with per-file `receipts`.

    Each batch writes a partial receipt per file to `receipt_parts`; these are summed in `receipts`.
    """
    lines = deduplicate_stream(
        read_stream(spark, source, "activity_uploads", pacing), ["line_id"]
    )
    outputs = Target(spark, target)
    accepted = outputs.table("accepted_lines", ["line_id"])
    quarantine = outputs.table("quarantined_lines", ["line_id"])
    receipt_parts = outputs.table(
        "receipt_parts", ["batch_no", "file_name"], [["file_name"]]
    )
    receipts = outputs.table("receipts", ["file_name"])

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_receipts = uploads.build_file_receipts(batch_df).withColumn(
            "batch_no", lit(batch_id)
        )
        run_in_parallel(
            spark,
            lambda: accepted.upsert(uploads.accepted_lines(batch_df)),
            lambda: quarantine.upsert(uploads.filter_rejected_lines(batch_df)),
            lambda: receipt_parts.upsert(batch_receipts),
        )
        receipts.upsert(
            uploads.merge_receipts(receipt_parts.matching(batch_df, ["file_name"]))
        )

    return run_foreach_batch(
        receipts, uploads.parse_lines(lines), ingest_batch, outputs, pacing
    )
