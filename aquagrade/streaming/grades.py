"""Streaming jobs that incrementally update grades, flag counts and warnings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aquagrade.operators import field_work
from aquagrade.operators.anomalies import count_flags, zero_counts_if_unknown_flag
from aquagrade.operators.members import filter_pending_results
from aquagrade.operators.quality_control import CELL_KEYS, aggregate_cell_counts
from aquagrade.operators.relational import with_sql_columns
from aquagrade.plans.grading import GradingRun
from aquagrade.plans.live_cells import IncrementalCellGrades
from aquagrade.plans.regrading import IncrementalReview
from aquagrade.plans.standing_inputs import InputLookup
from aquagrade.rules import ANOMALY_CODES, ANOMALY_COUNTS, DEFAULT_RULES, GradingRules
from aquagrade.schemas import GRADING_COLUMNS, REVIEW_PASSTHROUGH_COLUMNS
from aquagrade.sources.readers import read_table
from aquagrade.sources.scratch import materialize
from aquagrade.sources.target import Target
from aquagrade.streaming import runner
from aquagrade.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pacing,
    run_foreach_batch,
    read_stream,
)

# Flag types that are enough on their own to send a usable result to review.
SERIOUS_FLAGS = (*ANOMALY_CODES["ambient_99"], *ANOMALY_CODES["ViolateWQS"])


def stream_review_table(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pacing: Pacing = CATCH_UP_TRIGGER,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update `review_table` as corrections to results arrive."""
    changes = read_stream(spark, source, "result_changes", pacing)
    outputs = Target(spark, target)
    updater = IncrementalReview(
        GradingRun(spark, source, rules, carry=REVIEW_PASSTHROUGH_COLUMNS), outputs
    )
    return run_foreach_batch(
        updater.review,
        changes,
        lambda batch_df, _: updater.apply(batch_df),
        outputs,
        pacing,
    )


def stream_group_grades(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pacing: Pacing = CATCH_UP_TRIGGER,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain each cell's grade and duplicate counts in `group_grades` as results arrive.

    Each batch adds to the running counts of the cells it affects. Each cell stores the last batch
    id it counted, so a batch replayed after a restart is counted only once.
    """
    results = read_stream(spark, source, "results", pacing, GRADING_COLUMNS["results"])
    run = GradingRun(spark, source, rules)
    outputs = Target(spark, target)
    outputs.insist_on_rules("group_grades", rules)
    cell_grades = IncrementalCellGrades(outputs, "running", rules)
    input_lookup = InputLookup(run, outputs, ["activities", "memberships"])
    grades = outputs.table("group_grades", CELL_KEYS, [["actgrp_char"]])

    def update_grades(batch_df: DataFrame, batch_id: int) -> None:
        def materialize_counts(df: DataFrame) -> DataFrame:
            return materialize(
                with_sql_columns(aggregate_cell_counts(df), batch_no=f"{batch_id}L")
            )

        # The first batch is the entire backlog, so lookups would not reduce the data read.
        has_state = cell_grades.cells.exists()
        batch_run = (input_lookup.run_for(batch_df) if has_state else run).with_tables(
            results=batch_df
        )
        batch_counts = materialize_counts(batch_run.seat(batch_run.place()))
        if has_state:
            prior_counts = materialize(
                cell_grades.cells.matching(batch_counts, CELL_KEYS).select(
                    batch_counts.columns
                )
            )
            new_counts = batch_counts.join(
                prior_counts, [*CELL_KEYS, "batch_no"], "left_anti"
            )
            regraded = cell_grades.update(
                batch_counts, materialize_counts(prior_counts.unionByName(new_counts))
            )
        else:
            regraded = cell_grades.fill(batch_counts)
        output_df = regraded.select(
            *CELL_KEYS, "duplicates", "non_duplicates", "group_dql"
        )
        grades.replace_within(regraded.select("actgrp_char"), output_df)

    return run_foreach_batch(
        grades, filter_pending_results(results, rules), update_grades, outputs, pacing
    )


def stream_anomaly_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pacing: Pacing = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each result's flag counts in `anomaly_counts` as screening flags arrive."""
    anomalies = read_stream(
        spark, source, "anomalies", pacing, GRADING_COLUMNS["anomalies"]
    )
    counts = zero_counts_if_unknown_flag(count_flags(anomalies)).selectExpr(
        "result_id", "n_flags", "unknown_flags > 0 AS has_unknown", *ANOMALY_COUNTS
    )
    outputs = Target(spark, target)
    table = outputs.table("anomaly_counts", ["result_id"])
    return run_foreach_batch(
        table, counts, lambda batch_df, _: table.upsert(batch_df), outputs, pacing
    )


def stream_review_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pacing: Pacing = CATCH_UP_TRIGGER,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Append one row to `alerts` per serious flag on a pending result, once both have arrived."""
    alert_keys = ("result_id", "anomaly_type")
    detail_columns = ("activity_id", "char_id", "result_value", "unit")
    results = read_stream(
        spark, source, "results", pacing, ("result_id", "rslt_status", *detail_columns)
    )
    flags = read_stream(spark, source, "anomalies", pacing, alert_keys)
    serious_flags = flags.filter(col("anomaly_type").isin(*SERIOUS_FLAGS)).dropna()
    alerts = (
        runner.deduplicate_stream(serious_flags, alert_keys)
        .join(filter_pending_results(results, rules), "result_id")
        .select(*alert_keys, *detail_columns)
    )
    outputs = Target(spark, target)
    outputs.insist_on_rules("alerts", rules)
    path = f"{outputs.path}/alerts"
    runner.run(
        alerts.writeStream.format("parquet").option("path", path),
        "alerts",
        outputs,
        pacing,
    )
    return spark.read.schema(alerts.schema).parquet(path)


def stream_precision_drops(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pacing: Pacing = CATCH_UP_TRIGGER,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Record in `precision_drops` the times at which a submission's duplicates got a worse grade.

    A late result is applied at its event time (the sampling time) and may insert, update or
    delete a warning.
    """
    results = read_stream(spark, source, "results", pacing, GRADING_COLUMNS["results"])
    activities = read_table(spark, source, "activities", GRADING_COLUMNS["activities"])
    series_keys = field_work.PRECISION_SERIES_KEYS
    outputs = Target(spark, target)
    outputs.insist_on_rules("precision_drops", rules)
    worst_precision = outputs.table(
        "worst_precision", [*series_keys, "start_time"], [series_keys]
    )
    drops = outputs.table(
        "precision_drops", [*series_keys, "start_time"], [series_keys]
    )

    def update_drops(batch_df: DataFrame, _batch_id: int) -> None:
        worst_precision.upsert(batch_df)
        history = worst_precision.matching(batch_df, series_keys)
        drops.replace_within(
            batch_df.select(*series_keys), field_work.find_precision_drops(history)
        )

    aggregates = field_work.aggregate_worst_precision(
        filter_pending_results(results, rules), activities, rules
    )
    return run_foreach_batch(drops, aggregates, update_drops, outputs, pacing)
