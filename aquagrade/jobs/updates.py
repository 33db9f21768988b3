"""Jobs that update the stored activities, results and grades."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aquagrade.operators import changes, uploads
from aquagrade.operators.anomalies import select_review_columns
from aquagrade.operators.verdicts import release_grades
from aquagrade.plans import feeds
from aquagrade.plans.grading import GradingRun
from aquagrade.plans.regrading import IncrementalReview
from aquagrade.rules import DEFAULT_RULES, GradingRules
from aquagrade.schemas import GRADING_COLUMNS, REVIEW_SCHEMA, REVIEW_PASSTHROUGH_COLUMNS
from aquagrade.session import run_in_parallel
from aquagrade.sources.readers import Source, read_table
from aquagrade.sources.scratch import materialize
from aquagrade.sources.target import Target


def load_activity_uploads(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Parse uploaded activity files into `accepted_lines` and `quarantined_lines`.

    Returns every distinct line with its status and, for valid lines, the parsed fields.
    """
    lines = read_table(spark, source, "activity_uploads").distinct()
    parsed = materialize(uploads.parse_lines(lines))
    outputs = Target(spark, target)
    outputs.table("accepted_lines", ["line_id"]).replace(uploads.accepted_lines(parsed))
    outputs.table("quarantined_lines", ["line_id"]).replace(
        uploads.filter_rejected_lines(parsed)
    )
    return parsed.select("line_id", "line_status", *uploads.PARSED_FIELDS)


def upsert_activities(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert uploads into the stored copy of `activities`, using the latest line per activity.

    Lines applied in earlier runs are preserved. Returns the full table with each activity's
    `outcome`: inserted, updated or kept.
    """
    activities, lines = (
        read_table(spark, source, name) for name in ("activities", "activity_uploads")
    )
    return feeds.take_in_uploads(activities, lines, Target(spark, target)).drop(
        "line_id"
    )


def apply_result_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the change log into the stored copy of `results`, using the latest change per result.

    Changes applied in earlier runs are preserved. Invalid changes are written to
    `quarantined_changes`. Returns the results that remain after the merge.
    """
    results, change_log = (
        read_table(spark, source, name) for name in ("results", "result_changes")
    )
    merged = feeds.take_in_changes(results, change_log, Target(spark, target))
    return merged.select("result_id", *changes.EDITED_FIELDS, "last_change_id")


def run_grading_cycle(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest uploads, changes and reviewer verdicts, regrade, and release the finalized grades.

    Writes and returns `released_grades` with each result's `outcome`: reviewer or rules if the
    grade is released, reopened if the result changed after its verdict, and pending otherwise.
    Reopened and pending results are written to the `review` CSV. Each feed is quarantined
    separately.
    """
    outputs = Target(spark, target)
    table_names = (
        *GRADING_COLUMNS,
        "activity_uploads",
        "result_changes",
        "review_returns",
    )
    tables = {name: read_table(spark, source, name) for name in table_names}
    lines, change_log, review_returns = (tables.pop(name) for name in table_names[-3:])

    tables["activities"], tables["results"] = run_in_parallel(
        spark,
        partial(feeds.take_in_uploads, tables["activities"], lines, outputs),
        partial(feeds.take_in_changes, tables["results"], change_log, outputs),
    )
    run = GradingRun(
        spark, None, rules, carry=REVIEW_PASSTHROUGH_COLUMNS, carry_late=True, **tables
    )
    review, verdicts = run_in_parallel(
        spark,
        lambda: select_review_columns(run.graded, "sub_id"),
        partial(feeds.recheck_returns, tables["results"], review_returns, outputs),
    )
    outcomes = materialize(release_grades(review, verdicts, tables["results"]))
    outputs.publish_csv(
        "review", outcomes.filter("released_dql IS NULL").select(REVIEW_SCHEMA.names)
    )
    output_columns = (
        "result_id",
        "sub_id",
        "prelim_dql",
        "final_dql",
        "outcome",
        "released_dql",
    )
    return outputs.table("released_grades", ["result_id"]).replace(
        outcomes.select(*output_columns)
    )


def regrade_after_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update `review_table` from the change log and return every changed grade.

    Grades are compared with those of the source results. The output includes results affected only
    by changes to related results. The table is rebuilt if the rules or source tables have changed.
    """
    change_log = read_table(spark, source, "result_changes")
    review = IncrementalReview(
        GradingRun(spark, source, rules, carry=REVIEW_PASSTHROUGH_COLUMNS),
        Target(spark, target),
    )
    review.apply(change_log)
    return review.moved_grades()


def result_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each edited result's value, precision grade and status history to `result_history`."""
    tracked_columns = ("result_id", "result_value", "prec_grade", "rslt_status")
    history = changes.build_version_history(
        read_table(spark, source, "results", tracked_columns),
        read_table(spark, source, "result_changes"),
    )
    table = Target(spark, target).table("result_history", ["result_id", "version_no"])
    return table.replace(history)
