"""Jobs that run the grading pipeline and write its outputs."""

from collections.abc import Mapping
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from aquagrade.functions.text import import_header, import_record
from aquagrade.operators.anomalies import select_review_columns
from aquagrade.operators.members import join_activities, filter_pending_results
from aquagrade.operators.relational import aggregate, with_sql_columns, union_all
from aquagrade.operators.reports import (
    grade_totals,
    reconcile_counts,
    summarize_submissions,
)
from aquagrade.plans import listings
from aquagrade.plans.grading import GradingRun
from aquagrade.rules import DEFAULT_RULES, GradingRules
from aquagrade.schemas import (
    GRADING_COLUMNS,
    REVIEW_SCHEMA,
    REVIEW_PASSTHROUGH_COLUMNS,
    START_TEXT_COLUMN,
)
from aquagrade.session import run_in_parallel
from aquagrade.sources.csv_files import read_csv, write_records
from aquagrade.sources.readers import CsvSource, RenamedSource, Source, read_table
from aquagrade.sources.scratch import materialize
from aquagrade.sources.target import Target


def grade_results_for_review(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Grade all preliminary results, flag those that need manual review, and write the review file.

    Writes the CSV outputs `review`, `grade_totals` (result count per final grade) and
    `reconciliation` (pending versus graded counts). Returns the `review` rows.
    """
    run = GradingRun(
        spark, source, rules, carry=REVIEW_PASSTHROUGH_COLUMNS, carry_late=True
    )
    review = materialize(run.review)
    totals = grade_totals(review)
    Target(spark, target).publish_csvs(
        review=review,
        grade_totals=totals,
        reconciliation=reconcile_counts(run.pending, totals),
    )
    return review


def grade_into_catalog(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    names: Mapping[str, str] | None = None,
    *,
    review_table: str = "graded_review",
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Grade from a directory, catalog or database, and publish the review rows as a catalog table.

    `names` is the source's table and column name mapping; see `RenamedSource`. Sampling times may
    be timestamps or month/day/year strings, and `start_text` preserves the original value.
    The data files of `review_table` are stored in `target`. Returns the rows read from that table.
    """
    renamed = RenamedSource(source, names or {})
    run = GradingRun(
        spark,
        renamed,
        rules,
        carry=(*REVIEW_PASSTHROUGH_COLUMNS, START_TEXT_COLUMN),
        carry_late=True,
    )
    columns = [
        START_TEXT_COLUMN if name == "start_time" else name
        for name in REVIEW_SCHEMA.names
    ]
    review = select_review_columns(run.graded, START_TEXT_COLUMN).select(columns)
    return Target(spark, target).publish_in_catalog(review_table, review)


def grade_csv_exports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Grade CSV exports whose sampling times are month/day/year strings, and write `review`.

    A plain path is treated as a directory of CSV files, each parsed once. Grading uses the date
    and ignores the time of day. The review file keeps the original string, which is returned as
    `start_text`.
    """
    csv_source = (
        CsvSource(str(source)) if isinstance(source, str | PathLike) else source
    )
    passthrough_columns = (*REVIEW_PASSTHROUGH_COLUMNS, "org_comment")
    extra_columns = {"results": passthrough_columns, "activities": (START_TEXT_COLUMN,)}

    def load_table(name: str) -> DataFrame:
        columns = (*GRADING_COLUMNS[name], *extra_columns.get(name, ()))
        return materialize(read_table(spark, csv_source, name, columns))

    loaded = run_in_parallel(
        spark, *(partial(load_table, name) for name in GRADING_COLUMNS)
    )
    tables = dict(zip(GRADING_COLUMNS, loaded, strict=True))
    run = GradingRun(
        spark,
        None,
        rules,
        carry=(*passthrough_columns, START_TEXT_COLUMN),
        carry_late=True,
        **tables,
    )
    graded = materialize(
        select_review_columns(run.graded, "org_comment", START_TEXT_COLUMN)
    )
    review = with_sql_columns(graded, start_time=START_TEXT_COLUMN).select(
        REVIEW_SCHEMA.names
    )
    Target(spark, target).publish_csv("review", review)
    return graded.select(
        "result_id",
        START_TEXT_COLUMN,
        "result_value",
        "storet_qual",
        "org_comment",
        "prelim_dql",
        "final_dql",
    )


def extract_preliminary_results(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write all columns of the pending results, joined to activities, to the `snapshot` table."""
    results = filter_pending_results(read_table(spark, source, "results"), rules)
    activity_columns = (*GRADING_COLUMNS["activities"], "station_id")
    snapshot = join_activities(
        results, read_table(spark, source, "activities", activity_columns)
    )
    return Target(spark, target).table("snapshot", ["result_id"]).replace(snapshot)


def review_file_lines(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    single_file: bool = False,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write `review_import`, the review file in the review database's exact import format.

    Strings are always quoted, null is an unquoted NA, timestamps are truncated to seconds and
    values are rounded to 15 significant digits. Returns each result's record as `csv_line`.
    """
    review = GradingRun(
        spark, source, rules, carry=REVIEW_PASSTHROUGH_COLUMNS, carry_late=True
    ).review
    lines = materialize(review).select(
        "result_id", import_record(REVIEW_SCHEMA).alias("csv_line")
    )
    Target(spark, target).folder("review_import").publish(
        partial(
            write_records,
            lines.select("csv_line"),
            import_header(REVIEW_SCHEMA),
            single_file=single_file,
        )
    )
    return lines


def export_check_tables(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Export seven intermediate tables and two reports from one run as CSV, for auditing.

    Each input is read once, so all nine outputs reflect the same snapshot. Returns the row count
    of each output, obtained by reading it back.
    """
    memberships = materialize(
        read_table(spark, source, "memberships", GRADING_COLUMNS["memberships"])
    )
    passthrough_columns = ("result_value", "unit")
    run = GradingRun(
        spark,
        source,
        rules,
        carry=passthrough_columns,
        screen_flags=True,
        memberships=memberships,
    )
    run.check_inputs()
    run.store("runs", "graded")
    tables = {
        "pushed_group_grades": listings.list_propagated_grades(run),
        "duplicate_timeline": listings.list_timeline(run),
        "duplicate_applicability": listings.list_applicability(run),
        "spread_grades": listings.list_spread_grades(run),
        "candidate_grades": listings.list_candidates(run.graded),
        "preliminary_grades": listings.list_preliminary_grades(run.graded),
        "collapsed_grades": run.graded.select("result_id", "prelim_dql"),
        "submission_review_rate": summarize_submissions(run.graded),
        "clean_group_results": listings.list_clean_results(run),
    }
    paths = Target(spark, target).publish_csvs(**tables)
    read_tasks = (
        partial(read_csv, spark, paths[name], df.schema) for name, df in tables.items()
    )
    return union_all(
        aggregate(written, [], table_name=f"'{name}'", row_count="count(*)")
        for name, written in zip(
            tables, run_in_parallel(spark, *read_tasks), strict=True
        )
    )


def final_grade_totals(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Count results per final grade, with separate rows for null and empty grades."""
    return grade_totals(GradingRun(spark, source, rules).graded)


def row_reconciliation(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write `review`, read it back, and reconcile its row count with the pending results."""
    run = GradingRun(
        spark, source, rules, carry=REVIEW_PASSTHROUGH_COLUMNS, carry_late=True
    )
    written = read_csv(
        spark, Target(spark, target).publish_csv("review", run.review), REVIEW_SCHEMA
    )
    return reconcile_counts(run.pending, grade_totals(written))
