"""Manual review jobs: build the queue, load reviewer verdicts and persist final grades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aquagrade.operators import publication
from aquagrade.operators.relational import get_latest_per_key
from aquagrade.operators.verdicts import (
    validate_returns,
    get_latest_verdicts,
    find_open_reviews,
    summarize_outcomes_by_reason,
    apply_final_grades,
)
from aquagrade.plans.grading import GradingRun
from aquagrade.rules import DEFAULT_RULES, PUBLISHED_CHARACTERISTICS, GradingRules
from aquagrade.schemas import GRADING_COLUMNS
from aquagrade.sources.readers import FileSource, Source, as_table_source, read_table
from aquagrade.sources.scratch import materialize
from aquagrade.sources.target import Target


def _read_latest_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    validated = validate_returns(read_table(spark, source, "review_returns"))
    return get_latest_verdicts(validated, ["reviewed_dql"])


def review_queue(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """List results awaiting a verdict with their review reason, oldest first per submission."""
    verdicts = _read_latest_verdicts(spark, source)
    return find_open_reviews(GradingRun(spark, source, rules).graded, verdicts)


def load_review_returns(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load verdicts, quarantine invalid ones, and upsert the latest per result into `verdicts`.

    All valid returns are retained in `accepted_returns`, so loads are idempotent and may overlap
    or arrive out of order. Returns the full `verdicts` table.
    """
    results = read_table(spark, source, "results", ["result_id"])
    validated = materialize(
        validate_returns(read_table(spark, source, "review_returns"), results)
    )
    valid = validated.filter("reject_reason IS NULL")
    rejected = validated.filter("reject_reason IS NOT NULL")

    outputs = Target(spark, target)
    quarantine_table = outputs.table("quarantined_returns", ["return_id"])
    accepted_table = outputs.table("accepted_returns", ["return_id"], [["result_id"]])
    verdicts_table = outputs.table("verdicts", ["result_id"])
    quarantine_table.replace_within(validated.select("return_id"), rejected)
    accepted_table.upsert(valid)
    verdicts_table.upsert(
        get_latest_verdicts(accepted_table.matching(valid, ["result_id"]))
    )
    return verdicts_table.read()


def review_reason_outcomes(
    spark: SparkSession, source: Source, *, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Report the rate of C or E verdicts per review reason, to assess each rule's effectiveness."""
    verdicts = _read_latest_verdicts(spark, source)
    return summarize_outcomes_by_reason(
        GradingRun(spark, source, rules).graded, verdicts
    )


def write_back_final_grades(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge verdicts and automatic grades into `graded_results`, a persisted copy of the results.

    Each run starts from the current source results. A verdict takes precedence over the automatic
    grade, and a result with neither keeps its source grade. A verdict stored by a previous run is
    retained until the review returns supply a new one.
    """
    table = Target(spark, target).table("graded_results", ["result_id"])
    results = read_table(spark, source, "results")
    verdicts = _read_latest_verdicts(spark, source).selectExpr(
        "result_id", "reviewed_dql", "true AS is_new"
    )
    if table.exists():
        stored_verdicts = table.read().filter("graded_by = 'reviewer'")
        verdicts = verdicts.union(
            stored_verdicts.selectExpr("result_id", "agency_dql", "false")
        )
        verdicts = get_latest_per_key(verdicts, ["result_id"], ["is_new"])
    graded = GradingRun(spark, source, rules, results=results).graded
    # Files are listed once, so a file source is a stable snapshot. A database may receive new
    # results after grading, and those must stay ungraded.
    is_snapshot = isinstance(as_table_source(source), FileSource)
    merged = table.replace(
        apply_final_grades(results, graded, verdicts, rules, spare_usual=is_snapshot)
    )
    return merged.select("result_id", "rslt_status", "agency_dql", "graded_by")


def publish_usable_measurements(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    characteristics: Sequence[str] = PUBLISHED_CHARACTERISTICS,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish results that passed grading and review to `usable_measurements`, by station and day.

    Includes routine samples graded A or B by a reviewer, by the rules or when previously finalized,
    and excludes those awaiting review. Each of the `characteristics` gets a `v_<id>` column with
    the daily median, in the source units. `n_results` is the number of values, and `worst_dql` is
    their worst grade. Each run overwrites the whole table and returns the stored rows.
    """
    publication.validate_characteristics(characteristics)
    extra_columns = {
        "results": ("result_value", "agency_dql"),
        "activities": ("station_id",),
    }
    results, activities = (
        read_table(spark, source, name, GRADING_COLUMNS[name] + extra_columns[name])
        for name in extra_columns
    )
    verdicts = _read_latest_verdicts(spark, source)
    graded = GradingRun(
        spark, source, rules, results=results, activities=activities
    ).graded
    merged = apply_final_grades(results, graded, verdicts, rules)
    usable = publication.filter_publishable_measurements(merged, activities, rules)
    table = Target(spark, target).table(
        "usable_measurements", publication.STATION_DAY_KEYS
    )
    return table.replace(publication.pivot_station_days(usable, characteristics))
