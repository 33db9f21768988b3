"""Sampling metrics per submission over time: weekly coverage, trips and precision trends.

`aggregate_weekly_activities`, `count_shift_stops` and `aggregate_worst_precision` support both
streaming and batch DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aquagrade.functions.grades import is_duplicate
from aquagrade.operators.members import join_activities
from aquagrade.operators.ordered import previous_non_null, scan_groups
from aquagrade.operators.relational import aggregate, with_sql_columns, null_safe_join
from aquagrade.rules import LETTER_GRADES, GradingRules

LATE_AFTER_HOURS = 720
TRIP_GAP_HOURS = 12

WEEK_KEYS = ("sub_id", "week_start")
SHIFT_STOP_KEYS = ("sub_id", "shift_no", "station_id")
PRECISION_SERIES_KEYS = ("sub_id", "char_id")


def aggregate_weekly_activities(
    activities: DataFrame, rules: GradingRules
) -> DataFrame:
    """Compute duplicate coverage and late activities per submission and week (starting Monday)."""
    valid_activities = activities.dropna(subset=["start_time", "activity_type"])
    with_week = with_sql_columns(
        valid_activities.withColumn("is_duplicate", is_duplicate(rules)),
        week_start="date_sub(date(start_time), weekday(start_time))",
    )
    duplicate_count_sql = "count_if(is_duplicate)"
    non_duplicate_count_sql = "count_if(NOT is_duplicate)"
    return aggregate(
        with_week,
        WEEK_KEYS,
        duplicates=duplicate_count_sql,
        non_duplicates=non_duplicate_count_sql,
        under_covered=f"100 * {duplicate_count_sql} < {rules.min_duplicate_percent} * {non_duplicate_count_sql}",
        n_late=f"count_if(loaded_at > start_time + INTERVAL {LATE_AFTER_HOURS} HOURS)",
    )


def count_shift_stops(activities: DataFrame, rules: GradingRules) -> DataFrame:
    """Count activities per submission, station and *shift*, a tumbling window of `TRIP_GAP_HOURS`.

    A gap within a shift is never long enough to end a trip, so trips consist of whole shifts.
    """
    valid_activities = activities.dropna(subset=["sub_id", "start_time"])
    epoch_hour_sql = "24L * unix_date(date(start_time)) + hour(start_time)"
    with_shift = with_sql_columns(
        valid_activities.withColumn("is_duplicate", is_duplicate(rules)),
        shift_no=f"floor(({epoch_hour_sql}) / {TRIP_GAP_HOURS})",
    )
    return aggregate(
        with_shift,
        SHIFT_STOP_KEYS,
        first_time="min(start_time)",
        last_time="max(start_time)",
        n_activities="count(*)",
        duplicates="count_if(is_duplicate)",
    )


def sessionize_trips(shift_stops: DataFrame) -> DataFrame:
    """Sessionize the output of `count_shift_stops` into trips per submission.

    The window has one row per shift, so its size is bounded by the date range, not the data volume.
    """
    shift_keys = ["sub_id", "shift_no"]
    window_sql = "OVER (PARTITION BY sub_id ORDER BY shift_no)"
    flagged_shifts = with_sql_columns(
        aggregate(
            shift_stops, shift_keys, begins="min(first_time)", ends="max(last_time)"
        ),
        opens_trip=f"begins > lag(ends) {window_sql} + INTERVAL {TRIP_GAP_HOURS} HOURS",
    )
    trips = flagged_shifts.selectExpr(
        *shift_keys, f"count_if(opens_trip) {window_sql} AS trip_no"
    )
    return aggregate(
        null_safe_join(shift_stops, trips, shift_keys),
        ["sub_id", "trip_no"],
        trip_start="min(first_time)",
        trip_end="max(last_time)",
        n_activities="sum(n_activities)",
        duplicates="sum(duplicates)",
        n_stations="count(DISTINCT station_id)",
    ).drop("trip_no")


def aggregate_worst_precision(
    pending_results: DataFrame, activities: DataFrame, rules: GradingRules
) -> DataFrame:
    """Return the worst letter grade among duplicates per submission, characteristic and time."""
    graded_results = pending_results.filter(
        col("prec_grade").isin(*LETTER_GRADES)
    ).dropna(subset=["char_id"])
    duplicates = activities.filter(is_duplicate(rules)).dropna(
        subset=["sub_id", "start_time"]
    )
    return aggregate(
        join_activities(graded_results, duplicates, "inner"),
        [*PRECISION_SERIES_KEYS, "start_time"],
        worst_grade="max(prec_grade)",
    )


def find_precision_drops(worst_grades: DataFrame) -> DataFrame:
    """Return the `aggregate_worst_precision` rows graded worse than the previous sampling time."""
    with_previous = scan_groups(
        worst_grades,
        PRECISION_SERIES_KEYS,
        ["start_time"],
        before=previous_non_null("struct(start_time, worst_grade)"),
    )
    return with_previous.filter("worst_grade > before.worst_grade").selectExpr(
        *PRECISION_SERIES_KEYS,
        "start_time",
        "worst_grade",
        "before.start_time AS previous_time",
        "before.worst_grade AS previous_grade",
    )
