"""Filter and pivot measurements with final grades for publication to analysts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from aquagrade.operators.ordered import compute_order_statistics
from aquagrade.operators.relational import aggregate, with_sql_columns
from aquagrade.operators.screening import filter_routine_measurements
from aquagrade.rules import SETTLED_STATUS, USABLE_GRADES, GradingRules
from aquagrade.sources.scratch import materialize

STATION_DAY_KEYS = ["station_id", "sample_date"]


def filter_publishable_measurements(
    results: DataFrame, activities: DataFrame, rules: GradingRules
) -> DataFrame:
    """Keep finite values graded A or B from routine samples that have a station and start time.

    `results` is the output of `apply_final_grades`. A grade is final if this run assigned it or
    the result has the settled status. An older grade on a result still awaiting review is not.
    """
    is_final = (col("rslt_status") == SETTLED_STATUS) | (col("graded_by") != "kept")
    usable = results.filter(is_final & col("agency_dql").isin(*USABLE_GRADES))
    valid_activities = activities.dropna(subset=["station_id", "start_time"])
    return filter_routine_measurements(usable, valid_activities, rules)


def pivot_station_days(
    measurements: DataFrame, characteristics: Sequence[str]
) -> DataFrame:
    """Pivot to one row per station and day.

    Each row has `n_results`, `worst_dql` and the median of each characteristic as `v_<id>`.
    """
    values = materialize(
        measurements.filter(col("char_id").isin(*characteristics)).selectExpr(
            "station_id",
            "date(start_time) AS sample_date",
            "char_id",
            "result_value",
            "agency_dql",
        )
    )
    median_bounds = compute_order_statistics(
        values,
        [*STATION_DAY_KEYS, "char_id"],
        "result_value",
        dealt_by=STATION_DAY_KEYS,
        lower="(population + 1) DIV 2",
        upper="population DIV 2 + 1",
    )
    medians = with_sql_columns(
        median_bounds, median="if(lower = upper, lower, lower / 2 + upper / 2)"
    )
    pivot_columns = (
        F.max(when(col("char_id") == char_id, col("median"))).alias(f"v_{char_id}")
        for char_id in characteristics
    )
    totals = aggregate(
        values, STATION_DAY_KEYS, n_results="count(*)", worst_dql="max(agency_dql)"
    )
    return totals.join(
        medians.groupBy(STATION_DAY_KEYS).agg(*pivot_columns), STATION_DAY_KEYS
    )


def validate_characteristics(characteristics: Sequence[str]) -> None:
    """Raise ValueError if `characteristics` is empty or would produce duplicate column names."""
    if not characteristics or len(
        {char_id.lower() for char_id in characteristics}
    ) < len(characteristics):
        raise ValueError(
            "need at least one characteristic, and no two that are equal but for case"
        )
