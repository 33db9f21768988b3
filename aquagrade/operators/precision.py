"""Precision grades recomputed from the difference between a duplicate and its sample."""

from pyspark.sql import DataFrame

from aquagrade.operators.members import join_activities
from aquagrade.operators.ordered import asof_join_bidirectional
from aquagrade.operators.relational import aggregate, with_sql_columns, keep_matching

# Maps each duplicate activity type to the routine activity types it replicates.
SAMPLE_TYPES_BY_DUPLICATE_TYPE = {"QFQMR": ("FM", "FMC", "FMDL"), "QLQD": ("LSR",)}

# Prevents floating-point error from failing a difference that is exactly at a limit.
_TOLERANCE = 1e-9

_VISIT_KEYS = ("sub_id", "station_id", "day", "duplicate_type")


def pair_duplicates(measurements: DataFrame, activities: DataFrame) -> DataFrame:
    """Pair each duplicate with the closest `sample` in time for its day, site and characteristic."""
    when_clauses = " ".join(
        f"WHEN '{activity_type}' THEN '{duplicate_type}'"
        for duplicate_type, routine_types in SAMPLE_TYPES_BY_DUPLICATE_TYPE.items()
        for activity_type in (duplicate_type, *routine_types)
    )
    visits = with_sql_columns(
        activities,
        day="date(start_time)",
        duplicate_type=f"CASE activity_type {when_clauses} END",
    ).dropna(subset=_VISIT_KEYS)
    duplicate_visits = visits.filter("activity_type = duplicate_type")
    sample_visits = keep_matching(
        visits.filter("activity_type != duplicate_type"), duplicate_visits, _VISIT_KEYS
    )

    keys = [*_VISIT_KEYS, "char_id"]
    samples = aggregate(
        join_activities(measurements, sample_visits, "inner"),
        [*keys, "start_time"],
        mark="min(struct(result_id, result_value, start_time))",
    )
    duplicates = join_activities(measurements, duplicate_visits, "inner").select(
        *keys, "start_time", "result_id", "result_value", "prec_grade"
    )
    with_neighbors = asof_join_bidirectional(
        duplicates, samples, keys, "start_time", "result_id"
    )
    before_is_nearer = """after IS NULL OR (before IS NOT NULL AND
        (start_time - before.start_time, before.result_id)
            < (after.start_time - start_time, after.result_id))"""
    nearest = with_sql_columns(
        with_neighbors, sample=f"if({before_is_nearer}, before, after)"
    )
    return nearest.filter("sample IS NOT NULL").drop("before", "after")


def grade_pairs(pairs: DataFrame, limits: DataFrame) -> DataFrame:
    """Compute each pair's difference and grade, and flag whether the stored grade agrees."""
    abs_diff = "abs(result_value - sample.result_value)"
    abs_sum = "(abs(result_value) + abs(sample.result_value))"
    with_difference = with_sql_columns(
        pairs.join(limits, "char_id"),
        difference=f"""
            if(precision_kind = 'abs', {abs_diff}, coalesce(try_divide(200 * {abs_diff}, {abs_sum}), 0))""",
    )
    graded = with_sql_columns(
        with_difference,
        computed_grade=f"""
            CASE WHEN difference <= limit_a + {_TOLERANCE} AND NOT isnan(limit_a) THEN 'A'
                 WHEN difference <= limit_b + {_TOLERANCE} AND NOT isnan(limit_b) THEN 'B'
                 ELSE 'C' END""",
    )
    return graded.selectExpr(
        "result_id",
        "sample.result_id AS sample_result_id",
        "difference",
        "computed_grade",
        "if(prec_grade = 'E', 'C', prec_grade) <=> computed_grade AS agrees",
    )
