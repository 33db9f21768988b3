"""Machine learning jobs that help prioritize review and quality control."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aquagrade.functions.grades import is_duplicate
from aquagrade.models import features
from aquagrade.models.classifier import train_and_score
from aquagrade.models.clusters import (
    PRACTICE_FEATURES,
    assign_clusters,
    build_submission_features,
)
from aquagrade.operators.members import join_activities
from aquagrade.operators.relational import build_bloom_filter
from aquagrade.operators.verdicts import validate_returns, get_latest_verdicts
from aquagrade.rules import DEFAULT_RULES, LETTER_GRADES, POOR_GRADES, GradingRules
from aquagrade.schemas import GRADING_COLUMNS
from aquagrade.sources.readers import Source, read_table
from aquagrade.sources.scratch import materialize
from aquagrade.sources.target import Target


def predict_review_downgrade(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    learn_before: date = date(2025, 11, 1),
) -> DataFrame:
    """Train a classifier on earlier verdicts to predict a C or E grade, and score later verdicts.

    Writes `model`, `scores` and `evaluation` (area under the ROC curve).
    """
    validated = validate_returns(read_table(spark, source, "review_returns"))
    verdicts = materialize(
        get_latest_verdicts(validated, ["decided_at", "reviewed_dql"])
    )
    # Few results have a verdict, so prefilter results and their flags before any shuffle.
    bloom_filter = build_bloom_filter(verdicts, ["result_id"])
    reviewed = (
        read_table(spark, source, "results")
        .filter(bloom_filter)
        .join(verdicts, "result_id")
    )
    anomalies = read_table(spark, source, "anomalies", GRADING_COLUMNS["anomalies"])
    enriched = reviewed.join(
        features.build_anomaly_features(anomalies.filter(bloom_filter)),
        "result_id",
        "left",
    )
    examples = join_activities(
        enriched, read_table(spark, source, "activities")
    ).select(
        "result_id",
        col("reviewed_dql").isin(*POOR_GRADES).alias("outcome"),
        (col("decided_at") < learn_before).alias("is_training"),
        *features.columns(features.VERDICT_FEATURES),
    )
    scored = train_and_score(
        examples, list(features.VERDICT_FEATURES), Target(spark, target)
    )
    return scored.withColumnRenamed("outcome", "downgraded")


def predict_duplicate_failure(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    learn_before: date = date(2022, 1, 1),
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Train a classifier on earlier duplicates to predict a grade below A, and score later ones.

    Writes `model`, `scores` and `evaluation` (area under the ROC curve).
    """
    graded = read_table(spark, source, "results").filter(
        col("prec_grade").isin(*LETTER_GRADES)
    )
    activities = read_table(spark, source, "activities").filter(
        "start_time IS NOT NULL"
    )
    examples = join_activities(
        graded, activities.filter(is_duplicate(rules)), "inner"
    ).select(
        "result_id",
        (col("prec_grade") != "A").alias("outcome"),
        (col("start_time") < learn_before).alias("is_training"),
        *features.columns(features.SAMPLING_FEATURES),
    )
    scored = train_and_score(
        examples, list(features.SAMPLING_FEATURES), Target(spark, target)
    )
    return scored.withColumnRenamed("outcome", "missed_a")


def cluster_submission_quality(
    spark: SparkSession,
    source: Source,
    *,
    kinds: int = 4,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster submissions by quality-control practice, to identify crews that need training."""
    results = read_table(spark, source, "results", ("activity_id", "prec_grade"))
    activities = read_table(
        spark, source, "activities", ("activity_id", "sub_id", "activity_type")
    )
    submission_features = build_submission_features(
        join_activities(results, activities, "inner"), rules
    )
    return assign_clusters(submission_features, PRACTICE_FEATURES, kinds)
