"""Test classifier accuracy on held-out data, and cluster quality and stability."""

import logging
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from aquagrade.jobs.learning import (
    cluster_submission_quality,
    predict_duplicate_failure,
    predict_review_downgrade,
)
from aquagrade.models import classifier, fitting
from aquagrade.models.clusters import PRACTICE_FEATURES, assign_clusters
from aquagrade.session import run_in_parallel
from tests.building import TableBuilder
from tests.comparing import collect_as_map, read_published_csv, collect_rows
from tests.messy import generate_messy_tables


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize(
    ("job", "scale", "least_area"),
    [
        (predict_review_downgrade, "sf0.01", 0.7),
        (predict_review_downgrade, "sf0.1", 0.8),
        (predict_duplicate_failure, "sf0.01", 0.55),
        (predict_duplicate_failure, "sf0.1", 0.6),
    ],
)
def test_holdout_auc_meets_threshold_and_is_reported(
    spark, data_dir, tmp_path, job, scale, least_area
):
    scored_pdf = job(spark, data_dir / scale, tmp_path).toArrow().to_pandas()
    auc = area_under_roc(scored_pdf.iloc[:, 1], scored_pdf["score"])
    assert scored_pdf["result_id"].is_unique
    assert scored_pdf["score"].between(0, 1).all()
    assert auc >= least_area
    (metrics,) = read_published_csv(spark, tmp_path / "evaluation")
    assert float(metrics["area_under_roc"]) == pytest.approx(auc)


@pytest.mark.parametrize("job", [predict_review_downgrade, predict_duplicate_failure])
def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path, job):
    tables = generate_messy_tables(seed=2)
    grade_mapping = dict(zip("ABCE", "ECAB", strict=True))
    original_dir = tables.write(tmp_path / "original")
    if job is predict_review_downgrade:
        column, rows = "reviewed_dql", tables.rows["review_returns"]
        rows = [
            row
            for row in rows
            if (row["decided_at"] or datetime.min) >= datetime(2025, 11, 1)
        ]
    else:
        start_times = {
            row["activity_id"]: row["start_time"] for row in tables.rows["activities"]
        }
        column, rows = "prec_grade", tables.rows["results"]
        rows = [
            row
            for row in rows
            if (start_times.get(row["activity_id"]) or datetime.min).year >= 2022
        ]
    for row in rows:
        row[column] = grade_mapping.get(row[column], row[column])
    swapped_dir = tables.write(tmp_path / "swapped")

    before_df, after_df = run_in_parallel(
        spark, lambda: job(spark, original_dir), lambda: job(spark, swapped_dir)
    )
    label_col = before_df.columns[1]
    assert collect_as_map(before_df, "result_id", label_col) != collect_as_map(
        after_df, "result_id", label_col
    )
    assert collect_as_map(before_df, "result_id", "score") == collect_as_map(
        after_df, "result_id", "score"
    )


def test_score_defaults_to_one_half_without_training_data(spark, tmp_path):
    tables = TableBuilder()
    tables.add("results", result_id="bare")
    tables.add(
        "review_returns",
        return_id=1,
        result_id="bare",
        decided_at=datetime(2025, 11, 1),
        reviewed_dql="E",
    )
    scored_rows = collect_rows(predict_review_downgrade(spark, tables.write(tmp_path)))
    assert scored_rows == [{"result_id": "bare", "downgraded": True, "score": 0.5}]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_explain_most_of_the_variance(spark, data_dir, scale):
    clusters_pdf = (
        cluster_submission_quality(spark, data_dir / scale).toArrow().to_pandas()
    )
    features = clusters_pdf[list(PRACTICE_FEATURES)]
    inertia = (
        (
            (features - features.groupby(clusters_pdf["cluster_no"]).transform("mean"))
            ** 2
        )
        .sum()
        .sum()
    )
    assert set(clusters_pdf["cluster_no"]) == {0, 1, 2, 3}
    assert inertia <= 0.25 * ((features - features.mean()) ** 2).sum().sum()


def test_submission_features_are_computed_from_graded_duplicates(spark, tmp_path):
    tables = TableBuilder()
    for grade in ("A", "B", "C", "E", "D", None):
        tables.sample(kind="QLQD", grade=grade, status="Final")
    tables.sample(kind="FM", grade="A")
    tables.sample(kind=None)
    tables.sample(sub="no duplicates")
    tables.sample(kind="QLQD", grade="A", sub=None)
    (row,) = collect_rows(cluster_submission_quality(spark, tables.write(tmp_path)))
    assert list(row.values()) == ["s", 0.5, 0.25, 0.25, 0.5, 0]


@pytest.mark.parametrize("n_points", [3, 4, 5, 60])
def test_clusters_are_non_empty_and_independent_of_row_order(spark, n_points):
    df = spark.range(600).selectExpr(
        "id", f"pow(least(id, {n_points - 1}), 2) / 7 AS x"
    )
    first, second = (
        collect_as_map(assign_clusters(input_df, ["x"], 4), "id", "cluster_no")
        for input_df in (df, df.repartition(3).sortWithinPartitions(-df.id))
    )
    assert first == second
    assert set(first.values()) == set(range(min(n_points, 4)))
    assert len({first[n] for n in range(n_points, 600)}) == 1


def make_slow_convergence_df(spark):
    """Build training data with correlated, highly imbalanced categorical features."""
    return spark.range(20_000).selectExpr(
        "string(id) AS result_id",
        *(
            f"string(int(log2(id % {period} + 1))) AS f{period}"
            for period in (1000, 2000, 4000)
        ),
        "string(id % 700) AS rare",
        "pmod(hash(id), 12) < log2(id % 1000 + 1) AS outcome",
    )


def test_classifier_converges_to_optimum(spark, caplog):
    """At the optimum, each category's summed residuals cancel its regularization gradient."""
    train_df = make_slow_convergence_df(spark)
    with caplog.at_level(logging.INFO, "aquagrade"):
        model = classifier.train(train_df, train_df.columns[1:-1])
    lr_model = model.stages[-1]
    assert 25 < lr_model.summary.totalIterations < fitting.MAX_ITERATIONS
    assert "the classifier converged" in caplog.text

    gradient = classifier.REGULARIZATION_STRENGTH * lr_model.coefficients.toArray()
    for row in (
        model.transform(train_df).select("features", "probability", "outcome").collect()
    ):
        gradient[row.features.indices] += row.features.values * (
            row.probability[1] - row.outcome
        )
    assert np.abs(gradient).max() < 0.5


def test_reaching_iteration_limit_raises_convergence_error(spark):
    train_df = make_slow_convergence_df(spark)
    with pytest.raises(fitting.ConvergenceError, match="classifier"):
        classifier.train(train_df, train_df.columns[1:-1], safety_limit=3)
    points_df = spark.range(300).selectExpr("sqrt(id) AS x")
    with pytest.raises(fitting.ConvergenceError, match="k-means"):
        assign_clusters(points_df, ["x"], 4, safety_limit=1)
