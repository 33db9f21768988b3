"""Logistic regression on hashed categorical features, so model size does not grow with the data."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from aquagrade.models.fitting import (
    MAX_ITERATIONS,
    repartition_deterministically,
    require_convergence,
)
from aquagrade.operators.ordered import scan_groups, sum_preceding
from aquagrade.operators.relational import aggregate, with_sql_columns
from aquagrade.sources.scratch import materialize
from aquagrade.sources.target import Target

NUM_HASHED_FEATURES = 2**16

# Each partition shuffles 8 bytes per feature per iteration, so this is half a byte per example.
EXAMPLES_PER_GRADIENT = 16 * NUM_HASHED_FEATURES

# Relative convergence tolerance for the loss and the gradient.
TOLERANCE = 1e-6

# L2 penalty on the summed loss. It shrinks the coefficients of rare categories towards zero.
REGULARIZATION_STRENGTH = 10.0


def train_and_score(
    examples: DataFrame, features: Sequence[str], target: Target
) -> DataFrame:
    """Train on the `is_training` rows to predict the boolean `outcome`, and score the other rows.

    The model is saved to `target` and reloaded for scoring.
    """
    examples = materialize(examples)
    model_path = target.folder("model").publish(
        train(examples.filter("is_training"), features).save
    )
    scores = score(PipelineModel.load(model_path), examples.filter("NOT is_training"))
    saved_scores = target.table("scores", ["result_id"]).replace(scores)
    target.publish_csv("evaluation", evaluate(saved_scores))
    return saved_scores


def train(
    examples: DataFrame, features: Sequence[str], safety_limit: int = MAX_ITERATIONS
) -> PipelineModel:
    """Fit the model, adding one featureless example per class so it is defined for any input."""
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS outcome"
    )
    padded = examples.unionByName(prior, allowMissingColumns=True)
    n_rows = padded.count()
    partitioned = repartition_deterministically(
        padded, n_rows, ["result_id"], EXAMPLES_PER_GRADIENT
    )
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        maxIter=safety_limit,
        tol=TOLERANCE,
        regParam=REGULARIZATION_STRENGTH / n_rows,
        standardization=False,
    )
    # Cache the input: Spark ML replans it on each use, which would shuffle the examples four times.
    labelled = with_sql_columns(partitioned, label="double(outcome)").persist()
    try:
        model = Pipeline(stages=[hasher, regression]).fit(labelled)
        n_iterations = model.stages[-1].summary.totalIterations
    finally:
        labelled.unpersist()
    require_convergence("the classifier", n_iterations, safety_limit)
    return model


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each example's `outcome` and `score`, the predicted probability that it is true."""
    probability = vector_to_array("probability")[1]
    return model.transform(examples).select(
        "result_id", "outcome", probability.alias("score")
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Return one row with the class counts and the exact ROC AUC.

    Ties count as half. The AUC is null unless both classes are present.
    """
    score_counts = aggregate(
        scores, ["score"], hits="count_if(outcome)", misses="count_if(NOT outcome)"
    )
    ranked = scan_groups(
        score_counts, [], ["score"], misses_below=sum_preceding("misses")
    )
    return aggregate(
        ranked,
        [],
        n_true="coalesce(sum(hits), 0)",
        n_false="coalesce(sum(misses), 0)",
        area_under_roc="""
            try_divide(sum(hits * (misses_below + misses / 2)), double(sum(hits)) * sum(misses))""",
    )
