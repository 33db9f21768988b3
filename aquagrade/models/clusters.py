"""K-means clustering of submissions by their quality-control practices."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, when

from aquagrade.functions.grades import is_duplicate
from aquagrade.models.fitting import (
    MAX_ITERATIONS,
    repartition_deterministically,
    require_convergence,
)
from aquagrade.operators.relational import aggregate, with_sql_columns
from aquagrade.rules import LETTER_GRADES, GradingRules
from aquagrade.session import run_in_parallel
from aquagrade.sources.scratch import materialize

PRACTICE_FEATURES = ("duplicate_share", "share_a", "share_b", "share_poor")

# K-means has converged when no centroid moves further than this.
TOLERANCE = 1e-4

_SEEDS = (1, 2, 3)

Point = tuple[float, ...]


def build_submission_features(results: DataFrame, rules: GradingRules) -> DataFrame:
    """Compute each submission's share of graded duplicates and their grade distribution.

    Submissions without graded duplicates are excluded.
    """
    is_graded_duplicate = is_duplicate(rules) & col("prec_grade").isin(*LETTER_GRADES)
    with_grade = results.withColumn(
        "grade", when(is_graded_duplicate, col("prec_grade"))
    )
    return aggregate(
        with_grade.filter("sub_id IS NOT NULL"),
        ["sub_id"],
        duplicate_share="count(grade) / count(*)",
        share_a="try_divide(count_if(grade = 'A'), count(grade))",
        share_b="try_divide(count_if(grade = 'B'), count(grade))",
        share_poor="try_divide(count_if(grade > 'B'), count(grade))",
    ).filter("duplicate_share > 0")


def assign_clusters(
    df: DataFrame, features: Sequence[str], k: int, safety_limit: int = MAX_ITERATIONS
) -> DataFrame:
    """Add `cluster_no`, 0 to k-1. No cluster is empty unless there are under k distinct points.

    The distinct points are partitioned and sorted deterministically, so the clusters do not depend
    on the order or partitioning of the input.
    """
    df = materialize(df)
    points = materialize(aggregate(df, features, weight="count(*)"))
    n_points = points.count()
    if n_points <= k or k == 1:
        centroids = [tuple(point) for point in points.select(*features).take(k)]
    else:
        centroids = _fit_best_centroids(
            repartition_deterministically(points, n_points, features),
            features,
            k,
            safety_limit,
        )
        centroids = _fill_empty_clusters(points, features, centroids, k)
    return _assign_nearest_centroid(
        df, features, sorted(centroids) or [(0.0,) * len(features)]
    ).drop("distance")


def _fit_best_centroids(
    points: DataFrame, features: Sequence[str], k: int, safety_limit: int
) -> list[Point]:
    vectors = points.withColumn("features", array_to_vector(array(*features)))
    params = {"k": k, "weightCol": "weight", "tol": TOLERANCE, "maxIter": safety_limit}
    estimators = (KMeans(seed=seed, **params) for seed in _SEEDS)
    models = run_in_parallel(
        points.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    require_convergence(
        "k-means", max(model.summary.numIter for model in models), safety_limit
    )
    # Round away floating-point noise, which depends on the order in which tasks finish.
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    return [
        tuple(centroid.round(12).tolist()) for centroid in best_model.clusterCenters()
    ]


def _fill_empty_clusters(
    points: DataFrame, features: Sequence[str], centroids: list[Point], k: int
) -> list[Point]:
    """Reseed each empty cluster with the point farthest from its nearest centroid.

    A reseeded cluster always contains that point, so it cannot become empty again.
    """
    while True:
        non_empty_clusters, farthest = aggregate(
            _assign_nearest_centroid(points, features, centroids),
            [],
            used="collect_set(cluster_no)",
            farthest=f"max(struct(distance, {', '.join(features)}))",
        ).first()
        centroids = [centroids[cluster_no] for cluster_no in sorted(non_empty_clusters)]
        if len(centroids) == k:
            return centroids
        centroids.append(tuple(farthest[1:]))


def _assign_nearest_centroid(
    df: DataFrame, features: Sequence[str], centroids: Sequence[Point]
) -> DataFrame:
    def squared_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(features, centroid, strict=True)
        )

    distances = f"array({', '.join(map(squared_distance_sql, centroids))})"
    return with_sql_columns(
        df,
        distance=f"array_min({distances})",
        cluster_no=f"int(array_position({distances}, array_min({distances})) - 1)",
    )
