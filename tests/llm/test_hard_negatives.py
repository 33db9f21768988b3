import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from aquagrade.llm.bit_codes import encode, random_rotation, score_intervals
from aquagrade.llm.hard_negatives import (
    MiningConfig,
    top_k_candidate_mask,
    mine_hard_negatives,
)
from aquagrade.llm.jobs import hard_negatives
from aquagrade.llm.statements import HARD_NEGATIVES_SQL
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import query_table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def collect_mined_triplets(
    session, rows, anchor_predicate: str, *mining_args
) -> list[tuple]:
    conflicting_columns = {
        name: lit("extra") for name in ("vector", "code", "score", "rank", "is_anchor")
    }
    embeddings_df = session.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(
        conflicting_columns
    )
    triplets_df = mine_hard_negatives(
        embeddings_df, expr(anchor_predicate), *mining_args
    )
    return sorted(tuple(row.values()) for row in collect_rows(triplets_df))


def compute_expected_triplets(
    rows: list[tuple], anchor_stride: int, config: MiningConfig
) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(config.scale * x) for x in embedding]
        for vec_id, embedding, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % anchor_stride == 0):
        scores = {
            vec_id: math.sumprod(vectors[anchor], vector)
            for vec_id, vector in vectors.items()
        }
        ranked_ids = sorted(
            vectors.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        positives = [
            vec_id for vec_id in ranked_ids if labels[vec_id] == labels[anchor]
        ]
        candidates = [
            vec_id for vec_id in ranked_ids if labels[vec_id] != labels[anchor]
        ]
        for positive in positives[: config.n_positives]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            negatives = [
                vec_id for vec_id in candidates if low <= 100 * scores[vec_id] <= high
            ]
            triplets += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(
                    negatives[: config.n_negatives], start=1
                )
            ]
    return sorted(triplets)


@pytest.mark.parametrize("n_dimensions", [1, 2, 3, 64, 100])
def test_score_intervals_contain_exact_scores(n_dimensions):
    rng = np.random.default_rng(n_dimensions)
    rotation = random_rotation(n_dimensions)
    vectors = rng.normal(size=(300, n_dimensions)) * 10 ** rng.uniform(0, 6, (300, 1))
    code_aligned = 1e6 * rng.choice([-1, 1], (20, n_dimensions)) @ rotation.T
    vectors = np.vstack(
        [vectors, code_aligned, -code_aligned, np.zeros(n_dimensions)]
    ).astype(np.int64)
    codes = encode(vectors, rotation)
    for query in vectors:
        lower, upper = score_intervals(codes, query, rotation)
        assert ((lower <= vectors @ query) & (vectors @ query <= upper)).all()


def test_intervals_prune_most_rows_when_anchor_has_close_neighbours():
    rng = np.random.default_rng(0)
    rotation = random_rotation(64)
    centroids = rng.normal(0, 100, (40, 64))
    vectors = (centroids.repeat(50, axis=0) + rng.normal(0, 5, (2000, 64))).astype(
        np.int64
    )
    lower, upper = score_intervals(encode(vectors, rotation), vectors[0], rotation)
    score_range = MiningConfig(min_percent=95).band_below(int(vectors[0] @ vectors[1]))
    assert top_k_candidate_mask(lower, upper, *score_range, 5).mean() < 0.1


@pytest.mark.parametrize(
    ("rules", "blocks"),
    [
        (MiningConfig(), ()),
        (MiningConfig(), (500, 7)),
        (MiningConfig(2, 3, 50, 120, scale=2), (900, 30)),
    ],
)
def test_triplets_match_brute_force_with_skewed_labels_and_vectors(
    session, rules, blocks
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 6))[rng.integers(0, 12, 600)] + rng.normal(
        0, 0.3, (600, 6)
    )
    vectors[::3] = vectors[0]
    labels = np.minimum(rng.integers(0, 9, 600), 4)
    rows = list(zip(range(-100, 500), vectors.tolist(), labels.tolist(), strict=True))
    rows += [
        (500, vectors[1].tolist(), 77),
        (510, [1.0] * 6, 78),
        (511, [-1.0] * 6, 78),
    ]
    expected = compute_expected_triplets(rows, 10, rules)
    assert len(expected) > 300
    assert (
        collect_mined_triplets(session, rows, "vec_id % 10 = 0", rules, *blocks)
        == expected
    )


def test_handles_invalid_and_duplicate_rows(session):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 0.0],
        [math.inf, 0.0],
        [-math.inf],
        [0.9, 1e300],
    ]
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.9, 5.0], 2)]
    rows += [
        (2, [1.0, 0.0], 3),
        (3, [], 2),
        (4, [1.0, 0.0], None),
        (None, [1.0, 0.0], 2),
    ]
    rows += [(10 + i, vector, 2) for i, vector in enumerate(invalid_vectors)]
    assert collect_mined_triplets(session, rows, "nullif(vec_id = 0, false)") == [
        (0, 1, 1, 2, 65536, 256 * 230)
    ]


def test_handles_empty_input_and_no_anchors(session):
    assert collect_mined_triplets(session, [], "true") == []
    assert (
        collect_mined_triplets(
            session, [(1, [1.0], 1), (2, [1.0], 1), (3, [1.0], 2)], "false"
        )
        == []
    )


def test_job_matches_reference_sql(session, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    expected = query_table(sf_dir, "embeddings", HARD_NEGATIVES_SQL)
    assert expected
    assert_same_rows(collect_rows(hard_negatives(session, sf_dir)), expected)
