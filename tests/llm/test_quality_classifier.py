import math
import random
import re
import string
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from aquagrade.llm.frames import deterministic_uniform
from aquagrade.llm.jobs import quality_scores
from aquagrade.llm.quality_classifier import score_quality, train_quality_classifier
from tests.comparing import collect_as_map, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    is_held_out,
    make_documents,
    generate_text,
    table,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def weights(session):
    """Train a classifier on texts whose label depends only on the order of two words."""
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 8)} {('well said', 'said well')[n % 2]} now"
        for n in range(1200)
    ]
    labels = [(n, n % 2) for n in range(1200)] + [
        (None, 1),
        (5, None),
        (6, 7),
        (9999, 1),
        (1, 1),
    ]
    docs = table(
        session,
        [*make_documents(texts), make_document(3, None)],
        ["quality", "turn", "shard"],
    )
    return train_quality_classifier(
        docs, session.createDataFrame(labels, LABEL_SCHEMA), sample_size=600
    )


def compute_expected_features(text: str | None) -> dict[int, float]:
    padded_text = re.sub(f"[{re.escape(string.punctuation)}]+", r" \g<0> ", text or "")
    unigram_hashes = [
        xxh3_64_intdigest(word.encode()) for word in split_words(padded_text)
    ]
    bigram_hashes = [
        (a != b) * (a * 0x9E3779B97F4A7C15 + b) % 2**64
        for a, b in pairwise(unigram_hashes)
    ]
    counts = Counter(ngram_hash >> 44 for ngram_hash in unigram_hashes + bigram_hashes)
    return {feature: math.sqrt(n / counts.total()) for feature, n in counts.items()} | {
        2**20: 0.1
    }


def train_reference_ftrl(
    examples: list[tuple[dict[int, float], int]], tolerance: float
) -> dict[int, float]:
    z = defaultdict(float)
    n = defaultdict(float)
    losses = []

    def compute_weight(i: int) -> float:
        thresholded = math.copysign(max(abs(z[i]) - 0.1, 0), -z[i])
        return thresholded / ((1 + math.sqrt(n[i])) / 20 + 0.001)

    while len(losses) < 2 or losses[-2] - losses[-1] >= tolerance * len(examples):
        losses.append(0.0)
        for vector, label in examples:
            probability = 1 / (
                1 + math.exp(-sum(compute_weight(i) * x for i, x in vector.items()))
            )
            losses[-1] -= math.log(probability if label else 1 - probability)
            for i, x in vector.items():
                gradient = (probability - label) * x
                sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 20
                z[i] += gradient - sigma * compute_weight(i)
                n[i] += gradient**2
    return {i: compute_weight(i) for i in z}


@pytest.mark.parametrize("shard_entries", [10**9, 4000])
def test_single_and_multi_shard_training_match_reference_ftrl(session, shard_entries):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(rng, 20)}, ka ka!" for _ in range(300)),
    ]
    labels = [(doc_id, int(rng.random() < 0.4)) for doc_id in range(len(texts))]
    docs = table(session, make_documents(texts))
    sort_keys = collect_as_map(
        docs.withColumn("turn", deterministic_uniform("doc_id", "text")),
        "doc_id",
        "turn",
    )
    examples = [
        (compute_expected_features(texts[n]), labels[n][1])
        for n in sorted(sort_keys, key=sort_keys.get)
    ]
    assert sum(len(vector) for vector, _ in examples) > 3 * 4000
    reference_weights = train_reference_ftrl(examples, tolerance=0.1)
    expected = np.zeros(2**20 + 1)
    expected[list(reference_weights)] = list(reference_weights.values())

    labels = session.createDataFrame(labels, LABEL_SCHEMA)
    weights = train_quality_classifier(
        docs, labels, tolerance=0.1, shard_entries=shard_entries
    )
    assert np.allclose(weights, expected, atol=1e-4)
    margins = [
        sum(
            reference_weights[i] * x for i, x in compute_expected_features(text).items()
        )
        for text in texts
    ]
    expected_scores = {
        doc_id: 1 / (1 + math.exp(-margin)) for doc_id, margin in enumerate(margins)
    }
    assert collect_as_map(
        score_quality(docs, weights), "doc_id", "score"
    ) == pytest.approx(expected_scores, 1e-4)


def test_training_does_not_truncate_long_texts(session):
    texts = ["same " * 200_000 + suffix * 100_000 for suffix in ("poor ", "fine ")]
    labels = session.createDataFrame([(0, 0), (1, 1)], LABEL_SCHEMA)
    docs = table(session, make_documents(texts))
    weights = train_quality_classifier(docs, labels, tolerance=0.1, shard_entries=3)
    scored_df = score_quality(table(session, make_documents(["poor", "fine"])), weights)
    scores = collect_as_map(scored_df, "text", "score")
    assert scores["poor"] < 0.1 < 0.9 < scores["fine"]


def test_learns_bigram_features_with_sparse_weights(session, weights):
    rng = random.Random(1)
    texts = [
        f"{('well said', 'said well')[n % 2]} now {generate_text(rng, 8)}"
        for n in range(100)
    ]
    scores = collect_as_map(
        score_quality(table(session, make_documents(texts)), weights), "doc_id", "score"
    )
    assert {doc_id: round(score) for doc_id, score in scores.items()} == {
        n: n % 2 for n in range(100)
    }
    assert 0 < np.count_nonzero(weights) < 4000


def test_scoring_handles_edge_cases_and_does_not_truncate_long_texts(session, weights):
    suffixes = ("said well now ", "well said now ")
    texts = [
        *EDGE_CASE_TEXTS,
        *("unseen " * 300_000 + suffix * 300_000 for suffix in suffixes),
    ]
    rows = [*make_documents(texts), *[make_document(None, "one", None, None)] * 2]
    scored_rows = collect_rows(score_quality(table(session, rows, ["score"]), weights))
    assert len(scored_rows) == len(rows)
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert (
        scores[0] == scores[1] == pytest.approx(1 / (1 + math.exp(-0.1 * weights[-1])))
    )
    assert scores[None] == scores[3]
    assert scores[8] > 0.9 > 0.1 > scores[9]


def test_handles_empty_labels_and_documents(session):
    weights = train_quality_classifier(
        table(session, []), session.createDataFrame([], LABEL_SCHEMA)
    )
    scored_df = score_quality(table(session, make_documents(["any text"])), weights)
    assert collect_as_map(scored_df, "doc_id", "score") == {0: 0.5}
    assert collect_rows(score_quality(table(session, []), weights)) == []


def test_held_out_accuracy(session, supplied, supplied_docs, supplied_quality):
    rows = {
        row["doc_id"]: row for row in collect_rows(quality_scores(session, supplied))
    }
    assert rows.keys() == supplied_docs.keys()
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in rows.items())
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows.values())
    for quality in (0, 1):
        held_out_ids = filter(
            is_held_out,
            (doc_id for doc_id in rows if supplied_quality.get(doc_id) == quality),
        )
        assert (
            np.mean([rows[doc_id]["predicted"] == quality for doc_id in held_out_ids])
            >= 0.85
        )


def test_held_out_labels_are_excluded_from_training(session, tmp_path):
    texts = ["secret" if is_held_out(doc_id) else "open" for doc_id in range(50)]
    table(session, make_documents(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = [(doc_id, 1) for doc_id in range(50) if is_held_out(doc_id)]
    session.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert set(
        collect_as_map(
            quality_scores(session, str(tmp_path)), "doc_id", "score"
        ).values()
    ) == {0.5}
