import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from aquagrade.llm.jobs import quality_outliers
from aquagrade.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_documents,
)
from aquagrade.llm.robust import (
    Ellipsoid,
    RobustFit,
    chi_square_quantile,
    find_mcd_subset,
)
from tests.comparing import assert_same_rows, collect_as_map, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    generate_words,
    make_documents,
    generate_text,
    table,
    split_words,
)


def counts_by_hand(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def get_rule_counts(row: dict) -> dict:
    return {name: row[name] for name in (*COUNT_COLUMNS, "base_failed")}


def test_rule_counts_for_edge_case_and_long_texts(session):
    rng = random.Random(1)
    filler = " ".join(f"w{i}" for i in range(40))
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n \n \na \nb\na",
        "a a a a a a",
        "a b c d e",
        "a b c d e",
        f"a b c d e {filler} a b c d e",
        f"a b c d e {filler[3:]} a b c d e",
        "x" * 3_000_000,
        generate_text(rng, 500_000),
    ]
    docs = table(
        session,
        make_documents(texts),
        clashing=["n_words", "kept", "row", "x0", "center"],
    )
    rows_by_id = {row["doc_id"]: row for row in collect_rows(evaluate_documents(docs))}
    assert [get_rule_counts(rows_by_id[n]) for n in range(len(texts))] == [
        *map(counts_by_hand, texts)
    ]
    assert (rows_by_id[12]["base_failed"], rows_by_id[13]["base_failed"]) == (
        False,
        True,
    )
    assert all(
        row["kept"] is False for row in rows_by_id.values() if row["base_failed"]
    )


def test_supplied_documents_match_reference_counts_and_quality_labels(
    session, supplied, supplied_docs, supplied_quality
):
    rows_by_id = {
        row["doc_id"]: row for row in collect_rows(quality_outliers(session, supplied))
    }
    assert {doc_id: get_rule_counts(row) for doc_id, row in rows_by_id.items()} == {
        doc_id: counts_by_hand(row["text"]) for doc_id, row in supplied_docs.items()
    }
    kept_by_label = {0: [], 1: []}
    for doc_id, quality in supplied_quality.items():
        if not rows_by_id[doc_id]["base_failed"]:
            kept_by_label[quality].append(rows_by_id[doc_id]["kept"])
    assert np.mean(kept_by_label[1]) > 0.99
    assert np.mean(kept_by_label[0]) < 0.25


def test_distances_and_kept_flags_match_exhaustive_search(session):
    def extract_features(text: str) -> np.ndarray:
        n_words, chars, symbols, dup_lines, repeats, _ = counts_by_hand(text).values()
        ratios = n_words / chars, symbols / chars, dup_lines / 4, repeats / n_words
        return np.arcsin(np.sqrt(ratios)) / [0.03, 0.04, 0.16, 0.16]

    def compute_covariance(points: np.ndarray, scale: float = 1.0) -> np.ndarray:
        return scale * np.cov(points.T, bias=True) + np.eye(4)

    def compute_squared_distances(
        points: np.ndarray, support: np.ndarray, fraction: float
    ) -> np.ndarray:
        half_quantile = quantiles[fraction] / 2
        covariance = compute_covariance(
            support,
            fraction
            / (
                1
                - math.exp(-half_quantile) * (1 + half_quantile + half_quantile**2 / 2)
            ),
        )
        return np.array(
            [
                delta @ np.linalg.solve(covariance, delta)
                for delta in points - support.mean(axis=0)
            ]
        )

    # Quantiles of the chi-square distribution with four degrees of freedom.
    quantiles = {0.75: 5.385269, 0.975: 11.143287, 0.9999: 23.512742}
    rng = random.Random(9)
    suffixes = [""] * 6 + ["#" * n for n in (1, 2, 3, 8, 40, 200)]
    texts = [
        "\n".join(generate_text(rng, 50) for _ in range(4)) + suffix
        for suffix in suffixes
    ]
    vectors = np.array([extract_features(text) for text in texts])
    quantized = np.rint(2 * vectors) / 2
    subsets = (quantized[list(indices)] for indices in combinations(range(12), 9))
    mcd_subset = min(
        subsets, key=lambda points: np.linalg.det(compute_covariance(points))
    )
    inliers = quantized[
        compute_squared_distances(quantized, mcd_subset, 0.75) <= quantiles[0.975]
    ]
    expected = compute_squared_distances(vectors, inliers, 0.975)

    rows = collect_rows(
        evaluate_documents(table(session, make_documents(texts))).orderBy("doc_id")
    )
    assert [row["distance"] ** 2 for row in rows] == pytest.approx(expected, rel=1e-5)
    assert [row["kept"] for row in rows] == (expected <= quantiles[0.9999]).tolist()
    assert {row["kept"] for row in rows} == {True, False}


def test_outliers_are_detected_per_group_without_masking(session):
    rng = random.Random(2)

    def generate_markup() -> str:
        return " ".join(f"<{word}>" for word in generate_words(rng, 80))

    inliers = [
        make_document(n, generate_text(rng, 80), lang, "web")
        for n in range(40)
        for lang in ("en", None)
    ]
    inliers += [make_document(None, generate_markup(), "en", None) for _ in range(40)]
    inliers += inliers[:2]
    outliers = [
        make_document(100 + n, generate_markup(), lang, "web")
        for n in range(10)
        for lang in ("en", None)
    ]
    outliers += [
        make_document(200, generate_text(rng, 80), "en", None),
        make_document(201, None),
        make_document(202, "too short"),
    ]

    filtered_df = drop_low_quality(
        table(session, inliers + outliers, clashing=["kept", "distance"])
    )
    assert_same_rows(
        collect_rows(filtered_df),
        [row | {"kept": "extra", "distance": "extra"} for row in inliers],
    )


def test_keeps_identical_documents_and_singleton_groups(session):
    text = generate_text(random.Random(3), 30)
    docs = table(
        session, [*make_documents([text] * 9), make_document(9, text, source="alone")]
    )
    assert collect_as_map(evaluate_documents(docs), "doc_id", "kept") == dict.fromkeys(
        range(10), True
    )


def test_handles_empty_input(session):
    assert collect_rows(evaluate_documents(table(session, []))) == []


@pytest.mark.parametrize("seed", range(8))
def test_mcd_search_finds_minimum_determinant_subset(seed):
    points = np.random.default_rng(seed).normal(0, 3, (12, 2))
    points[:3] += 25

    def compute_determinant(counts: np.ndarray) -> float:
        return np.linalg.det(Ellipsoid.around(points, counts).covariance)

    subsets = (
        np.bincount(indices, minlength=12) for indices in combinations(range(12), 9)
    )
    mcd_subset = find_mcd_subset(points, np.ones(12, int), 9)
    assert math.isclose(
        compute_determinant(mcd_subset), min(map(compute_determinant, subsets))
    )


def test_robust_fit_recovers_correlated_gaussian_despite_high_weight_outlier():
    covariance = np.array([[400.0, 300], [300, 400]])
    samples = np.random.default_rng(0).multivariate_normal([50, -20], covariance, 8000)
    fit = RobustFit(2, 0.75)(
        np.vstack([samples, [[150, -120]]]), np.array([1] * 8000 + [1500])
    )
    assert np.allclose(fit.center, [50, -20], atol=1)
    assert np.allclose(fit.covariance, covariance, rtol=0.12)


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 4) == pytest.approx(11.1433, abs=1e-4)
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
