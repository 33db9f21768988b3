import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aquagrade.llm import jaccard_join
from aquagrade.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from aquagrade.llm.jobs import near_duplicates
from aquagrade.llm.shingles import Similarity, compute_signatures
from aquagrade.llm.statements import NEAR_DUPLICATES_SQL
from tests.comparing import assert_same_rows, collect_as_map, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    apply_random_edits,
    make_documents,
    generate_text,
    query_documents,
    table,
)


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(
    texts: list[str | None], similarity: Similarity
) -> list[tuple[int, int, int, int]]:
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    return [
        (id_a, id_b, len(a & b), len(a | b))
        for (id_a, a), (id_b, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.min_percent * len(a | b)
    ]


def compute_expected_components(
    texts: list[str | None], similarity: Similarity
) -> list[dict]:
    labels = np.arange(len(texts))
    for id_a, id_b, *_ in brute_force_similar_pairs(texts, similarity):
        labels[labels == max(labels[id_a], labels[id_b])] = min(
            labels[id_a], labels[id_b]
        )
    sizes = [len(get_shingles(text, similarity.shingle_words)) for text in texts]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": sizes[doc_id],
            "component_id": int(labels[doc_id]),
        }
        for doc_id in range(len(texts))
    ]


def generate_near_threshold_texts(seed: int) -> list[str | None]:
    """Generate near-threshold clusters of varied lengths, edit chains, and cross-band pairs."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, "ONE", "a b c d", "A  b\nc d", "é", "É"]
    for n_words in (6, 9, 12, 20, 36, 70, 130, 260):
        base_text = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 2 + n_words // 12))
            for _ in range(25)
        ]
    for _ in range(3):
        texts.append(generate_text(rng, 60))
        texts += [texts[-1]] * 2
        for _ in range(15):
            texts.append(apply_random_edits(rng, texts[-1], 1))
    for size in (3, 6, 24, 48, 63, 96, 99):
        words = generate_text(rng, 4 * size // 3 + 5).split()
        texts += [
            " ".join(words[: size + 4]),
            " ".join(words[:-1]),
            " ".join(words[-size - 4 :]),
        ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("seed", "similarity", "block_shingles"),
    [(1, Similarity(), 100_000), (2, Similarity(), 150), (3, Similarity(2, 90), 300)],
)
def test_groups_match_brute_force(session, seed, similarity, block_shingles):
    texts = generate_near_threshold_texts(seed)
    docs = table(session, make_documents(texts), ["n_shingles", "digest", "component"])
    groups_df = near_duplicate_groups(docs, similarity, block_shingles)
    assert_same_rows(
        collect_rows(groups_df), compute_expected_components(texts, similarity)
    )


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(1, 40)])
def test_finds_all_similar_pairs_of_distinct_texts(session, similarity):
    texts = list(dict.fromkeys(generate_near_threshold_texts(4)))
    pairs = collect_rows(
        similar_pairs(table(session, make_documents(texts)), similarity, 500)
    )
    assert sorted(tuple(row.values()) for row in pairs) == brute_force_similar_pairs(
        texts, similarity
    )


def test_any_probe_selection_finds_all_similar_pairs():
    """Each similar pair must match on more probes than the larger set is allowed to skip."""
    similarity = Similarity()
    texts = [
        text
        for seed in range(3)
        for text in generate_near_threshold_texts(seed)
        if get_shingles(text)
    ]
    signatures = compute_signatures(pa.array(texts), similarity).to_pylist()
    for *pair, _, _ in brute_force_similar_pairs(texts, similarity):
        smaller, larger = sorted(
            pair, key=lambda doc_id: len(get_shingles(texts[doc_id]))
        )
        indexed_keys = {
            (entry["key"], entry["deleted"]) for entry in signatures[smaller]
        }
        matching_probes = set()
        for entry in (entry for entry in signatures[larger] if entry["segment"] >= 0):
            if not entry["deleted"] and (entry["key"], False) in indexed_keys:
                matching_probes |= {(entry["segment"], 0), (entry["segment"], 1)}
            if (entry["key"], not entry["deleted"]) in indexed_keys:
                matching_probes.add((entry["segment"], 1))
        assert len(matching_probes) > signatures[larger][0]["spare"]


def test_edge_count_is_linear_for_large_near_duplicate_group(session, monkeypatch):
    rng, edge_counts = random.Random(5), []
    base_text = generate_text(rng, 200)
    original_connected_components = jaccard_join.connected_components

    def spy_connected_components(edges):
        edge_counts.append(edges.count())
        return original_connected_components(edges)

    monkeypatch.setattr(jaccard_join, "connected_components", spy_connected_components)
    docs = table(
        session,
        make_documents(apply_random_edits(rng, base_text, 2) for _ in range(1500)),
    )
    groups_df = near_duplicate_groups(docs, block_shingles=20_000)
    assert set(collect_as_map(groups_df, "doc_id", "component_id").values()) == {0}
    assert max(edge_counts) < 4 * 1500


@pytest.fixture
def cells(monkeypatch) -> list[dict]:
    """Record the index-side and probe-side (`visiting`) row counts of each verified cell."""
    cell_counts = []
    original_assign_cells = jaccard_join._deal_to_cells

    def spy_assign_cells(*args):
        assigned_df = original_assign_cells(*args)
        cell_counts.extend(
            collect_rows(assigned_df.groupBy("cell", "visiting").count())
        )
        return assigned_df

    monkeypatch.setattr(jaccard_join, "_deal_to_cells", spy_assign_cells)
    return cell_counts


def test_templated_texts_are_verified_in_bounded_cells(session, cells):
    """Texts match if they share a body. Each body repeats, so size filtering prunes no probes."""
    rng = random.Random(7)
    template = generate_text(rng, 80)
    bodies = [generate_text(rng, 20) for _ in range(300)]
    texts = [f"{template} {body} end{i}" for body in bodies for i in range(2)]
    groups_df = near_duplicate_groups(
        table(session, make_documents(texts)), block_shingles=1500
    )
    assert_same_rows(
        collect_rows(groups_df), compute_expected_components(texts, Similarity())
    )
    assert sum(cell["count"] for cell in cells if cell["visiting"]) > 2 * len(texts)
    assert max(cell["count"] for cell in cells) < 100


def test_prunes_texts_with_too_many_unique_shingles_before_cell_assignment(
    session, cells
):
    rng = random.Random(8)
    template = generate_text(rng, 80)
    texts = [f"{template} {generate_text(rng, 20)}" for _ in range(600)]
    groups_df = near_duplicate_groups(
        table(session, make_documents(texts)), block_shingles=3000
    )
    assert_same_rows(
        collect_rows(groups_df), compute_expected_components(texts, Similarity())
    )
    assert cells == []


def test_keeps_one_unchanged_row_per_group(session):
    rng = random.Random(6)
    text = generate_text(rng, 100)
    other_text = generate_text(rng, 100)
    long_text = generate_text(rng, 150_000)
    retained_rows = [
        make_document(1, text),
        make_document(1, long_text),
        make_document(None, other_text, None, None),
        make_document(5, "short"),
    ]
    retained_rows += [
        make_document(6, None),
        make_document(6, None),
        make_document(7, ""),
        make_document(8, long_text[:400_000]),
    ]
    duplicate_rows = [
        make_document(2, text.upper()),
        make_document(None, f"{text} more"),
        make_document(3, apply_random_edits(rng, long_text, 900)),
    ]
    duplicate_rows += [
        make_document(None, other_text, None, None),
        make_document(5, "short"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(session, retained_rows + duplicate_rows, ["row", "variant"])
    )
    assert_same_rows(
        collect_rows(deduplicated_df),
        [row | {"row": "extra", "variant": "extra"} for row in retained_rows],
    )


def test_handles_empty_input(session):
    assert collect_rows(near_duplicate_groups(table(session, []))) == []


def test_job_matches_reference_sql(session, supplied):
    expected = query_documents(supplied, NEAR_DUPLICATES_SQL)
    assert_same_rows(collect_rows(near_duplicates(session, supplied)), expected)
