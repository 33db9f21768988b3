import random
from collections import defaultdict

import numpy as np
import pytest

from aquagrade.llm import line_dedup, line_index
from aquagrade.llm.frames import store
from aquagrade.llm.jobs import deduplicated_lines
from aquagrade.llm.line_dedup import drop_similar_lines
from tests.comparing import assert_same_rows, collect_as_map, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    apply_random_edits,
    make_documents,
    generate_text,
    table,
    split_words,
)


def compute_expected_deduplicated_texts(
    texts: dict[int, str | None], percent: int = 75
) -> dict[int, str | None]:
    """Deduplicate by brute force, comparing each line to all earlier ones by exact Jaccard similarity."""
    inverted_index, set_sizes = defaultdict(list), []

    def should_keep(line: str) -> bool:
        words = set(split_words(line))
        overlaps = np.zeros(len(set_sizes), int)
        for word in words:
            overlaps[inverted_index[word]] += 1
            inverted_index[word].append(len(set_sizes))
        unions = np.array(set_sizes) + len(words) - overlaps
        set_sizes.append(len(words))
        return not (words and (100 * overlaps >= percent * unions).any())

    sorted_docs = sorted(texts.items())
    return {
        doc_id: text and "\n".join(filter(should_keep, text.split("\n")))
        for doc_id, text in sorted_docs
    }


@pytest.mark.parametrize(
    ("percent", "n_waves", "bucket_postings"),
    [(75, 3, 100_000), (75, 2, 8), (50, 1, 100_000), (100, 1, 100_000)],
)
def test_deduplication_matches_brute_force(
    session, monkeypatch, percent, n_waves, bucket_postings
):
    monkeypatch.setattr(line_index, "BUCKET_POSTINGS", bucket_postings)
    rng, lines = random.Random(percent), [
        "",
        " ",
        "a b c",
        "c\tb a a\r",
        "a b c d",
        "A B C",
    ]
    for n_words in (2, 4, 7, 12, 30, 70, 140, 220, 500):
        base_line = generate_text(rng, n_words)
        lines += [
            apply_random_edits(rng, base_line, rng.randint(0, 1 + n_words // 2))
            for _ in range(40)
        ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)),
    ]
    deduped_df = drop_similar_lines(
        table(session, make_documents(texts)), percent, n_waves
    )
    assert collect_as_map(
        deduped_df, "doc_id", "text"
    ) == compute_expected_deduplicated_texts(dict(enumerate(texts)), percent)


def test_matches_hand_computed_examples(session):
    many_lines = "\n".join(f"line{i}" for i in range(60_000))
    long_line = " ".join(f"word{i}" for i in range(60_000))
    cases = [
        (1, "a b c\n\na b c d\n\nb c d\na b x y", "a b c\n\n\na b x y", 6, 2),
        (2, "own line\nc b a", "own line", 2, 1),
        (2, "own line\nc b a", "own line", 2, 1),
        (None, "own line\nunnamed", "unnamed", 2, 1),
        (3, None, None, 0, 0),
        (4, "", "", 1, 0),
        (5, "a b c", "", 1, 1),
        (6, f"{many_lines}\nline7", many_lines, 60_001, 1),
        (6, f"{long_line}\n{long_line[9000:]}", long_line, 2, 1),
    ]
    rows = [make_document(doc_id, text, None, None) for doc_id, text, *_ in cases]
    deduped_df = drop_similar_lines(
        table(session, rows, ["line", "staying", "n_lines"])
    )
    extra_columns = {"line": "extra", "staying": "extra"}
    expected = [
        row | extra_columns | {"text": text, "n_lines": n_lines, "n_removed": n_removed}
        for row, (_, _, text, n_lines, n_removed) in zip(rows, cases, strict=True)
    ]
    assert_same_rows(collect_rows(deduped_df), expected)


def test_candidate_pair_count_is_linear_for_large_near_duplicate_cluster(
    session, monkeypatch
):
    rng = random.Random(1)
    pair_counts = []
    original_verify = line_dedup._verify
    base_line = generate_text(rng, 80)

    def spy_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verify", spy_verify)
    docs_df = table(
        session,
        make_documents(apply_random_edits(rng, base_line, 3) for _ in range(2000)),
    )
    texts = collect_as_map(drop_similar_lines(docs_df), "doc_id", "text")
    assert [doc_id for doc_id, text in texts.items() if text] == [0]
    assert sum(pair_counts) < 3 * 2000


def test_sorts_tokens_only_once_for_exact_duplicate_lines(session, monkeypatch):
    line_counts = []
    original_describe_lines = line_dedup.describe_lines

    def spy_describe_lines(hashed_df, percent):
        line_counts.append(hashed_df.count())
        return original_describe_lines(hashed_df, percent)

    monkeypatch.setattr(line_dedup, "describe_lines", spy_describe_lines)
    texts = [f"own{i}\nthe same footer\n \nthe same footer" for i in range(50)]
    deduped_df = drop_similar_lines(table(session, make_documents(texts)))
    expected = ["own0\nthe same footer\n ", *(f"own{i}\n " for i in range(1, 50))]
    assert collect_as_map(deduped_df, "doc_id", "text") == dict(enumerate(expected))
    assert line_counts == [51]


def test_runs_without_python_workers(session, python_is_refused):
    texts = ["a b c d\nown line", "d c b a\na b c\nother line", "own line"]
    deduped_df = store(drop_similar_lines(table(session, make_documents(texts))))
    assert collect_as_map(deduped_df, "doc_id", "text") == {
        0: texts[0],
        1: "other line",
        2: "",
    }


def test_hash_collisions_do_not_merge_distinct_words(session):
    words_df = session.range(400_000).selectExpr("md5(string(id)) AS word")
    hash_groups_df = words_df.selectExpr(
        "collect_list(word) OVER (PARTITION BY hash(word)) AS words"
    )
    word_a, word_b = hash_groups_df.filter("size(words) = 2").first().words
    texts = [word_a, word_b, f"{word_a} {word_b} a", f"{word_a} {word_b} a b"]
    deduped_df = drop_similar_lines(table(session, make_documents(texts)))
    assert collect_as_map(deduped_df, "doc_id", "text") == dict(
        enumerate([*texts[:3], ""])
    )


def test_null_and_blank_documents_are_unchanged(session):
    texts = [None, "", " \t\n\n\r"]
    deduped_df = drop_similar_lines(table(session, make_documents(texts)))
    assert collect_as_map(deduped_df, "doc_id", "text") == dict(enumerate(texts))


def test_handles_empty_input(session):
    assert collect_rows(drop_similar_lines(table(session, []))) == []


def test_job_matches_brute_force_on_supplied_documents(
    session, supplied, supplied_docs
):
    rows = collect_rows(deduplicated_lines(session, supplied))
    expected = compute_expected_deduplicated_texts(
        {doc_id: row["text"] for doc_id, row in supplied_docs.items()}
    )
    assert {row["doc_id"]: row["text"] for row in rows} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
