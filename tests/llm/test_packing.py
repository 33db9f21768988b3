import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aquagrade.llm import cached_tokenizers, configurations
from aquagrade.llm.cached_tokenizers import CachedTokenizer
from aquagrade.llm.configurations import total_length, pack_histogram, pack_best_fit
from aquagrade.llm.jobs import PACKING_TOKENIZER, packed_pieces, tokenizer_file
from aquagrade.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents,
    generate_text,
    table,
)


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))


def compute_expected_chunks(text: str | None, capacity: int) -> list[bytes]:
    ids = np.array(
        [*library().encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )
    return [
        ids[start : start + capacity].tobytes()
        for start in range(0, len(ids), capacity)
    ]


def validate_and_count_sequences(rows: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def make_length_histogram(capacity: int, counts: dict[int, int]) -> np.ndarray:
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def validate_and_count_bins(demand: np.ndarray) -> int:
    """Pack the histogram, assert that the bins match the demand exactly, and return the bin count."""
    bins = pack_histogram(demand)
    packed_counts = np.zeros_like(demand)
    for configuration, n_bins in bins.items():
        assert 0 < total_length(configuration) < len(demand)
        for length, count in configuration:
            packed_counts[length] += n_bins * count
    assert (packed_counts == demand).all()
    return bins.total()


def test_knapsack_matches_naive_dynamic_programming():
    rng = np.random.default_rng(0)
    prices = np.arange(61) * rng.uniform(0.8, 1.2, 61) * (rng.random(61) < 0.3)
    expected = [0.0]
    for capacity in range(1, 61):
        expected.append(
            max(
                prices[length] + expected[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
    solution = configurations.solve_knapsack(prices)
    assert np.allclose(solution.value, expected)
    remaining_capacity = np.arange(61) - solution.length * solution.times
    assert np.allclose(
        solution.times * prices[solution.length] + solution.value[remaining_capacity],
        expected,
    )


def test_linear_program_finds_optimum_where_best_fit_is_suboptimal():
    demand = make_length_histogram(100, {51: 600, 27: 600, 26: 600, 23: 1200})
    assert pack_best_fit(Counter(), demand.tolist(), 100).total() == 1100
    assert sum(configurations.solve_relaxation(demand).values()) == pytest.approx(
        900, rel=0.01
    )
    assert validate_and_count_bins(demand) == 900


@pytest.mark.parametrize("seed", range(20))
def test_packs_small_histograms_within_one_bin_of_optimum(seed):
    lengths = random.Random(seed).choices(range(1, 21), k=9)

    @cache
    def find_min_bins(index: int, free_space: tuple[int, ...]) -> int:
        if index == len(lengths):
            return len(free_space)
        options = [
            (*free_space[:i], *free_space[i + 1 :], space)
            for i, space in enumerate((*free_space, 20))
        ]
        next_states = [
            (*other_bins, space - lengths[index]) for *other_bins, space in options
        ]
        return min(
            find_min_bins(index + 1, tuple(sorted(state)))
            for state in next_states
            if state[-1] >= 0
        )

    assert (
        validate_and_count_bins(make_length_histogram(20, Counter(lengths)))
        <= find_min_bins(0, ()) + 1
    )


def test_packs_billions_of_pieces_with_minimal_padding():
    lengths = np.random.default_rng(1).lognormal(4, 0.8, 20_000).astype(int) % 512 + 1
    demand = np.bincount(lengths, minlength=513) * 1_000_003
    demand[1] = demand.sum() // 2
    assert validate_and_count_bins(demand) < 1.002 * (demand @ np.arange(513)) / 512


def test_edge_case_rows_and_long_text_round_trip_through_sequences(session):
    tokenizer = CachedTokenizer.from_json(session, tokenizer_file(PACKING_TOKENIZER))
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, "a<|endoftext|>"]
    texts.append(generate_text(random.Random(0), 50_000))
    rows = [*make_documents(texts), *[make_document(None, "twice", None, None)] * 2]
    docs_df = table(session, rows, ["ids", "length", "offset", "row", "turn"])
    packed_df = pack_pieces(split_into_pieces(docs_df, tokenizer, 64, 1), 64)

    pieces = collect_rows(packed_df)
    expected = [
        (row["doc_id"], piece_index, 64 * piece_index, len(ids) // 4, ids, "extra")
        for row in rows
        for piece_index, ids in enumerate(compute_expected_chunks(row["text"], 64))
    ]
    columns = ("doc_id", "piece", "start", "length", "ids", "turn")
    assert Counter(tuple(row[name] for name in columns) for row in pieces) == Counter(
        expected
    )

    sequences = {
        row["sequence_id"]: row for row in collect_rows(assemble_sequences(packed_df))
    }
    assert len(sequences) == validate_and_count_sequences(pieces, 64)
    for row in pieces:
        sequence = sequences[row["sequence_id"]]
        assert sequence["ids"][4 * row["offset"] :].startswith(row["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(row["offset"])]
            == row["doc_id"]
        )


def test_skewed_length_packs_identically_with_and_without_splitting(
    session, splitting_spark
):
    lengths = [3] * 700 + random.Random(2).choices(range(1, 33), k=700)
    packings = [
        collect_rows(
            pack_pieces(
                spark.createDataFrame(enumerate(lengths), "id long, length int"), 32
            )
        )
        for spark in (session, splitting_spark)
    ]
    assert_same_rows(*packings)
    assert validate_and_count_sequences(packings[0], 32) == validate_and_count_bins(
        make_length_histogram(32, Counter(lengths))
    )


def test_handles_invalid_lengths_and_empty_input(session):
    pieces_df = session.createDataFrame([(None,), (0,), (-2,), (9,)], "length long")
    assignments = [
        (row["sequence_id"], row["offset"])
        for row in collect_rows(pack_pieces(pieces_df, 8))
    ]
    assert assignments == [(None, None)] * 4
    assert collect_rows(pack_pieces(pieces_df.limit(0), 8)) == []


def test_job_packs_supplied_documents_into_fewest_sequences(
    session, supplied, supplied_docs
):
    rows = collect_rows(packed_pieces(session, supplied))
    assert sorted(tuple(row.values())[:5] for row in rows) == [
        (doc_id, piece_index, 4096 * piece_index, len(ids) // 4, zlib.crc32(ids))
        for doc_id, row in sorted(supplied_docs.items())
        for piece_index, ids in enumerate(compute_expected_chunks(row["text"], 4096))
    ]
    assert validate_and_count_sequences(rows, 4096) == -(
        -sum(row["length"] for row in rows) // 4096
    )


def test_cache_misses_are_batched_and_encoded_only_once(session):
    path = tokenizer_file(PACKING_TOKENIZER)
    recorded_texts = []

    def spy_encode(texts):
        recorded_texts.extend(texts)
        return [library().encode(text, add_special_tokens=False).ids for text in texts]

    tokenizer = CachedTokenizer.from_json(session, path, cache_bytes=200_000)
    tokenizer._load = lambda _: spy_encode
    text = " ".join(f"Word{i}," for i in range(3000)) + " \x7f a\x7fb "
    expected = library().encode(text, add_special_tokens=False).ids
    for max_texts in (150, 0):
        recorded_texts.clear()
        assert tokenizer.encode(pa.array([text]))[0].tolist() == expected
        assert len(recorded_texts) <= max_texts


@pytest.mark.parametrize("cache_bytes", [0, 100, 10_000])
def test_hash_collisions_do_not_affect_token_ids(session, monkeypatch, cache_bytes):
    monkeypatch.setattr(
        cached_tokenizers, "hash_strings", lambda words: np.zeros(len(words), "u8")
    )
    path = tokenizer_file(PACKING_TOKENIZER)
    tokenizer = CachedTokenizer.from_json(session, path, cache_bytes=cache_bytes)
    for text in ("one two three", "", "three two one four", "one two three"):
        expected = library().encode(text, add_special_tokens=False).ids
        assert tokenizer.encode(pa.array([text]))[0].tolist() == expected
