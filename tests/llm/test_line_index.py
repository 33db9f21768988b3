import random

import numpy as np
from pyspark.sql.functions import col, collect_list, expr, lit

from aquagrade.llm import line_index, line_tokens
from aquagrade.llm.texts import from_binary, to_binary


def test_sliced_ragged_array_round_trips_through_binary():
    packed = to_binary(np.arange(6, dtype=np.uint32), np.array([1, 0, 3, 2]))
    values, lengths = from_binary(packed[1:3], np.uint32)
    assert (values.tolist(), lengths.tolist()) == ([1, 2, 3], [0, 3])


def test_word_hashes_are_equal_iff_bytes_are_equal(session):
    rng = random.Random(1)
    # Draw random bytes from a tiny alphabet so that many words differ only in one byte or in length.
    random_bytes = bytes(
        rng.choices(b"a\0\xff \t\n\x0b\x0c\r", [40, 10, 2, 1, 1, 1, 1, 1, 1], k=200_000)
    )
    texts = [
        random_bytes,
        b"",
        b"12345678abcdefgh abcdefgh12345678",
        b"x" * 100_000,
        b"x" * 100_001,
    ]
    binary_df = session.createDataFrame(
        list(enumerate(texts)), "doc_id long, text binary"
    )
    hashed_df = line_tokens.hash_words(
        binary_df.selectExpr("doc_id", "0 variant", "string(text) text")
    )
    hashes = [
        word_hash
        for line in hashed_df.orderBy("doc_id", "line_no").collect()
        for word_hash in line.words
    ]
    lines = [line for text in texts for line in text.split(b"\n")]
    words = [word for line in lines for word in dict.fromkeys(line.split())]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_sorts_tokens_by_frequency_level_then_full_hash(session):
    texts_df = session.createDataFrame(
        [(0, 0, "3 1 2 3 2\n1 1")], ["doc_id", "variant", "text"]
    )
    hash_to_digit_sql = (
        "word -> int(array_position(array(hash('1'), hash('2'), hash('3')), word))"
    )
    lines_df = line_tokens.hash_words(texts_df)
    lines_df = lines_df.withColumn(
        "words", expr(f"transform(words, {hash_to_digit_sql})")
    )
    level_stride = 2**line_tokens._HASH_BITS
    sorted_df = line_tokens._sort_tokens_by_frequency(
        lines_df, lit([0, 5 * level_stride, 0, 0])
    ).orderBy("line_no")
    words = [
        [token % level_stride for token in line.tokens] for line in sorted_df.collect()
    ]
    assert words == [[2, 3, 1], [1]]


def test_only_large_near_duplicate_clusters_are_paired_before_join(session):
    large_cluster = [f"a b c d e f g h i j k l m n o p own{i}" for i in range(30)]
    small_cluster = ["q r s t", "t s r q"]
    texts_df = session.createDataFrame(
        list(enumerate([*large_cluster, *small_cluster])), ["doc_id", "text"]
    )
    hashed_df = line_tokens.hash_words(texts_df.withColumn("variant", lit(0)))
    lines_df = line_tokens.describe_lines(hashed_df, 75).withColumn(
        "line_id", col("doc_id")
    )
    pairs = (
        line_index.likely_pairs(lines_df, 75).select("line_id", "other_id").collect()
    )
    assert sorted(map(tuple, pairs)) == [(line_id, 0) for line_id in range(1, 30)]


def test_splitting_skewed_posting_list_covers_each_pair_exactly_once(session):
    postings_df = session.range(1200).selectExpr(
        "id AS line_id", "7 AS token", "0 AS band"
    )
    grids_df = session.createDataFrame([(7, 3, 12)], "token int, height int, width int")
    probes_by_cell, postings_by_cell = (
        dict(side_df.groupBy("cell").agg(collect_list("line_id")).collect())
        for side_df in line_index._deal_to_cells(
            postings_df.filter("line_id < 300"), postings_df, grids_df
        )
    )
    assert (
        probes_by_cell.keys() == postings_by_cell.keys()
        and len(postings_by_cell) == 3 * 12
    )

    pair_counts = np.zeros((1200, 1200), int)
    for cell, line_ids in postings_by_cell.items():
        assert len(set(line_ids)) == len(line_ids) and len(
            set(probes_by_cell[cell])
        ) == len(probes_by_cell[cell])
        assert len(line_ids) + len(probes_by_cell[cell]) < 250
        pair_counts[np.ix_(probes_by_cell[cell], line_ids)] += 1
    assert (pair_counts[:300] == 1).all()
