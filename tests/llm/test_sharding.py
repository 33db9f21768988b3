import heapq
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

from aquagrade.llm.jobs import balanced_shards
from aquagrade.llm.sharding import assign_shards, distribute_equal_groups, write_shards
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_document, make_documents, table


def compute_expected_shard_assignments(
    sizes: list[int], n_shards: int
) -> dict[int, list[int]]:
    heap = [(0, shard) for shard in range(n_shards)]
    sizes_by_shard = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        load, shard = heapq.heappop(heap)
        heapq.heappush(heap, (load + size, shard))
        sizes_by_shard[shard].append(size)
    return sizes_by_shard


def assert_shard_assignments(rows: list[dict], key_fn, n_shards: int) -> None:
    """Assert that slots are gapless, groups contiguous and shards match the greedy reference."""
    groups = defaultdict(list)
    slots_by_shard = defaultdict(list)
    sizes_by_shard = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    for members in groups.values():
        (shard,) = {row["shard"] for row in members}
        group_slots = [row["slot"] for row in members]
        assert max(group_slots) - min(group_slots) + 1 == len(members)
        sizes_by_shard[shard].append(sum(max(row["size"] or 0, 0) for row in members))
    expected = compute_expected_shard_assignments(
        [size for sizes in sizes_by_shard.values() for size in sizes], n_shards
    )
    assert {
        shard: sorted(sizes, reverse=True) for shard, sizes in sizes_by_shard.items()
    } == expected


def test_bulk_assignment_matches_sequential_assignment():
    rng = random.Random(0)
    for _ in range(300):
        n_shards = rng.randint(1, 9)
        counts_by_size = {
            rng.randint(0, 60): rng.choice([1, 2, 10, 150]) for _ in range(6)
        }
        heap = [(0, shard) for shard in range(n_shards)]
        sizes_by_shard = defaultdict(list)
        for size in sorted(counts_by_size, reverse=True):
            for shard, count in distribute_equal_groups(
                heap, size, counts_by_size[size]
            ).items():
                sizes_by_shard[shard] += [size] * count
        assert sizes_by_shard == compute_expected_shard_assignments(
            list(Counter(counts_by_size).elements()), n_shards
        )


def test_handles_skewed_groups_tied_sizes_and_edge_case_rows(either_spark):
    rng = random.Random(1)
    rows = [(n, "hot", 3) for n in range(1500)] + [
        (n, f"tied{n}", 7) for n in range(6000)
    ]
    rows += [(n, f"g{rng.randrange(80)}", rng.randint(1, 900)) for n in range(200)]
    rows += [(None, None, 5), (None, None, 5), (1, None, None), (2, "free", -4)]
    df = either_spark.createDataFrame(rows, "id long, group_key string, size long")
    df = df.withColumns({"shard": lit("old"), "load": lit("extra")})
    sharded_rows = collect_rows(
        assign_shards(df, 5, col("size"), col("group_key"), col("id"))
    )
    assert Counter(
        (row["id"], row["group_key"], row["size"]) for row in sharded_rows
    ) == Counter(rows)
    assert {row["load"] for row in sharded_rows} == {"extra"}
    assert_shard_assignments(sharded_rows, lambda row: row["group_key"], 5)


@pytest.mark.parametrize("corpus", ["supplied", "awkward", "empty"])
def test_documents_are_sharded_by_bytes(session, supplied_docs, tmp_path, corpus):
    texts = {
        "supplied": [row["text"] for row in supplied_docs.values()],
        "awkward": [*EDGE_CASE_TEXTS, "one", "x" * 3_000_000],
        "empty": [],
    }[corpus]
    table(session, make_documents(texts), ["size"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_rows(balanced_shards(session, str(tmp_path)))
    encoded_texts = [(text or "").encode() for text in texts]
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"], row["law"], row["grown_shard"])
        for row in rows
    ) == [
        (n, len(encoded) + 8, zlib.crc32(encoded), "bytes", None)
        for n, encoded in enumerate(encoded_texts)
    ]
    assert_shard_assignments(rows, lambda row: encoded_texts[row["doc_id"]], 24)


def test_writes_shards_in_slot_order_after_interrupted_write(session, tmp_path):
    docs = table(
        session, [make_document(doc_id, "x" * (doc_id % 17)) for doc_id in range(90)]
    )
    sharded_df = assign_shards(docs, 3, length("text"), col("text"), col("doc_id"))
    # Simulate the partial output left by an interrupted write.
    (tmp_path / "v000001/shard=0").mkdir(parents=True)
    output_dir = Path(write_shards(sharded_df, str(tmp_path)))
    slots_per_shard = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"]
        ]
        for shard_dir in output_dir.glob("shard=*")
    ]
    assert (len(slots_per_shard), sum(map(len, slots_per_shard))) == (3, 90)
    assert all(
        [slot.as_py() for slot in slots] == list(range(len(slots)))
        for slots in slots_per_shard
    )
    assert not any(
        Path(write_shards(sharded_df.limit(0), str(tmp_path))).glob("shard=*")
    )


def test_rows_with_same_group_and_sort_key_get_consecutive_slots(session):
    df = session.range(12).selectExpr("id", "id % 3 AS rank")
    sharded_rows = collect_rows(
        assign_shards(df, 2, lit(1), lit("one group"), col("rank"))
    )
    assert sorted((row["slot"], row["rank"]) for row in sharded_rows) == [
        (n, n // 4) for n in range(12)
    ]
