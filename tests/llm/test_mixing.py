import math
import struct
from collections import Counter
from functools import reduce
from itertools import count, product

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from aquagrade.llm.jobs import source_mixture
from aquagrade.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from tests.comparing import collect_as_map, collect_rows
from tests.llm.corpus import make_document, table


def reference_poisson_quantile(probability: float, mean: float) -> int:
    if mean == 0:
        return 0
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        if cdf >= probability:
            return k


def make_skewed_source_docs() -> list[dict]:
    sources = ["hot"] * 6000 + ["small"] * 1500 + [None] * 500
    return [
        make_document(doc_id, "x" * 10, source=source)
        for doc_id, source in enumerate(sources)
    ]


def test_poisson_quantile_inverts_cdf(session):
    cases = list(
        product(
            [1e-9, 0.01, 0.37, 0.5, 0.93, 0.999999], [0.0, 1e-6, 0.4, 1.0, 33.3, 2e4]
        )
    )
    df = session.createDataFrame(cases, "p double, mean double")
    for row in collect_rows(
        df.withColumn("k", poisson_quantile(col("p"), col("mean")))
    ):
        assert row["k"] == reference_poisson_quantile(row["p"], row["mean"])


def test_poisson_sampling_matches_source_weights(session):
    docs_df = table(session, make_skewed_source_docs())
    weights = {"hot": 1, "small": 2, None: 1, "absent": 9}
    rates = collect_as_map(
        repetition_rates(docs_df, weights, epochs=1.5), "source", "rate"
    )
    assert rates == pytest.approx({"hot": 0.5, "small": 4.0, None: 6.0})

    rows = collect_rows(mix_sources(docs_df, weights, epochs=1.5))
    source_counts = Counter(row["source"] for row in rows)
    assert source_counts == pytest.approx(
        {"hot": 3000, "small": 6000, None: 3000}, rel=0.06
    )
    copy_counts = Counter(row["doc_id"] for row in rows)
    assert np.var(
        [copy_counts[doc_id] for doc_id in range(6000, 7500)]
    ) == pytest.approx(4, rel=0.15)
    assert sorted((row["doc_id"], row["copy_no"]) for row in rows) == [
        (doc_id, i + 1)
        for doc_id in sorted(copy_counts)
        for i in range(copy_counts[doc_id])
    ]


def test_sampled_copies_and_order_match_reference(session):
    def spark_hash(*parts: bytes) -> int:
        return reduce(lambda seed, part: xxh64_intdigest(part, seed), parts, 42)

    def hash_to_uniform(*parts: bytes) -> float:
        return ((spark_hash(*parts) >> 12) + 0.5) / 2**52

    rows = [
        make_document(n, "x" * (n % 9), source="large" if n % 10 else "small")
        for n in range(300)
    ]
    rows += [row | {"lang": "tied"} for row in rows[:40]]
    bytes_by_source = Counter(row["source"] for row in rows for _ in row["text"])
    expected = []
    for row in rows:
        weight = bytes_by_source[row["source"]] ** 0.5 / sum(
            size**0.5 for size in bytes_by_source.values()
        )
        rate = weight * bytes_by_source.total() / bytes_by_source[row["source"]]
        hash_inputs = (
            struct.pack("<i", 7),
            struct.pack("<q", row["doc_id"]),
            row["text"].encode(),
        )
        doc_hash = struct.pack("<Q", spark_hash(*hash_inputs))
        copy_numbers = range(
            1, reference_poisson_quantile(hash_to_uniform(doc_hash), rate) + 1
        )
        expected += [
            (hash_to_uniform(doc_hash, struct.pack("<q", n)), row["doc_id"], n)
            for n in copy_numbers
        ]

    mixed_rows = collect_rows(mix_sources(table(session, rows), seed=7))
    actual = [(row["shuffle_key"], row["doc_id"], row["copy_no"]) for row in mixed_rows]
    assert actual == sorted(expected)


def test_shuffle_order_is_global_and_depends_only_on_seed(session):
    docs_df = table(session, make_skewed_source_docs())
    rows = collect_rows(mix_sources(docs_df))
    shuffle_keys = [row["shuffle_key"] for row in rows]
    assert shuffle_keys == sorted(shuffle_keys)
    assert abs(np.corrcoef(shuffle_keys, [row["doc_id"] for row in rows])[0, 1]) < 0.05
    assert collect_rows(mix_sources(docs_df.repartition(7))) == rows
    assert collect_rows(mix_sources(docs_df, seed=1)) != rows


def test_upsamples_tiny_source_thousands_of_times(session):
    docs_df = table(
        session,
        [make_document(0, "x" * 3_000_000), make_document(1, "y" * 600, source="tiny")],
    )
    rows = collect_rows(mix_sources(docs_df, {"tiny": 1}))
    assert {row["doc_id"] for row in rows} == {1}
    assert sorted(row["copy_no"] for row in rows) == list(range(1, len(rows) + 1))
    assert len(rows) == pytest.approx(5001, rel=0.05)


def test_handles_edge_case_rows(session):
    rows = [make_document(None, "abc", None, None)] * 2
    rows += [make_document(1, None, source=None), make_document(2, "", source="bare")]
    mixed_rows = collect_rows(
        mix_sources(table(session, rows, ["rate", "copies", "copy_no"]), epochs=20)
    )
    assert {row["doc_id"] for row in mixed_rows} == {None, 1}
    assert set(
        Counter(row["copy_no"] for row in mixed_rows if row["doc_id"] is None).values()
    ) == {2}
    assert {(row["rate"], row["copies"]) for row in mixed_rows} == {("extra", "extra")}


def test_handles_empty_inputs_and_rejects_negative_weights(session):
    assert collect_rows(mix_sources(table(session, []))) == []
    assert (
        collect_rows(mix_sources(table(session, [make_document(1, "text")]), {})) == []
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(table(session, []), {"web": -1})


def test_job_mixes_supplied_documents_without_python_workers(
    session, supplied, supplied_docs, python_is_refused
):
    rows = collect_rows(source_mixture(session, supplied))
    assert all(row.items() >= supplied_docs[row["doc_id"]].items() for row in rows)
    assert len(rows) == pytest.approx(len(supplied_docs), rel=0.15)
