"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor and scores just below one of its positives.

Rows and anchors are hash-partitioned by id into blocks of bounded size, and every anchor block is
cogrouped with every row block, so frequent labels or vectors do not cause skew. Within a block
pair, binary quantisation gives guaranteed lower and upper bounds on each score. Only rows that can
still reach the top k are rescored with integer arithmetic, so the result is exact. The first pass
finds the positives, and the second finds the negatives in the score band below each positive.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from aquagrade.llm.bit_codes import code_type, encode, random_rotation, score_intervals
from aquagrade.llm.frames import store
from aquagrade.llm.texts import from_binary, limit_arrow_batch_size, to_binary
from aquagrade.operators.relational import aggregate, with_sql_columns

MAX_DIMENSIONS = 4096
BLOCK_COMPONENTS = 2**19
BLOCK_ANCHORS = 2048

# Inner products cannot overflow int64 if squared norms stay below this limit.
_MAX_SQUARED_LENGTH = 2.0**62
_HIT_COLUMNS = ("anchor_id", "band", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining each anchor's positives and negatives.

    Attributes:
        n_positives: Number of top-scoring rows with the anchor's label, excluding the anchor.
        n_negatives: Number of top-scoring rows with a different label to select per positive,
            among those scoring between `min_percent` and `max_percent` of the positive's score.
        scale: Quantisation factor; a component x becomes the integer floor(scale * x).
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError("n_positives, n_negatives and scale must be at least 1")

    def band_below(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive (min, max) score range for a positive's negatives."""
        min_score = -(-self.min_percent * positive_score // 100)
        return min_score, self.max_percent * positive_score // 100


class _Index(NamedTuple):
    """Materialised `rows` with `vec_id`, `label`, `is_anchor`, integer `vector` and its `code`."""

    rows: DataFrame
    rotation: Broadcast
    n_row_blocks: int
    n_anchor_blocks: int


_ScoreBandsFn = Callable[[dict], list[tuple[float, float]]]


def mine_hard_negatives(
    embeddings_df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    block_components: int = BLOCK_COMPONENTS,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """Mine triplets from rows of `vec_id`, `embedding` and `label`, scored by inner product.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and
    `negative_score`. Ties are broken by the smaller id. A positive that scores below 0 has no
    negatives. A row is dropped if its id, label, vector or any component is null, if a component
    is not finite, or if its scores could overflow 64 bits. Rows are deduplicated by id, keeping
    the smallest (label, vector). Shorter vectors are zero-padded.
    """
    index = _build_index(
        embeddings_df, is_anchor, config, block_components, block_anchors
    )
    anchors_df = index.rows.filter("is_anchor").selectExpr(
        "vec_id AS anchor_id", "label AS anchor_label", "vector AS query"
    )
    pos_df = _search(
        index, anchors_df, True, lambda _: [(-math.inf, math.inf)], config.n_positives
    )
    pos_df = store(pos_df)

    def get_negative_bands(anchor: dict) -> list[tuple[int, int]]:
        return [config.band_below(score) for score in anchor["scores"]]

    scores_df = aggregate(
        pos_df, ["anchor_id"], scores="sort_array(collect_list(score), false)"
    )
    scored_anchors_df = anchors_df.join(scores_df, "anchor_id")
    neg_df = _search(
        index, scored_anchors_df, False, get_negative_bands, config.n_negatives
    )
    pos_by_band_df = pos_df.selectExpr(
        "anchor_id",
        "rank - 1 AS band",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    return neg_df.join(pos_by_band_df, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _prepare_embeddings(
    embeddings_df: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    df = embeddings_df.select(
        col("vec_id").cast("long"),
        "label",
        expr(f"transform(embedding, x -> {scale} * double(x))").alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    # Also rejects null components (the sum is null) and NaN (Spark orders it above every number).
    is_valid = (
        f"aggregate(vector, 0D, (total, x) -> total + x * x) < {_MAX_SQUARED_LENGTH}D"
    )
    df = df.filter(f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_valid}")
    return with_sql_columns(df, vector="transform(vector, x -> floor(x))")


def _build_index(
    embeddings_df: DataFrame,
    is_anchor: Column,
    config: MiningConfig,
    block_components: int,
    block_anchors: int,
) -> _Index:
    spark = embeddings_df.sparkSession
    valid_df = _prepare_embeddings(embeddings_df, is_anchor, config.scale)
    stats_df = valid_df.selectExpr(
        "count(*)", "count_if(is_anchor)", "greatest(max(size(vector)), 1)"
    )
    n_rows, n_anchors, n_dimensions = stats_df.first()
    if n_dimensions > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have {MAX_DIMENSIONS} components at most")
    rotation = spark.sparkContext.broadcast(random_rotation(n_dimensions))

    def encode_vectors(vectors: pa.Array) -> pa.Array:
        return to_binary(
            encode(_to_matrix(vectors), rotation.value), np.ones(len(vectors), int)
        )

    limit_arrow_batch_size(spark)
    rows_df = aggregate(
        valid_df, ["vec_id"], row="min(struct(label, vector, is_anchor))"
    )
    padded_expr = f"concat(vector, array_repeat(0L, {n_dimensions} - size(vector)))"
    rows_df = with_sql_columns(rows_df.select("vec_id", "row.*"), vector=padded_expr)
    rows_df = store(
        rows_df.withColumn("code", arrow_udf(encode_vectors, "binary")("vector"))
    )
    n_row_blocks = n_rows * n_dimensions // block_components + 1
    return _Index(rows_df, rotation, n_row_blocks, n_anchors // block_anchors + 1)


def _search(
    index: _Index,
    anchors_df: DataFrame,
    same_label: bool,
    get_bands: _ScoreBandsFn,
    k: int,
) -> DataFrame:
    """Return the top `k` rows per `anchor_id` and score `band`, as `vec_id`, `score` and `rank`."""
    rotation = index.rotation

    def search_block_pair(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
        if len(rows):
            hits += _search_block(
                anchors, rows, rotation.value, same_label, get_bands, k
            )
        return pa.table(list(np.hstack(hits)), _HIT_COLUMNS)

    def explode_blocks(n_blocks: int) -> str:
        return f"explode(sequence(0L, {n_blocks - 1}L))"

    def hash_to_block(key: str, n_blocks: int) -> str:
        return f"pmod(xxhash64({key}), {n_blocks})"

    anchor_blocks_df = with_sql_columns(
        anchors_df,
        anchor_block=hash_to_block("anchor_id", index.n_anchor_blocks),
        row_block=explode_blocks(index.n_row_blocks),
    )
    row_blocks_df = with_sql_columns(
        index.rows,
        anchor_block=explode_blocks(index.n_anchor_blocks),
        row_block=hash_to_block("vec_id", index.n_row_blocks),
    )
    block_keys = ("anchor_block", "row_block")
    cogrouped = anchor_blocks_df.groupBy(*block_keys).cogroup(
        row_blocks_df.groupBy(*block_keys)
    )
    hits_df = cogrouped.applyInArrow(
        search_block_pair, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY anchor_id, band ORDER BY score DESC, vec_id)"
    )
    return with_sql_columns(hits_df, rank=rank_expr).filter(f"rank <= {k}")


def _search_block(
    anchors: pa.Table,
    rows: pa.Table,
    rotation: np.ndarray,
    same_label: bool,
    get_bands: _ScoreBandsFn,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield the _HIT_COLUMNS values of this block's top `k` rows for each anchor and band."""
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["vector"].combine_chunks())
    codes, _ = from_binary(rows["code"].combine_chunks(), code_type(len(rotation)))
    labels = rows["label"].to_numpy()
    for anchor in anchors.to_pylist():
        query, bands = np.array(anchor["query"]), get_bands(anchor)
        eligible = ((labels == anchor["anchor_label"]) == same_label) & (
            ids != anchor["anchor_id"]
        )
        eligible = np.flatnonzero(eligible)
        lower, upper = score_intervals(codes[eligible], query, rotation)
        candidates = [top_k_candidate_mask(lower, upper, *band, k) for band in bands]
        candidates = eligible[np.any(candidates, axis=0)]
        scores = vectors.take(candidates, axis=0) @ query
        for band, (min_score, max_score) in enumerate(bands):
            in_band = np.flatnonzero((scores >= min_score) & (scores <= max_score))
            top_k = in_band[
                np.lexsort((ids[candidates[in_band]], -scores[in_band]))[:k]
            ]
            hits = anchor["anchor_id"], band, ids[candidates[top_k]], scores[top_k]
            yield np.stack(np.broadcast_arrays(*hits))


def top_k_candidate_mask(
    lower: np.ndarray, upper: np.ndarray, min_score: float, max_score: float, k: int
) -> np.ndarray:
    """Select intervals that overlap the band and are not dominated by `k` fully inside it."""
    in_band_lower = lower[(lower >= min_score) & (upper <= max_score)]
    if len(in_band_lower) >= k:
        min_score = np.partition(in_band_lower, -k)[-k]
    return (upper >= min_score) & (lower <= max_score)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
