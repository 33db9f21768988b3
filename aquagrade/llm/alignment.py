"""Token alignment between two tokenizers, A and B, applied to the same texts.

A text is split into groups at every byte offset where both tokenizers end a token, and the two
tokens ending there form a link. Many groups are exact matches: one token from each side with
identical bytes. These are detected with a lookup array from A ids to matching B ids, and counted in
dense vectors the size of A's vocabulary. Only the remaining links are shuffled, as id pairs.

When two tokens end at the same offset, one is a suffix of the other. The number of distinct links
is therefore bounded by the byte size of the two vocabularies, regardless of corpus size.
"""

from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from aquagrade.llm.cached_tokenizers import CachedTokenizer
from aquagrade.llm.frames import store, with_struct_fields
from aquagrade.llm.texts import (
    Batches,
    iter_blocks,
    from_binary,
    join_runs,
    limit_arrow_batch_size,
    map_texts,
    run_offsets,
    struct_array,
    sum_runs,
    to_binary,
)
from aquagrade.operators.relational import aggregate
from aquagrade.sources.scratch import scratch_scope

_BLOCK_BYTES = 2**19
_BATCHES_PER_COUNT = 4
_N_VECTOR_SUMS = 32
_ALIGNMENT_METRICS = ("n_a", "n_b", "n_groups", "n_best", "count_sum")
_GROUPS_SQL = """
    transform(array_remove(split(alignment, ';'), ''), one -> struct(
        cast(split(split_part(one, '|', 1), ',') AS array<int>) AS a,
        cast(split(split_part(one, '|', 2), ',') AS array<int>) AS b))"""


class LinkCounts(NamedTuple):
    """Corpus-wide link counts for each pair of token ids.

    Attributes:
        twins: For each A id, the B id with identical bytes, or -1 if there is none.
        with_twin: For each A id, the number of links to that identical B token.
        pairs: All other linked pairs in ascending order, packed as `a_id << 32 | b_id`.
        of_pairs: The link count for each entry in `pairs`.
    """

    twins: np.ndarray
    with_twin: np.ndarray
    pairs: np.ndarray
    of_pairs: np.ndarray

    def as_table(self) -> pa.Table:
        """Return one row per linked pair, with columns `a_id`, `b_id` and `n_links`."""
        matched_ids = np.flatnonzero(self.with_twin)
        return pa.table(
            {
                "a_id": np.concatenate([matched_ids, self.pairs >> 32]),
                "b_id": np.concatenate([self.twins[matched_ids], self.pairs % 2**32]),
                "n_links": np.concatenate([self.with_twin[matched_ids], self.of_pairs]),
            }
        )

    def look_up(self, a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        """Return the link count of each pair, or 0 if it is never linked in the corpus."""
        counts = self.with_twin[a_ids]
        inexact = np.flatnonzero(self.twins[a_ids] != b_ids)
        pair_indices = pc.index_in(
            _pair_keys(a_ids[inexact], b_ids[inexact]), pa.array(self.pairs)
        )
        counts[inexact] = pa.array(self.of_pairs).take(pair_indices).fill_null(0)
        return counts


class _TokenizedBlock(NamedTuple):
    """One tokenizer's output for a block of texts.

    Attributes:
        ids: The concatenated token ids.
        lengths: The number of tokens in each text.
        close: The index in `ids` of the last token of each group.
    """

    ids: np.ndarray
    lengths: np.ndarray
    close: np.ndarray


def tokenize_with_both(
    docs: DataFrame, a: CachedTokenizer, b: CachedTokenizer
) -> DataFrame:
    """Add `a_ids` and `b_ids`, each tokenizer's packed ids for the text with a leading space.

    Both are empty if the text is null or empty, or if either tokenization does not round-trip.
    """

    def encode(texts: pa.Array) -> pa.StructArray:
        prefixed = pc.binary_replace_slice(texts.cast(pa.binary()), 0, 0, " ")
        encodings = [tokenizer.encode(prefixed) for tokenizer in (a, b)]
        is_valid = pc.binary_length(texts).to_numpy() > 0
        for tokenizer, (ids, lengths) in zip((a, b), encodings, strict=True):
            decoded = join_runs(tokenizer.token_bytes.take(ids), lengths)
            is_valid &= pc.equal(decoded, prefixed).to_numpy(zero_copy_only=False)
        a_ids, b_ids = (
            to_binary(ids[is_valid.repeat(n)], n * is_valid) for ids, n in encodings
        )
        return struct_array(a_ids=a_ids, b_ids=b_ids)

    return with_struct_fields(
        docs, map_texts(docs.sparkSession, encode, "a_ids binary, b_ids binary")
    )


def count_links(
    tokenized: DataFrame, a: CachedTokenizer, b: CachedTokenizer
) -> LinkCounts:
    """Count the links in the output of `tokenize_with_both`. Rows are not deduplicated."""
    a_to_b = _match_identical_tokens(a, b)
    schema = pa.schema({"with_twin": pa.binary(), "pair": pa.int64(), "n": pa.int64()})

    def count_partition(batches: Batches) -> Batches:
        exact_counts = np.zeros(len(a_to_b), np.int64)
        for chunk in batched(batches, _BATCHES_PER_COUNT):
            inexact_keys = []
            for block in (
                batch[rows]
                for batch in chunk
                for rows in iter_blocks(batch["a_ids"], _BLOCK_BYTES)
            ):
                sides = _split_into_groups(block["a_ids"], block["b_ids"], a, b)
                a_ids, b_ids = (side.ids[side.close] for side in sides)
                is_exact = a_to_b[a_ids] == b_ids
                exact_counts += np.bincount(a_ids[is_exact], minlength=len(a_to_b))
                inexact_keys.append(_pair_keys(a_ids[~is_exact], b_ids[~is_exact]))
            pairs, counts = np.unique(np.concatenate(inexact_keys), return_counts=True)
            yield pa.record_batch(
                [pa.nulls(len(pairs), pa.binary()), pairs, counts], schema=schema
            )
        yield pa.RecordBatch.from_pylist(
            [{"with_twin": exact_counts.tobytes()}], schema
        )

    def sum_vectors(vectors: pa.Array) -> np.ndarray:
        return from_binary(vectors, np.int64)[0].reshape(-1, len(a_to_b)).sum(axis=0)

    def sum_partition(batches: Batches) -> Batches:
        total = sum(
            (sum_vectors(batch["with_twin"]) for batch in batches),
            np.zeros_like(a_to_b),
        )
        yield pa.record_batch({"with_twin": [total.tobytes()]})

    limit_arrow_batch_size(tokenized.sparkSession)
    with scratch_scope():
        ids = tokenized.select("a_ids", "b_ids")
        partial_counts = store(
            ids.mapInArrow(count_partition, "with_twin binary, pair long, n long")
        )
        pairs = aggregate(
            partial_counts.filter("pair IS NOT NULL"), ["pair"], n="sum(n)"
        ).toArrow()
        vectors = (
            partial_counts.filter("pair IS NULL")
            .select("with_twin")
            .coalesce(_N_VECTOR_SUMS)
        )
        vectors = vectors.mapInArrow(sum_partition, "with_twin binary").toArrow()
    pairs = pairs.sort_by("pair")
    exact_counts = sum_vectors(vectors["with_twin"].combine_chunks())
    return LinkCounts(
        a_to_b, exact_counts, pairs["pair"].to_numpy(), pairs["n"].to_numpy()
    )


def align_tokens(
    tokenized: DataFrame, a: CachedTokenizer, b: CachedTokenizer, counts: LinkCounts
) -> DataFrame:
    """Add the alignment and link frequencies from `counts` to the output of `tokenize_with_both`.

    `groups` lists the `a` and `b` ids of each group, and `alignment` formats them as
    `a1,a2|b1;a3|b2,b3`. `n_a`, `n_b` and `n_groups` count tokens and groups; each group ends in one
    link. `count_sum` is the sum of the link counts, and `n_best` is the number of links with the
    highest count for their B id, including ties. Rows without tokens get zeros and no groups.
    """
    links = counts.as_table()
    max_counts = np.zeros(len(b.token_bytes), np.int64)
    np.maximum.at(max_counts, links["b_id"].to_numpy(), links["n_links"].to_numpy())
    n_ids = max(len(a.token_bytes), len(b.token_bytes))
    labels = [
        f"{token_id}{sep}" for token_id in range(n_ids) for sep in (",", "|", ";", "")
    ]
    labels = pa.array(labels, pa.large_binary())

    def align_block(a_ids: pa.Array, b_ids: pa.Array) -> pa.StructArray:
        left, right = _split_into_groups(a_ids, b_ids, a, b)
        n_groups = np.diff(np.searchsorted(left.close, run_offsets(left.lengths)))
        link_counts = counts.look_up(left.ids[left.close], right.ids[right.close])
        return struct_array(
            n_a=left.lengths,
            n_b=right.lengths,
            n_groups=n_groups,
            n_best=sum_runs(
                link_counts == max_counts[right.ids[right.close]], n_groups
            ),
            count_sum=sum_runs(link_counts, n_groups),
            alignment=_format_alignments(left, right, labels),
        )

    def align_batch(a_ids: pa.Array, b_ids: pa.Array) -> pa.Array:
        blocks = iter_blocks(a_ids, _BLOCK_BYTES)
        return pa.concat_arrays(
            [align_block(a_ids[rows], b_ids[rows]) for rows in blocks]
        )

    limit_arrow_batch_size(tokenized.sparkSession)
    schema = (
        f"{', '.join(f'{name} long' for name in _ALIGNMENT_METRICS)}, alignment string"
    )
    alignment_col = arrow_udf(align_batch, schema).asNondeterministic()(
        "a_ids", "b_ids"
    )
    return with_struct_fields(tokenized, alignment_col).withColumn(
        "groups", expr(_GROUPS_SQL)
    )


def _match_identical_tokens(a: CachedTokenizer, b: CachedTokenizer) -> np.ndarray:
    """Map each A id to the B id with identical bytes, or -1 if there is none.

    If several B ids match, use the last, since byte-fallback tokens precede regular pieces.
    """
    b_id_by_bytes = {
        piece: token_id for token_id, piece in enumerate(b.token_bytes.to_pylist())
    }
    b_id_by_bytes.pop(b"", None)
    return np.array(
        [b_id_by_bytes.get(piece, -1) for piece in a.token_bytes.to_pylist()], np.int64
    )


def _pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _split_into_groups(
    a_ids: pa.Array, b_ids: pa.Array, a: CachedTokenizer, b: CachedTokenizer
) -> tuple[_TokenizedBlock, _TokenizedBlock]:
    """Split both token sequences into groups at their shared token boundaries.

    Both sides decode to the same bytes, so a block can be aligned as one concatenated text.
    """
    left = from_binary(a_ids, a.id_type)
    right = from_binary(b_ids, b.id_type)
    a_ends, b_ends = (
        np.cumsum(pc.binary_length(tokenizer.token_bytes).to_numpy().take(ids))
        for tokenizer, (ids, _) in ((a, left), (b, right))
    )

    def find_shared_ends(ends: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
        is_other_end = np.zeros(ends[-1] + 1 if len(ends) else 0, bool)
        is_other_end[other_ends] = True
        return np.flatnonzero(is_other_end[ends])

    return _TokenizedBlock(*left, find_shared_ends(a_ends, b_ends)), _TokenizedBlock(
        *right, find_shared_ends(b_ends, a_ends)
    )


def _format_alignments(
    left: _TokenizedBlock, right: _TokenizedBlock, labels: pa.Array
) -> pa.Array:
    """Build the alignment string for each text.

    `labels` has four entries per id, suffixed with `,`, `|`, `;` and nothing (end of text).
    """
    a_labels, b_labels = (4 * side.ids.astype(np.int32) for side in (left, right))
    a_labels[left.close] += 1
    b_labels[right.close] += 2
    b_labels[np.cumsum(right.lengths)[right.lengths > 0] - 1] += 1

    group_sizes = np.column_stack(
        [np.diff(side.close, prepend=-1) for side in (left, right)]
    )
    is_b = np.tile([False, True], len(group_sizes)).repeat(group_sizes.ravel())
    interleaved = np.empty(len(is_b), np.int32)
    interleaved[np.flatnonzero(~is_b)], interleaved[np.flatnonzero(is_b)] = (
        a_labels,
        b_labels,
    )
    return join_runs(labels.take(interleaved), left.lengths + right.lengths).view(
        pa.string()
    )
