"""Byte-level BPE encoding and decoding.

Each task collects the distinct words in a block of documents and encodes them together. An inverted
index tracks the positions of each mergeable token pair, merges are applied in rank order, and only
the pairs adjacent to a merge are reindexed. No shuffle is needed, and the ids do not depend on how
the corpus is split into blocks.

Rows are processed independently, so duplicate rows are preserved. Null and empty texts produce no
tokens. Special-token strings are encoded as ordinary text.
"""

import base64
import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from aquagrade.llm.frames import with_struct_fields
from aquagrade.llm.texts import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    list_array,
    map_texts,
    run_offsets,
    run_starts,
    struct_array,
)

# The published pre-tokenization pattern. Merges never cross the word boundaries it defines.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each block repeats the work for common words and merges, so a batch should normally fit in one.
_BLOCK_BYTES = 3 * BATCH_BYTES // 2
_PAIRS_PER_CHUNK = 2**17
_NONE = -1


class Vocabulary:
    """A BPE vocabulary in which a token's rank is both its id and its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

        vocab_size = len(self.tokens)
        merges = {
            ranks[token[:split]] * vocab_size + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        merges[vocab_size * vocab_size] = _NONE
        self._pairs = np.array(sorted(merges))
        self._merged = np.array(
            [merges[pair] for pair in self._pairs.tolist()], np.int32
        )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        with open(path, "rb") as rank_file:
            fields = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in fields}, pattern
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair cannot be merged."""
        pairs = left.astype(np.int64) * len(self.tokens) + right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `token_ids` column with the BPE encoding of each text."""
    ids = map_texts(
        docs.sparkSession,
        lambda texts: _encode(texts, vocabulary),
        "array<int>",
        _BLOCK_BYTES,
    )
    return docs.withColumn("token_ids", ids)


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the bytes that `token_ids` decodes to.

    The value is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    limit_arrow_batch_size(df.sparkSession)

    def decode(token_ids: pa.Array) -> pa.Array:
        return _decode(token_ids, vocabulary)

    return df.withColumn("decoded", arrow_udf(decode, "binary")("token_ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine `encode_texts` and `decode_tokens` to use one Python worker per task, not two."""

    def round_trip(texts: pa.Array) -> pa.StructArray:
        token_ids = _encode(texts, vocabulary)
        return struct_array(token_ids=token_ids, decoded=_decode(token_ids, vocabulary))

    schema = "token_ids array<int>, decoded binary"
    return with_struct_fields(
        docs, map_texts(docs.sparkSession, round_trip, schema, _BLOCK_BYTES)
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    find_words = regex.compile(vocabulary.pattern).findall
    words_per_text = [pa.array(find_words(text.as_py()), pa.binary()) for text in texts]
    text_offsets = run_offsets(np.array([len(words) for words in words_per_text]))
    words = (
        pa.chunked_array(words_per_text, pa.binary())
        .combine_chunks()
        .dictionary_encode()
    )
    del words_per_text

    # A word in the vocabulary maps directly to its token, even if merges would not produce it.
    vocab_ids = pc.index_in(words.dictionary, vocabulary.tokens)
    direct_ids = vocab_ids.drop_null()
    merged_ids = _BpeMerger(
        words.dictionary.filter(vocab_ids.is_null()), vocabulary
    ).run()
    encodings = pa.concat_arrays(
        [merged_ids, list_array(np.ones(len(direct_ids), int), direct_ids)]
    )
    encoding_indices = np.argsort(
        pc.sort_indices(vocab_ids.is_valid()).to_numpy()
    ).astype(np.int32)

    ids_per_word = encodings.take(encoding_indices[words.indices.to_numpy()])
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(text_offsets), ids_per_word.values
    )


def _decode(token_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    ids = token_ids.flatten().fill_null(_NONE).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
    decoded = pc.binary_join(
        list_array(lengths, vocabulary.tokens.take(valid_ids)), b""
    )
    return pc.if_else(token_ids.is_valid(), decoded, None)


class _BpeMerger:
    """Applies BPE merges to a batch of words stored as doubly linked lists of tokens.

    Adjacent pairs are indexed by the rank of their merged token. Entries are invalidated lazily:
    `_due` holds the current rank of the pair at each position, which identifies stale entries.
    """

    def __init__(self, words: pa.BinaryArray, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._bounds = run_offsets(pc.binary_length(words).to_numpy())
        all_bytes = b"".join(words.to_numpy(zero_copy_only=False))
        self._token = vocabulary.byte_ids[np.frombuffer(all_bytes, np.uint8)]

        positions = np.arange(len(self._token), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[self._bounds[:-1]] = self._after[self._bounds[1:] - 1] = _NONE
        self._due = np.full_like(positions, _NONE)
        self._index: dict[int, list[np.ndarray]] = {}
        self._pending: list[int] = []
        pair_starts = positions[self._after != _NONE]
        for start in range(0, len(pair_starts), _PAIRS_PER_CHUNK):
            self._file_pairs(pair_starts[start : start + _PAIRS_PER_CHUNK])

    def run(self) -> pa.ListArray:
        """Apply all merges in rank order and return the token ids of each word."""
        while self._pending:
            rank = heapq.heappop(self._pending)
            positions = np.concatenate(self._index.pop(rank))
            positions = np.sort(positions[self._due[positions] == rank])
            if positions.size:
                self._merge(self._without_overlaps(positions), rank)
            if self._pending and self._pending[0] < rank:
                raise ValueError(
                    f"token {self._pending[0]} is ranked before its part {rank}"
                )
        remaining = np.flatnonzero(self._token != _NONE)
        return list_array(
            np.diff(np.searchsorted(remaining, self._bounds)), self._token[remaining]
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run of overlapping pairs (e.g. `aaaa`), from the left."""
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _merge(self, left: np.ndarray, rank: int) -> None:
        right = self._after[left]
        self._token[left] = rank
        self._token[right] = self._due[right] = self._due[left] = _NONE
        self._after[left] = self._after[right]
        pair_starts = left[self._after[left] != _NONE]
        self._before[self._after[pair_starts]] = pair_starts

        preceding = self._before[left]
        preceding[1:][preceding[1:] == left[:-1]] = _NONE
        self._file_pairs(np.concatenate([pair_starts, preceding[preceding != _NONE]]))

    def _file_pairs(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.merged(
            self._token[positions], self._token[self._after[positions]]
        )
        self._due[positions] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = run_starts(ranks)
        bounds = pairwise([*starts.tolist(), len(entries)])
        for rank, (start, end) in zip(ranks[starts].tolist(), bounds, strict=True):
            if rank not in self._index:
                heapq.heappush(self._pending, rank)
            self._index.setdefault(rank, []).append(positions[start:end])
