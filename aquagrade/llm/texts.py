"""Arrow and NumPy utilities for tokenizing and processing text in size-bounded blocks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from aquagrade.llm.frames import text_or_empty
from aquagrade.session import apply_default_settings

BLOCK_BYTES = 2 * 2**20
BATCH_BYTES = 4 * 2**20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]


def valid_text() -> Column:
    """Return the full text, substituting the replacement character for invalid UTF-8 bytes."""
    return make_valid_utf8(text_or_empty())


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session sets its own limit."""
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def map_texts(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `kernel` to `valid_text` in blocks as an Arrow UDF that returns `return_type`."""
    limit_arrow_batch_size(spark)

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        results = []
        for row_slice in iter_blocks(texts, block_bytes):
            results.append(kernel(texts[row_slice]))
            # Arrow's pool would otherwise retain the kernel's memory, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic, or the optimizer may re-evaluate it for each use of its result.
    return arrow_udf(apply_in_blocks, return_type).asNondeterministic()(valid_text())


def iter_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each exceeding `block_bytes` by at most its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    split_points = np.flatnonzero(np.diff(run_offsets(sizes)[:-1] // block_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(run_offsets(lengths), pa.int32()), values)


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialize each consecutive run of values as one byte string."""
    offsets = run_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def from_binary(
    strings: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize byte strings into a flat array of values and the value count per string."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def pack_by_key(keys: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack each run of equal keys into one (`key`, `records`) row, to be shuffled as a unit."""
    starts = run_starts(keys)
    packed_records = to_binary(records, np.diff(starts, append=len(keys)))
    return pa.record_batch(
        {"key": keys[starts].astype(np.int64), "records": packed_records}
    )


def join_runs(strings: pa.LargeBinaryArray, lengths: np.ndarray) -> pa.Array:
    """Concatenate each consecutive run of strings without copying the data."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    buffers = [None, pa.py_buffer(offsets[run_offsets(lengths)]), data]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the exact sum of each consecutive run of integers, or 0 for an empty run."""
    return np.diff(run_offsets(values)[run_offsets(lengths)])


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = run_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def pad_runs(
    values: np.ndarray, lengths: np.ndarray, pad_width: int, fill_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert `pad_width` fill values before, between and after the runs.

    Returns the padded array and the new position of each input value.
    """
    positions = concat_ranges(
        run_offsets(lengths + pad_width)[:-1] + pad_width, lengths
    )
    padded = np.full(
        len(values) + pad_width * (len(lengths) + 1), fill_value, values.dtype
    )
    padded[positions] = values
    return padded, positions


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the equal-length columns starts a new run of values."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 mixer in which every output bit depends on every input bit."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 32)) * _GOLDEN_RATIO
    return hashes ^ (hashes >> 32)


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray | int) -> np.ndarray:
    """Update polynomial sequence hashes with one more element each."""
    return hashes * _GOLDEN_RATIO + next_values


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


class Words(NamedTuple):
    """Dictionary-encoded words of a block of texts, split on ASCII whitespace.

    Attributes:
        distinct: The vocabulary, so that per-word work runs only once for each distinct word.
        codes: Index into `distinct` for each word occurrence.
        owners: Index of the source text for each word occurrence.
        counts: Number of words in each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum one value per word occurrence into a float total for each text."""
        return np.bincount(self.owners, word_values, len(self.counts)).astype(
            np.float64
        )


def split_words(texts: pa.Array) -> Words:
    tokens_per_text = pc.ascii_split_whitespace(texts)
    tokens = tokens_per_text.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens_per_text).to_numpy()[is_word]
    counts = np.bincount(text_indices, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)
