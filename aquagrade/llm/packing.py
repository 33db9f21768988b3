"""Bin packing of tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. Pieces of equal length are interchangeable, so the
packing is planned from the length histogram alone (see `configurations`). Spark then assigns row
numbers within each length, and each piece looks up its slot in the plan by its row number.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from aquagrade.llm.cached_tokenizers import CachedTokenizer
from aquagrade.llm.configurations import Configuration, pack_histogram
from aquagrade.llm.frames import pack_row, unpack_row
from aquagrade.llm.texts import map_texts, run_offsets, struct_array, to_binary
from aquagrade.operators.ordered import add_row_number
from aquagrade.operators.relational import aggregate, with_sql_columns

# The capacity bounds the size of the histogram and the plan, both of which are held on the driver.
MAX_CAPACITY = 2**15
ID_TYPE = np.dtype("<u4")

_SLOT_DTYPE = np.dtype(
    [(name, "<i8") for name in ("length", "times", "n_bins", "sequence", "offset")]
)


def split_into_pieces(
    docs: DataFrame, tokenizer: CachedTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id` and split the ids into pieces, one row per piece.

    Every piece except a document's last has `capacity` ids. The `text` column is replaced by the
    zero-based index `piece`, its `start` and `length` in tokens, and its `ids` packed as ID_TYPE.
    A null or empty text yields only `end_id`.
    """
    _check_capacity(capacity)

    def encode(texts: pa.Array) -> pa.Array:
        ids, lengths = tokenizer.encode(texts)
        return to_binary(
            np.insert(ids.astype(ID_TYPE), np.cumsum(lengths), end_id), lengths + 1
        )

    id_bytes = ID_TYPE.itemsize
    tokenized = pack_row(docs, ids=map_texts(docs.sparkSession, encode, "binary"))
    starts = f"sequence(0L, length(ids) DIV {id_bytes} - 1, {capacity}L)"
    pieces = tokenized.selectExpr(
        "row", "ids", f"posexplode({starts}) AS (piece, start)"
    )
    pieces = with_sql_columns(
        pieces,
        ids=f"substring(ids, int({id_bytes} * start + 1), {id_bytes * capacity})",
    )
    pieces = with_sql_columns(pieces, length=f"length(ids) DIV {id_bytes}")
    return unpack_row(pieces, "piece", "start", "length", "ids").drop("text")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row the `sequence_id` and `offset` at which its `length` tokens are placed.

    Both start at 0 and leave no gaps, and each sequence holds its longest pieces first. Rows of
    equal length are assigned slots in order of their row hash, and duplicate rows each get their
    own slot. Both columns are null for rows whose length is null or outside 1 to `capacity`.
    """
    _check_capacity(capacity)
    rows = pack_row(pieces, length=col("length").cast("long"))
    rows = with_sql_columns(
        rows, length=f"if(length BETWEEN 1 AND {capacity}, length, 0)"
    )
    rows = add_row_number(
        with_sql_columns(rows, draw="xxhash64(to_json(row))"),
        ["length"],
        ["draw"],
        "turn",
    )

    counts = aggregate(rows.filter("length > 0"), ["length"], n="count(*)").toArrow()
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[counts["length"].to_numpy()] = counts["n"].to_numpy()
    broadcast_slots = pieces.sparkSession.sparkContext.broadcast(
        _build_slot_table(pack_histogram(histogram))
    )

    def assign_slots(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        slot_table = broadcast_slots.value
        lengths = lengths.to_numpy()
        entry_starts = run_offsets(slot_table["times"] * slot_table["n_bins"])
        slot_indices = (run_offsets(histogram)[lengths] + row_numbers.to_numpy() - 1)[
            lengths > 0
        ]
        entry_indices = np.searchsorted(entry_starts, slot_indices, "right") - 1
        entries = slot_table[entry_indices]
        bins_before, pieces_before = np.divmod(
            slot_indices - entry_starts[entry_indices], entries["times"]
        )
        slots = struct_array(
            sequence_id=entries["sequence"] + bins_before,
            offset=entries["offset"] + pieces_before * entries["length"],
        )
        return slots.take(pa.array(np.cumsum(lengths > 0) - 1, mask=lengths == 0))

    slot_udf = arrow_udf(
        assign_slots, "sequence_id long, offset long"
    ).asNondeterministic()
    assigned = rows.withColumn("seat", slot_udf("length", "turn")).select(
        "row", "seat.*"
    )
    return unpack_row(assigned, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed pieces by `sequence_id` into concatenated `ids`, with `doc_ids` and `offsets`.

    A sequence has no more pieces than tokens, so each group is small.
    """
    pieces = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    sequences = aggregate(
        packed.filter("sequence_id IS NOT NULL"), ["sequence_id"], pieces=pieces
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _check_capacity(capacity: int) -> None:
    if not 0 < capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be from 1 to {MAX_CAPACITY}")


def _build_slot_table(bin_counts: Counter[Configuration]) -> np.ndarray:
    """Build the slot lookup table, sorted by piece length.

    Each entry describes `n_bins` consecutive sequences, beginning at `sequence`, that each hold
    `times` pieces of that `length` starting at `offset`.
    """
    entries, sequence_id = [], 0
    for configuration, n_bins in bin_counts.items():
        offset = 0
        for length, n_pieces in configuration:
            entries.append((length, n_pieces, n_bins, sequence_id, offset))
            offset += length * n_pieces
        sequence_id += n_bins
    return np.array(sorted(entries), _SLOT_DTYPE)
