"""Masked pseudo-likelihood scoring: each token is predicted from its left and right context.

A token is the 64-bit hash of a word, and the network predicts symbols. Every word that reaches a
minimum count gets its own symbol, so the network grows with the vocabulary. Rarer words have too
few contexts to learn from, so they back off to their shape, a hash of the first and last character,
and are predicted within that shape by relative frequency. Counting and training use all documents.

Documents are hash-partitioned into shards of bounded size, one per task. The counts, vocabulary and
weights are distributed tables, and each shard receives only the rows for its own words. Words are
counted and looked up in pages, which are hash partitions of the tokens, as many as there are shards.
Nothing that grows with the corpus is collected or broadcast.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from aquagrade.llm.frames import pack_row, store, unpack_row, text_or_empty
from aquagrade.llm.texts import (
    Batches,
    iter_blocks,
    from_binary,
    hash_strings,
    limit_arrow_batch_size,
    run_offsets,
    concat_ranges,
    split_words,
    to_binary,
    valid_text,
)
from aquagrade.llm.weight_tables import (
    PACKED_SCHEMA,
    average_replicas,
    fetch_rows,
    pack_rows,
    pack_records,
    unpack_rows,
)
from aquagrade.llm.window_network import (
    WindowNetwork,
    count_branch_choices,
    get_required_row_ids,
    untrained_rows,
)
from aquagrade.operators.ordered import add_row_number
from aquagrade.operators.relational import aggregate, with_sql_columns, null_safe_join

SHARD_BYTES = 32 * 2**20
N_SHAPES = 2**11
UNSEEN_COUNT = 0.01

_SHAPE_MASK = N_SHAPES - 1
_WAVE_GROWTH = 8
_ROW_KEY = ["turn", "text_hash"]
_SHARD_SCHEMA = "shard int, turn long, text_hash long, codes binary, words binary"
_WORD_DTYPE = np.dtype([("token", "i8"), ("n", "i8"), ("shard", "i4"), ("code", "i4")])
_LEXICON_ENTRY_DTYPE = np.dtype([("symbol", "i8"), ("code", "i4"), ("log_share", "f4")])


class Corpus(NamedTuple):
    """Documents and their dictionary-encoded words, materialized in shards.

    Attributes:
        texts: The `shard`, row key and packed word `codes` of each distinct row that has words.
        words: Each shard's packed dictionary, with the token and count of every code in order.
    """

    docs: DataFrame
    texts: DataFrame
    words: DataFrame
    shards: range


class Vocabulary(NamedTuple):
    """The unigram statistics and symbol assignments of a corpus.

    Attributes:
        words: Each `token` with its `symbol` if it is frequent, or its count `n` if it is rare.
        shape_symbols: The symbol of each shape.
        shape_totals: The total count of rare words per shape, plus one reserved for unseen words.
        pages: The page ids, enough of them that each page's words fit in one task.
    """

    words: DataFrame
    shape_symbols: np.ndarray
    shape_totals: np.ndarray
    pages: range


class MaskedModel(NamedTuple):
    """A vocabulary and `weights` table, along with the training `corpus` and its `lexicons`."""

    vocabulary: Vocabulary
    weights: DataFrame
    corpus: Corpus
    lexicons: DataFrame


class _Shard(NamedTuple):
    """A shard's `texts`, its slice of the `network`, and the address and log share of each code."""

    texts: pa.RecordBatch
    network: WindowNetwork
    addresses: np.ndarray
    log_shares: np.ndarray


def shard_corpus(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Corpus:
    """Hash-partition rows by id and text into shards of about `shard_bytes`, and tokenize them."""
    limit_arrow_batch_size(docs.sparkSession)
    (n_bytes,) = docs.agg(F.sum(octet_length(text_or_empty()) + 16)).first()
    shards = range((n_bytes or 0) // shard_bytes + 1)
    rows = pack_row(docs, **_row_key(), text=valid_text()).drop("row")
    sharded = _partition_by_key(
        with_sql_columns(rows, shard=f"int(pmod(turn, {len(shards)}))"), "shard", shards
    )
    deduplicated = aggregate(sharded, ["shard", *_ROW_KEY, "text"], copies="count(*)")
    encoded = store(_map_partitions(deduplicated, _encode_shard, _SHARD_SCHEMA))
    texts = encoded.filter("length(codes) > 0").select("shard", *_ROW_KEY, "codes")
    return Corpus(docs, texts, encoded.filter("turn IS NULL").select("words"), shards)


def train_masked_model(
    corpus: Corpus, min_count: int = 20, n_passes: int = 1
) -> MaskedModel:
    """Train on all rows, assigning a symbol to every word that occurs at least `min_count` times.

    Shards are trained in waves, each eight times as large as the last. Every shard in a wave makes
    `n_passes` over its words regardless of its size, and the replicas of each weight row are then
    averaged, weighted by usage count. Rows with the same id and text all contribute to the word
    counts, but are deduplicated for training. If the corpus has no words, the network stays
    untrained.
    """

    def train_shard(shard_inputs: pa.Table) -> Batches:
        texts, network, addresses, _ = _load_shard(shard_inputs)
        codes, lengths = from_binary(texts["codes"], np.int32)
        usage_counts = network.train(
            network.lay_out(addresses.take(codes), lengths), n_passes
        )
        yield pack_rows(network.row_ids, network.rows(), usage_counts, n_pages)

    vocabulary, symbols = _count_words(corpus, min_count)
    n_pages = len(vocabulary.pages)
    lexicons = _build_lexicons(corpus, vocabulary)
    model = MaskedModel(vocabulary, _init_weights(symbols, n_pages), corpus, lexicons)
    wave = corpus.shards[:1]
    while wave:
        replicas = _map_partitions(
            _gather_shard_inputs(corpus, lexicons, model, wave),
            train_shard,
            PACKED_SCHEMA,
        )
        model = model._replace(
            weights=average_replicas(replicas.union(model.weights), n_pages)
        )
        wave = corpus.shards[wave.stop :][: _WAVE_GROWTH * len(wave)]
    return model


def score_pseudo_likelihood(corpus: Corpus, model: MaskedModel) -> DataFrame:
    """Add `n_tokens`, `log_probability` and `pseudo_perplexity` to every row of the corpus.

    The log probability is summed over all tokens, in nats. A text that is null or has no words gets
    zero tokens, a log probability of 0 and a null perplexity.
    """

    def score_shard(shard_inputs: pa.Table) -> Batches:
        texts, network, addresses, log_shares = _load_shard(shard_inputs)
        for block in (texts[rows] for rows in iter_blocks(texts["codes"])):
            codes, lengths = from_binary(block["codes"], np.int32)
            log_probs = network.log_probabilities(
                network.lay_out(addresses.take(codes), lengths)
            )
            text_indices = np.arange(len(block)).repeat(lengths)
            totals = np.bincount(
                text_indices, log_probs + log_shares.take(codes), len(block)
            ).astype(float)
            keys = {name: block[name] for name in _ROW_KEY}
            yield pa.record_batch(
                keys | {"n_tokens": lengths, "log_probability": totals}
            )

    lexicons = (
        model.lexicons
        if corpus is model.corpus
        else _build_lexicons(corpus, model.vocabulary)
    )
    inputs = _gather_shard_inputs(corpus, lexicons, model, corpus.shards)
    schema = "turn long, text_hash long, n_tokens long, log_probability double"
    scores = store(_map_partitions(inputs, score_shard, schema))
    scored = with_sql_columns(
        null_safe_join(pack_row(corpus.docs, **_row_key()), scores, _ROW_KEY),
        n_tokens="nvl(n_tokens, 0)",
        log_probability="nvl(log_probability, 0)",
        pseudo_perplexity="exp(-log_probability / n_tokens)",
    )
    return unpack_row(scored, "n_tokens", "log_probability", "pseudo_perplexity")


def hash_tokens(words: pa.Array) -> np.ndarray:
    """Hash each word to a 64-bit token whose low bits encode the word's shape."""
    first = pc.utf8_slice_codeunits(words, 0, 1)
    last = pc.utf8_slice_codeunits(words, -1)
    end_chars = pc.binary_join_element_wise(
        first, last, pa.scalar("", first.type)
    ).dictionary_encode()
    shapes = (hash_strings(end_chars.dictionary) % N_SHAPES)[
        end_chars.indices.to_numpy()
    ]
    return (hash_strings(words) & ~np.uint64(_SHAPE_MASK) | shapes).view(np.int64)


def _row_key() -> dict[str, Column]:
    """Return the row key columns. They hash both id and text, since ids may be null or duplicated."""
    return {
        "turn": xxhash64("doc_id", text_or_empty()),
        "text_hash": xxhash64(text_or_empty()),
    }


def _partition_by_key(rows: DataFrame, key: str, key_range: range) -> DataFrame:
    in_range = rows.filter(col(key).between(key_range[0], key_range[-1]))
    return in_range.repartitionById(len(key_range), col(key).cast("int"))


def _map_partitions(
    df: DataFrame, func: Callable[[pa.Table], Batches], schema: str
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        if buffered := list(batches):
            yield from func(pa.Table.from_batches(buffered))
        buffered.clear()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _encode_shard(rows: pa.Table) -> Batches:
    """Dictionary-encode one shard, yielding its texts and then its dictionary as _SHARD_SCHEMA rows."""
    encoded_blocks = []
    for batch in rows.to_batches():
        for block in (batch[row_slice] for row_slice in iter_blocks(batch["text"])):
            words = split_words(block["text"])
            counts = np.bincount(words.codes, block["copies"].to_numpy()[words.owners])
            encoded_blocks.append(
                (block, words.codes, words.counts, hash_tokens(words.distinct), counts)
            )
    *_, tokens, counts = zip(*encoded_blocks, strict=True)
    merged = pa.array(np.concatenate(tokens)).dictionary_encode()
    shard_codes = merged.indices.to_numpy()
    offsets = run_offsets([*map(len, tokens)])
    words = np.zeros(len(merged.dictionary), _WORD_DTYPE)
    words["token"], words["n"] = merged.dictionary, np.bincount(
        shard_codes, np.concatenate(counts)
    )
    words["shard"] = rows["shard"][0].as_py()

    for (block, codes, lengths, _, _), offset in zip(
        encoded_blocks, offsets[:-1], strict=True
    ):
        columns = {name: block[name] for name in ("shard", *_ROW_KEY)}
        columns["codes"] = to_binary(shard_codes[offset:].take(codes), lengths)
        yield (
            texts := pa.record_batch(
                columns | {"words": pa.nulls(len(block), pa.binary())}
            )
        )
    yield pa.RecordBatch.from_pylist([{"words": words.tobytes()}], texts.schema)


def _unpack_records(packed: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return from_binary(packed.drop_null().combine_chunks(), dtype)[0]


def _group_words_by_page(corpus: Corpus, pages: range) -> DataFrame:
    def assign_pages(batches: Batches) -> Batches:
        for batch in batches:
            records, n_words = from_binary(batch["words"], _WORD_DTYPE)
            words = records.copy()
            words["code"] = concat_ranges(0, n_words)
            yield pack_records((words["token"] >> 32) % len(pages), words)

    return corpus.words.mapInArrow(assign_pages, PACKED_SCHEMA)


def _count_words(corpus: Corpus, min_count: int) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary and each `symbol` with its count `n`, numbered by descending count."""

    def sum_counts(page: pa.Table) -> Batches:
        words = _unpack_records(page["records"], _WORD_DTYPE)
        tokens, token_indices = np.unique(words["token"], return_inverse=True)
        yield pa.record_batch(
            {"token": tokens, "n": np.bincount(token_indices, words["n"]).astype(int)}
        )

    pages = _partition_by_key(
        _group_words_by_page(corpus, corpus.shards), "key", corpus.shards
    )
    counts = store(_map_partitions(pages, sum_counts, "token long, n long"))
    rare = counts.filter(col("n") < min_count)
    unseen = counts.sparkSession.range(N_SHAPES).selectExpr("id AS token", "1L AS n")
    by_shape = unseen.union(rare.selectExpr(f"token & {_SHAPE_MASK}", "n"))
    shapes = with_sql_columns(
        aggregate(by_shape, ["token"], n="sum(n)"), is_shape="true"
    )
    symbol_counts = with_sql_columns(
        counts.filter(col("n") >= min_count), is_shape="false"
    ).unionByName(shapes)
    ranked = add_row_number(symbol_counts, [], ["-n", "token", "is_shape"], "symbol")
    symbols = store(with_sql_columns(ranked, symbol="symbol - 1"))

    shapes = symbols.filter("is_shape").toArrow().sort_by("token")
    frequent = symbols.filter("NOT is_shape").select("token", "symbol")
    words = frequent.unionByName(rare, allowMissingColumns=True)
    shape_symbols = shapes["symbol"].to_numpy()
    shape_totals = shapes["n"].to_numpy()
    return Vocabulary(words, shape_symbols, shape_totals, corpus.shards), symbols


def _init_weights(symbols: DataFrame, n_pages: int) -> DataFrame:
    def count_branches(batches: Batches) -> Batches:
        for batch in batches:
            row_ids, branch_counts = count_branch_choices(
                batch["symbol"].to_numpy(), batch["n"].to_numpy()
            )
            yield pack_rows(row_ids, branch_counts, 1.0, n_pages)

    return average_replicas(
        symbols.mapInArrow(count_branches, PACKED_SCHEMA), n_pages, untrained_rows
    )


def _build_lexicons(corpus: Corpus, vocabulary: Vocabulary) -> DataFrame:
    """Build each shard's lexicon: packed entries in code order (`meanings`) and required `rows`."""
    shape_symbols = vocabulary.shape_symbols
    log_totals = np.log(vocabulary.shape_totals)

    def look_up_symbols(page: pa.Table) -> Batches:
        words = _unpack_records(page["records"], _WORD_DTYPE)
        matches = page.select(["symbol", "n"]).take(
            pc.index_in(words["token"], page["token"])
        )
        shapes = words["token"] & _SHAPE_MASK
        is_rare = matches["symbol"].is_null()
        log_counts = np.log(
            matches["n"].cast(pa.float64()).fill_null(UNSEEN_COUNT).to_numpy()
        )
        entries = np.empty(len(words), _LEXICON_ENTRY_DTYPE)
        entries["code"] = words["code"]
        entries["symbol"] = np.where(
            is_rare, shape_symbols[shapes], matches["symbol"].fill_null(0)
        )
        entries["log_share"] = np.where(is_rare, log_counts - log_totals[shapes], 0)
        yield pack_records(words["shard"], entries)

    def assemble_lexicon(partition: pa.Table) -> Batches:
        entries = _unpack_records(partition["records"], _LEXICON_ENTRY_DTYPE)
        entries = entries.take(np.argsort(entries["code"]))
        # After sorting, each code equals its index, so zero the field to compress better on disk.
        entries["code"] = 0
        yield pa.record_batch(
            {
                "shard": pa.repeat(partition["key"][0], 1).cast(pa.int32()),
                "meanings": [entries.tobytes()],
                "rows": [get_required_row_ids(entries["symbol"])],
            }
        )

    pages = max(corpus.shards, vocabulary.pages, key=len)
    keyed_vocab = with_sql_columns(
        vocabulary.words, key=f"pmod(token >> 32, {len(pages)})"
    )
    lookup_inputs = _group_words_by_page(corpus, pages).unionByName(
        keyed_vocab, allowMissingColumns=True
    )
    resolved = _map_partitions(
        _partition_by_key(lookup_inputs, "key", pages), look_up_symbols, PACKED_SCHEMA
    )
    schema = "shard int, meanings binary, rows array<long>"
    return store(
        _map_partitions(
            _partition_by_key(resolved, "key", corpus.shards), assemble_lexicon, schema
        )
    )


def _gather_shard_inputs(
    corpus: Corpus, lexicons: DataFrame, model: MaskedModel, shards: range
) -> DataFrame:
    """Co-locate the texts, lexicon and weight rows of each of `shards` in its own partition."""
    requests = lexicons.filter(col("shard").between(shards[0], shards[-1]))
    weights = fetch_rows(model.weights, len(model.vocabulary.pages), requests)
    weights = weights.selectExpr("int(key) AS shard", "records AS weights")
    inputs = corpus.texts.unionByName(lexicons.drop("rows"), allowMissingColumns=True)
    return _partition_by_key(
        inputs.unionByName(weights, allowMissingColumns=True), "shard", shards
    )


def _load_shard(shard_inputs: pa.Table) -> _Shard:
    texts = (
        shard_inputs.select([*_ROW_KEY, "codes"])
        .drop_null()
        .sort_by("turn")
        .combine_chunks()
    )
    rows = unpack_rows(shard_inputs["weights"].drop_null().combine_chunks())
    network = WindowNetwork(rows["id"].copy(), rows["weights"])
    lexicon = _unpack_records(shard_inputs["meanings"], _LEXICON_ENTRY_DTYPE)
    addresses = network.addresses(lexicon["symbol"])
    log_shares = lexicon["log_share"].copy()
    return _Shard(texts.to_batches()[0], network, addresses, log_shares)
