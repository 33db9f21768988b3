"""Word-level language identification with a linear-chain conditional random field (CRF).

Labels exist only at the document level, so code-switched training data is synthesized by splicing
runs of words from different documents. A word's features are its affixes, its character n-grams and
its language in the lexicon. The transition weights model how likely the language is to switch.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, get, lit

from aquagrade.llm.crf import ChainModel, Sequences, forward_backward
from aquagrade.llm.crf_training import BATCH_SCHEMA, pack_batch, train_crf
from aquagrade.llm.frames import store, deterministic_uniform, with_struct_fields
from aquagrade.llm.texts import (
    BLOCK_BYTES,
    Batches,
    Words,
    iter_blocks,
    extend_hashes,
    limit_arrow_batch_size,
    list_array,
    map_texts,
    run_offsets,
    concat_ranges,
    run_starts,
    split_words,
    struct_array,
    valid_text,
)
from aquagrade.operators.relational import aggregate
from aquagrade.sources.scratch import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_LEXICON_BYTES = 256 * 2**20

_FEATURE_BITS = 18
_LONGEST_NGRAM = 3
_LONGEST_AFFIX = 4
_LEXICON_MIN_COUNT = 3
_MEAN_RUN_WORDS = 30
_RUNS_PER_SEQUENCE = 3
_BYTES_PER_TASK = 2**20


class Lexicon(NamedTuple):
    """Normalized words, each with the index of the language where it is relatively most common."""

    spellings: pa.Array
    languages: np.ndarray


class LanguageTagger(NamedTuple):
    languages: list[str]
    lexicon: Lexicon
    chain: ChainModel


def train_language_tagger(
    docs: DataFrame, sample_size: int = 2000, tolerance: float = 1e-3
) -> LanguageTagger:
    """Train on rows with both `text` and `lang`, until a step improves by less than `tolerance`.

    Training uses the full text of about `sample_size` documents, stratified equally by language.
    Sampling is deterministic and independent of row order, and duplicate rows count once. At most
    MAX_LANGUAGES languages are supported.
    """
    labelled = docs.filter("lang IS NOT NULL AND text != ''").select(
        "doc_id", "text", "lang"
    )
    lang_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    lang_counts = lang_counts or {UNDETERMINED: 0}

    def featurize(batches: Batches) -> Batches:
        for words, labels in _iter_labelled_words(batches):
            spliced, labels = _synthesize_code_switching(words, labels)
            yield pack_batch(_extract_features(spliced, lexicon)[0], labels)

    limit_arrow_batch_size(docs.sparkSession)
    with scratch_scope():
        sample = _draw_sample(labelled, lang_counts, sample_size)
        lexicon = _build_lexicon(sample)
        training_batches = store(sample.mapInArrow(featurize, BATCH_SCHEMA))
        chain = train_crf(
            training_batches, len(lang_counts), 2**_FEATURE_BITS, tolerance
        )
    return LanguageTagger(list(lang_counts), lexicon, chain)


def tag_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` to each row, based only on its text.

    `spans` are the runs of words with the same most probable language. `lang_pred` is the language
    with the highest expected fraction of the letters, with ties broken by name, and `score` is that
    fraction. A text that is null or has no letters gets `und`, 0 and no spans, as does every text
    if the training set was empty.
    """
    schema = (
        "lang_pred string, score double, "
        "spans array<struct<lang: string, first_word: long, n_words: long>>"
    )
    # Inference memory grows with words x languages, so use smaller blocks for more languages.
    block_bytes = 4 * BLOCK_BYTES // max(len(tagger.languages), 4)
    tags = map_texts(
        docs.sparkSession, lambda texts: _tag_texts(texts, tagger), schema, block_bytes
    )
    return with_struct_fields(docs, tags)


def _draw_sample(
    labelled: DataFrame, lang_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Return a stratified sample of `text` and `label`, shuffled into bounded-size partitions."""
    label = array_position(lit(list(lang_counts)), col("lang")).cast("int") - 1
    sample_key = deterministic_uniform("doc_id", "text") * get(
        lit(list(lang_counts.values())), label
    )
    selected = labelled.filter(sample_key < sample_size / len(lang_counts)).select(
        F.hash("doc_id", "text").alias("turn"),
        label.alias("label"),
        valid_text().alias("text"),
    )
    sample = store(selected.distinct())
    n_tasks = (
        sample.selectExpr("sum(octet_length(text))").first()[0] or 0
    ) // _BYTES_PER_TASK + 1
    return sample.repartitionById(n_tasks, col("turn")).sortWithinPartitions(
        *sample.columns
    )


def _iter_labelled_words(batches: Batches) -> Iterator[tuple[Words, np.ndarray]]:
    """Yield the words of each non-empty block, with a label for every word occurrence."""
    for block in (
        batch[rows] for batch in batches for rows in iter_blocks(batch["text"])
    ):
        if len((words := split_words(block["text"])).codes):
            yield words, block["label"].to_numpy()[words.owners]


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")


def _build_lexicon(sample: DataFrame) -> Lexicon:
    def count_words(batches: Batches) -> Batches:
        for words, labels in _iter_labelled_words(batches):
            packed_keys, n = np.unique(
                words.codes.astype(int) << 32 | labels, return_counts=True
            )
            spellings = _normalize_words(words.distinct).take(packed_keys >> 32)
            yield pa.record_batch(
                {"spelling": spellings, "label": packed_keys % 2**32, "n": n}
            )

    counts = sample.mapInArrow(count_words, "spelling string, label long, n long")
    counts = store(aggregate(counts, ["spelling", "label"], n="sum(n)"))
    totals = broadcast(aggregate(counts, ["label"], total="sum(n)"))
    frequent = counts.filter(f"spelling != '' AND n >= {_LEXICON_MIN_COUNT}").join(
        totals, "label"
    )
    entries = store(
        aggregate(frequent, ["spelling"], label="max_by(label, (n / total, -label))")
    )
    if entries.selectExpr(
        f"sum(octet_length(spelling) + 12) > {MAX_LEXICON_BYTES}"
    ).first()[0]:
        raise ValueError(
            "the lexicon of this sample is too large; choose a smaller sample_size"
        )
    entries = entries.toArrow()
    return Lexicon(
        entries["spelling"].combine_chunks(),
        entries["label"].to_numpy().view(np.uint64),
    )


def _synthesize_code_switching(
    words: Words, labels: np.ndarray
) -> tuple[Words, np.ndarray]:
    """Build code-switched sequences by splitting the texts into random runs and shuffling them."""
    rng = np.random.default_rng(0)
    segment_ids = np.cumsum(rng.random(len(labels)) < 1 / _MEAN_RUN_WORDS)
    starts = run_starts(words.owners, segment_ids)
    run_order = rng.permutation(len(starts))
    lengths = np.diff(starts, append=len(labels))[run_order]
    indices = concat_ranges(starts[run_order], lengths)
    sequence_ids = np.repeat(np.arange(len(run_order)) // _RUNS_PER_SEQUENCE, lengths)
    return (
        Words(
            words.distinct,
            words.codes[indices],
            sequence_ids,
            np.bincount(sequence_ids),
        ),
        labels[indices],
    )


def _extract_features(words: Words, lexicon: Lexicon) -> tuple[Sequences, np.ndarray]:
    """Return the word sequences with hashed features, and each distinct word's letter count."""
    spellings = _normalize_words(words.distinct)
    lengths = pc.utf8_length(spellings).to_numpy()
    padded_text = (
        "".join(spellings.to_numpy(zero_copy_only=False)) + " " * _LONGEST_AFFIX
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    offsets = run_offsets(lengths)
    char_to_word = np.repeat(np.arange(len(lengths)), lengths)
    chars_left = offsets[1:][char_to_word] - np.arange(len(char_to_word))

    feature_words, features = [], []

    def add_feature_group(word_indices: np.ndarray, hashes: np.ndarray) -> None:
        salted_hashes = extend_hashes(extend_hashes(hashes, len(features)), 0)
        feature_words.append(word_indices)
        features.append((salted_hashes >> (64 - _FEATURE_BITS)).view(np.int64))

    lexicon_idx = pc.index_in(spellings, lexicon.spellings).fill_null(-1).to_numpy()
    add_feature_group(
        np.flatnonzero(lexicon_idx >= 0),
        lexicon.languages[lexicon_idx[lexicon_idx >= 0]],
    )
    ngram_hashes = np.zeros(len(char_to_word), np.uint64)
    for size in range(1, _LONGEST_AFFIX + 1):
        ngram_hashes = extend_hashes(
            ngram_hashes, code_points[size - 1 : size - 1 + len(char_to_word)]
        )
        long_enough = np.flatnonzero(lengths >= size)
        add_feature_group(long_enough, ngram_hashes[offsets[long_enough]])
        add_feature_group(long_enough, ngram_hashes[offsets[long_enough + 1] - size])
        if size <= _LONGEST_NGRAM:
            add_feature_group(
                char_to_word[chars_left >= size], ngram_hashes[chars_left >= size]
            )

    entries = np.concatenate(feature_words), np.concatenate(features)
    return Sequences(words.counts, words.codes, len(lengths), *entries), lengths


def _tag_texts(texts: pa.Array, tagger: LanguageTagger) -> pa.StructArray:
    is_taggable = pc.match_substring_regex(texts, r"\pL")
    is_taggable = pc.and_(is_taggable, tagger.languages != [UNDETERMINED])
    words = split_words(pc.if_else(is_taggable, texts, ""))
    sequences, letter_counts = _extract_features(words, tagger.lexicon)
    scores = tagger.chain.scores(sequences)
    marginals = forward_backward(
        scores, words.counts, tagger.chain.transitions
    ).marginals

    lang_names, letter_counts = (
        pa.array(tagger.languages, pa.string()),
        letter_counts[words.codes],
    )
    expected_letters = np.column_stack(
        [words.total(letter_counts * probs) for probs in marginals.T]
    )
    word_labels = marginals.argmax(axis=1)
    starts = run_starts(words.owners, word_labels)
    text_indices = words.owners[starts]
    spans = struct_array(
        lang=lang_names.take(word_labels[starts]),
        first_word=starts - run_offsets(words.counts)[text_indices],
        n_words=np.diff(starts, append=len(word_labels)),
    )
    return struct_array(
        lang_pred=pc.if_else(
            is_taggable, lang_names.take(expected_letters.argmax(axis=1)), UNDETERMINED
        ),
        score=expected_letters.max(axis=1)
        / np.maximum(expected_letters.sum(axis=1), 1e-9),
        spans=list_array(np.bincount(text_indices, minlength=len(texts)), spans),
    )
