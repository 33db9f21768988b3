"""Wrappers for pretrained tokenizers that encode each distinct word once and cache the result.

Texts are split before each space or newline that follows a non-whitespace character. Common
tokenizers have no tokens that span such a boundary, which is checked with a probe text on load.
Each Python worker caches the token ids of the words it has seen, up to a size limit in bytes.

In the `tokenizers` library, the per-text overhead exceeds the cost of encoding a word, so uncached
words are concatenated into longer texts, with a separator after each word.
"""

import os
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from aquagrade.llm.texts import (
    from_binary,
    hash_strings,
    join_runs,
    run_offsets,
    concat_ranges,
    to_binary,
)

CACHE_BYTES = 128 * 2**20

_BYTES_PER_ENTRY = 28
_TEXTS_PER_CALL = 64
_WORDS_PER_TEXT = 32
_MARKER = b"\x7f"
_SEPARATOR = b" " + _MARKER
_PROBE_TEXT = " It's of the  first\tline. \n\nOf the\nsecond, 12 é  　 漢 ;\r\n "

Encode = Callable[[Sequence[str]], list[list[int]]]


class CachedTokenizer:
    """A tokenizer for use in Spark tasks. Its file is broadcast, so executors need no local copy.

    Attributes:
        token_bytes: The decoded bytes of each token id; empty for special tokens.
        id_type: The little-endian dtype of token ids: uint16 if they all fit, otherwise uint32.
    """

    def __init__(
        self,
        spark: SparkSession,
        definition: bytes,
        load: Callable[[bytes], Encode],
        token_bytes: list[bytes],
        cache_bytes: int,
        joins_words: bool = False,
    ) -> None:
        words, _ = _split_into_words(pa.array([_PROBE_TEXT]))
        probes = [
            _SEPARATOR.decode(),
            _PROBE_TEXT,
            *words.cast(pa.string()).to_pylist(),
        ]
        separator_ids, text_ids, *ids_per_word = load(definition)(probes)
        if text_ids != list(chain.from_iterable(ids_per_word)):
            raise ValueError("this tokenizer does not encode a text word by word")
        self.token_bytes = pa.array(token_bytes, pa.large_binary())
        self.id_type = np.dtype("<u2" if len(token_bytes) <= 2**16 else "<u4")
        self._load, self._cache_bytes = load, cache_bytes
        has_marker = separator_ids and _MARKER in token_bytes[separator_ids[-1]]
        self._separator = separator_ids if joins_words and has_marker else None
        # Workers reuse broadcast values across tasks, so a cache stored here outlives each task.
        self._state = spark.sparkContext.broadcast({"file": definition})

    @classmethod
    def from_json(
        cls,
        spark: SparkSession,
        path: str,
        specials_are_text: bool = False,
        cache_bytes: int = CACHE_BYTES,
    ) -> "CachedTokenizer":
        """Load a byte-level tokenizer from a `tokenizers` JSON file."""
        definition = Path(path).read_bytes()
        tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        specials = tokenizer.get_added_tokens_decoder()
        alphabet = _byte_level_alphabet()
        token_bytes = [
            (
                b""
                if token in specials
                else bytes(map(alphabet.get, tokenizer.id_to_token(token)))
            )
            for token in range(tokenizer.get_vocab_size())
        ]
        load = partial(_load_json, specials_are_text=specials_are_text)
        return cls(spark, definition, load, token_bytes, cache_bytes, joins_words=True)

    @classmethod
    def from_sentencepiece(
        cls, spark: SparkSession, path: str, cache_bytes: int = CACHE_BYTES
    ) -> "CachedTokenizer":
        """Load a `sentencepiece` model. Texts are encoded without its dummy prefix space."""
        definition = Path(path).read_bytes()
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=definition)

        def decode_token(token: int) -> bytes:
            piece = tokenizer.id_to_piece(token)
            if tokenizer.is_byte(token):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            is_special = tokenizer.is_control(token) or tokenizer.is_unknown(token)
            return b"" if is_special else piece.replace("▁", " ").encode()

        token_bytes = [decode_token(token) for token in range(tokenizer.vocab_size())]
        return cls(spark, definition, _load_sentencepiece, token_bytes, cache_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        state = self._state.value
        if "encode" not in state:
            state |= {
                "encode": self._load(state["file"]),
                "cache": _WordCache(self._cache_bytes),
            }
        words, n_words = _split_into_words(texts)
        dict_array = words.dictionary_encode()
        packed_ids = state["cache"].look_up(dict_array.dictionary, self._encode_words)
        return from_binary(
            join_runs(packed_ids.take(dict_array.indices), n_words), self.id_type
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, packed into one binary value per word."""
        if self._separator is None:
            return to_binary(*self._call_library(words))
        # The first or last word of a text may merge with an adjacent separator.
        _, n_parts = _split_into_words(
            pc.binary_join_element_wise(_SEPARATOR, _SEPARATOR, words)
        )
        unjoinable = (n_parts != 3) | pc.match_substring(words, _MARKER).to_numpy(False)
        unjoined_ids = to_binary(*self._call_library(words.filter(unjoinable)))
        return _interleave(
            unjoinable, unjoined_ids, self._encode_joined(words.filter(~unjoinable))
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        delimited = pc.binary_join_element_wise(words, _SEPARATOR, b"").cast(
            pa.large_binary()
        )
        n_words = np.diff(np.arange(0, len(words), _WORDS_PER_TEXT), append=len(words))
        ids, _ = self._call_library(join_runs(delimited, n_words))
        spans = np.diff(np.flatnonzero(ids == self._separator[-1]), prepend=-1)
        lengths = spans - len(self._separator)
        return to_binary(ids[concat_ranges(run_offsets(spans)[:-1], lengths)], lengths)

    def _call_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._state.value["encode"]
        ids = [np.empty(0, self.id_type)]
        lengths = []
        for batch in batched(texts.cast(pa.string()).to_numpy(False), _TEXTS_PER_CALL):
            encoded = encode(batch)
            ids.append(np.fromiter(chain.from_iterable(encoded), self.id_type))
            lengths += map(len, encoded)
        return np.concatenate(ids), np.array(lengths, np.int64)


class _WordCache:
    """A word-to-token-ids cache backed by flat arrays, which are faster and smaller than a dict."""

    def __init__(self, max_bytes: int) -> None:
        self._free_bytes = max_bytes
        # The empty word is a sentinel with the maximum hash, so binary search stays in bounds.
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct words, calling `encode` for cache misses.

        Words are looked up by hash, then compared byte by byte to rule out collisions.
        """
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        entries = np.empty(len(words), np.int32)
        entries[order] = self._entries[np.searchsorted(self._hashes, hashes[order])]
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(False)
        new_words = words.filter(is_miss)
        new_ids = encode(new_words).cast(pa.large_binary())
        self._remember(new_words.cast(pa.large_binary()), new_ids, hashes[is_miss])
        return _interleave(is_miss, new_ids, self._ids.take(entries[~is_miss]))

    def _remember(self, words: pa.Array, ids: pa.Array, hashes: np.ndarray) -> None:
        """Cache the words that fit. Nothing is evicted, as frequent words tend to appear early."""
        sizes = (
            sum(pc.binary_length(arr).to_numpy() for arr in (words, ids))
            + _BYTES_PER_ENTRY
        )
        n_to_cache = np.searchsorted(np.cumsum(sizes), self._free_bytes, "right")
        if n_to_cache == 0:
            return
        self._free_bytes -= sizes[:n_to_cache].sum()
        order = np.argsort(hashes[:n_to_cache])
        positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._entries = np.insert(self._entries, positions, len(self._words) + order)
        self._words = pa.concat_arrays([self._words, words[:n_to_cache]])
        self._ids = pa.concat_arrays([self._ids, ids[:n_to_cache]])


def _interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays, taking the next value of `first` where `is_first`, else of `second`."""
    indices = (
        np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including their leading whitespace, and the word count of each text."""
    data, lengths = from_binary(texts, np.uint8)
    text_offsets = run_offsets(lengths)
    delimiters = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(delimiters - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 or E3.
    is_boundary = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[delimiters[is_boundary]] = is_word_start[text_offsets] = True
    offsets = np.flatnonzero(is_word_start)
    return to_binary(data, np.diff(offsets)), np.diff(
        np.searchsorted(offsets, text_offsets)
    )


def _load_json(definition: bytes, specials_are_text: bool) -> Encode:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = specials_are_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return lambda texts: [encoding.ids for encoding in encode(texts)]


def _load_sentencepiece(definition: bytes) -> Encode:
    """Build an encoder that drops the dummy prefix by prepending a newline and skipping its ids."""
    model = sentencepiece.SentencePieceProcessor(model_proto=definition, num_threads=1)
    n_prefix = len(model.encode("\n"))
    return lambda texts: [
        ids[n_prefix:] for ids in model.encode([f"\n{text}" for text in texts])
    ]


def _byte_level_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of byte-level BPE.

    Printable Latin-1 characters map to their own bytes, and code points from 256 up to the rest.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }
