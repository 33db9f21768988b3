import hashlib
import json
import random
from base64 import b64decode
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aquagrade.llm.alignment import align_tokens, count_links, tokenize_with_both
from aquagrade.llm.cached_tokenizers import CachedTokenizer
from aquagrade.llm.jobs import (
    ALIGNED_TOKENIZERS,
    PACKING_TOKENIZER,
    token_alignment,
    tokenizer_file,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents,
    generate_text,
    table,
)

Groups = list[tuple[list[int], list[int]]]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_file, b_file = map(tokenizer_file, ALIGNED_TOKENIZERS)
    a = Tokenizer.from_file(a_file)
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=b_file)


@cache
def spellings() -> tuple[list[bytes], list[bytes]]:
    """Return each tokenizer's token bytes by id. A's are read from its vocabulary's rank file."""
    a_base64_tokens = (
        Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_text().split()[::2]
    )
    b = libraries()[1]
    pieces = [
        (b.is_byte(token), b.id_to_piece(token)) for token in range(b.vocab_size())
    ]
    return [b64decode(entry) for entry in a_base64_tokens], [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for is_byte, piece in pieces
    ]


@pytest.fixture(scope="module")
def tokenizers(session) -> tuple[CachedTokenizer, CachedTokenizer]:
    a_file, b_file = map(tokenizer_file, ALIGNED_TOKENIZERS)
    a = CachedTokenizer.from_json(
        session, a_file, specials_are_text=True, cache_bytes=50_000
    )
    return a, CachedTokenizer.from_sentencepiece(session, b_file, cache_bytes=50_000)


def compute_expected_groups(text: str | None) -> Groups:
    if not text:
        return []
    a, b = libraries()
    token_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    token_bytes = [
        [vocab[token] for token in ids]
        for vocab, ids in zip(spellings(), token_ids, strict=True)
    ]
    if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
        return []
    a_index, b_index = (
        {end: n for n, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in token_bytes
    )
    return [
        (
            token_ids[0][a_index[start] : a_index[end]],
            token_ids[1][b_index[start] : b_index[end]],
        )
        for start, end in pairwise(sorted(a_index.keys() & b_index.keys()))
    ]


def get_alignment_links(groups: Groups) -> list[tuple[int, int]]:
    return [(a[-1], b[-1]) for a, b in groups]


def compute_expected_alignment_stats(rows: list[dict]) -> list[dict]:
    groups_by_row = [compute_expected_groups(row["text"]) for row in rows]
    counts = Counter(
        link for groups in groups_by_row for link in get_alignment_links(groups)
    )
    max_count_by_b = {b: n for (_, b), n in reversed(counts.most_common())}

    def hash_groups(groups: Groups) -> str:
        text = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        return hashlib.sha256(text.encode()).hexdigest() if groups else ""

    return [
        {
            "doc_id": row["doc_id"],
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(groups),
            "n_best": sum(
                counts[link] == max_count_by_b[link[1]]
                for link in get_alignment_links(groups)
            ),
            "count_sum": sum(counts[link] for link in get_alignment_links(groups)),
            "groups_sha256": hash_groups(groups),
        }
        for row, groups in zip(rows, groups_by_row, strict=True)
    ]


def generate_random_texts(seed: int, n_texts: int) -> list[str]:
    """Generate random texts with many of the characters that tokenizers split on."""
    rng = random.Random(seed)
    parts = [*"   \n\n\t\r\x0b\x1c\x85\xa0   　aZé́Σ漢。😀1.;'", "'s", "the"]
    parts += ["<|endoftext|>", "<s>", "<0x41>"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(n_texts)]


def test_per_word_encoding_matches_reference_full_text_encoding(session, tokenizers):
    a, b = libraries()
    word_file = tokenizer_file(PACKING_TOKENIZER)
    word_tokenizer = Tokenizer.from_file(word_file)
    cases = [
        (tokenizers[0], "", lambda text: a.encode(text).ids),
        (tokenizers[1], " x", lambda text: b.encode(text[1:])),
        (
            CachedTokenizer.from_json(session, word_file),
            "",
            lambda text: word_tokenizer.encode(text).ids,
        ),
    ]
    for cached_tokenizer, prefix, reference_encode in cases:
        for seed in (0, 1, 0):
            texts = [prefix + text for text in generate_random_texts(seed, 3000)]
            ids, lengths = cached_tokenizer.encode(pa.array(texts))
            ids_by_text = np.split(ids, np.cumsum(lengths)[:-1])
            assert [text_ids.tolist() for text_ids in ids_by_text] == [
                reference_encode(text) for text in texts
            ]


def test_rejects_tokenizer_that_crosses_word_boundaries(session, tmp_path):
    config = json.loads(Path(tokenizer_file(ALIGNED_TOKENIZERS[0])).read_bytes())
    config["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": True}
    (tmp_path / "stripping.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        CachedTokenizer.from_json(session, str(tmp_path / "stripping.json"))


def test_groups_and_link_counts_match_brute_force(session, tokenizers):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(2, 300),
        "the cat",
        "the cat",
        "a ▁ that B reads as a space",
    ]
    docs = table(
        session, make_documents(texts), ["a_ids", "groups", "found", "n_best", "pair"]
    )
    tokenized_df = tokenize_with_both(docs, *tokenizers)
    counts = count_links(tokenized_df, *tokenizers)
    expected = Counter(
        link
        for text in texts
        for link in get_alignment_links(compute_expected_groups(text))
    )
    link_rows = counts.as_table().to_pylist()
    assert {(row["a_id"], row["b_id"]): row["n_links"] for row in link_rows} == expected

    a_bytes, b_bytes = spellings()
    assert counts.with_twin.sum() > 0
    assert all(a_bytes[pair >> 32] != b_bytes[pair % 2**32] for pair in counts.pairs)
    for row in collect_rows(align_tokens(tokenized_df, *tokenizers, counts)):
        assert [
            (group["a"], group["b"]) for group in row["groups"]
        ] == compute_expected_groups(row["text"])


def test_unseen_links_have_zero_count(session, tokenizers):
    counts = count_links(
        tokenize_with_both(table(session, []), *tokenizers), *tokenizers
    )
    tokenized_df = tokenize_with_both(
        table(session, make_documents(["kalomitu and more"])), *tokenizers
    )
    (row,) = collect_rows(align_tokens(tokenized_df, *tokenizers, counts))
    assert row["count_sum"] == 0 < row["n_groups"]


@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_edge_cases_long_text_and_empty_input(session, tmp_path, is_empty):
    texts = [*EDGE_CASE_TEXTS, " ", "▁", generate_text(random.Random(3), 150_000)]
    rows = (
        []
        if is_empty
        else [*make_documents(texts), *[make_document(None, "twice", None, None)] * 2]
    )
    table(session, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        collect_rows(token_alignment(session, str(tmp_path))),
        compute_expected_alignment_stats(rows),
    )


def test_job_matches_brute_force_on_supplied_documents(
    session, supplied, supplied_docs
):
    expected = compute_expected_alignment_stats(list(supplied_docs.values()))
    assert_same_rows(collect_rows(token_alignment(session, supplied)), expected)
