import hashlib
import random
import unicodedata

import pytest
import tiktoken

from aquagrade.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from aquagrade.llm.jobs import load_multilingual_vocabulary, token_round_trip
from tests.comparing import assert_same_rows, collect_as_map, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents,
    generate_text,
    table,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_multilingual_vocabulary()


def build_reference_encoder(vocabulary: Vocabulary):
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_token_ids_match_tiktoken_and_round_trip(session, vocabulary):
    rng = random.Random(1)
    characters = map(chr, range(0x110000))
    assigned_chars = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> they'll've  two   spaces \n\n x ",
        *(
            unit * count
            for unit in ("a", "ab", " ", "-", "ha", "0", "é")
            for count in range(2, 12)
        ),
        *("".join(rng.choices("aab en.  \n's", k=60)) for _ in range(300)),
        "a" * 20_001,
        " a".join(assigned_chars),
        generate_text(rng, 1_500_000),
    ]
    docs = table(
        session,
        [
            *make_documents(texts),
            make_document(None, "twice"),
            make_document(None, "twice"),
        ],
        ["token_ids"],
    )
    rows = collect_rows(decode_tokens(encode_texts(docs, vocabulary), vocabulary))
    encode = build_reference_encoder(vocabulary)
    assert len(rows) == len(texts) + 2
    assert [
        row["doc_id"] for row in rows if row["token_ids"] != encode(row["text"])
    ] == []
    assert [
        row["doc_id"] for row in rows if row["decoded"] != (row["text"] or "").encode()
    ] == []


def test_job_digests_match_reference_on_supplied_documents(
    session, vocabulary, supplied, supplied_docs
):
    encode = build_reference_encoder(vocabulary)
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids := encode(row["text"])),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
        for doc_id, row in supplied_docs.items()
    ]
    assert_same_rows(collect_rows(token_round_trip(session, supplied)), expected)


def test_merges_lowest_rank_first_and_breaks_ties_leftmost(session):
    vocabulary = Vocabulary(
        BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 300}
    )
    encoded_df = encode_texts(
        table(session, make_documents(["abc", "aaaaa", "xyz", "xyzz"])), vocabulary
    )
    assert collect_as_map(encoded_df, "text", "token_ids") == {
        "abc": [97, 256],
        "aaaaa": [258, 258, 97],
        "xyz": [300],
        "xyzz": [120, 121, 122, 122],
    }


def test_rejects_invalid_vocabularies(session):
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    misordered_vocabulary = Vocabulary(BYTE_RANKS | {b"abc": 256, b"ab": 257})
    with pytest.raises(Exception, match="ranked before its part"):
        collect_rows(
            encode_texts(
                table(session, make_documents(["abcd"])), misordered_vocabulary
            )
        )


def test_unknown_ids_decode_to_null(session):
    id_lists = [[104, 105], [], None, [104, None], [-1], [256], [299], [10**6]]
    df = session.createDataFrame(enumerate(id_lists), "n int, token_ids array<int>")
    decoded = collect_as_map(
        decode_tokens(df, Vocabulary(BYTE_RANKS | {b"xy": 300})), "n", "decoded"
    )
    assert [decoded[n] for n in range(len(id_lists))] == [b"hi", b"", *[None] * 6]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_null_or_empty_text(session, vocabulary, texts):
    rows = collect_rows(
        encode_and_decode(
            table(session, make_documents(texts), ["row", "found"]), vocabulary
        )
    )
    assert [(row["token_ids"], row["decoded"]) for row in rows] == [([], b"")] * len(
        texts
    )
