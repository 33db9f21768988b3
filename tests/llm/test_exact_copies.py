import pytest
from pyspark.sql.functions import length

from aquagrade.llm.exact_copies import drop_exact_copies, mark_exact_copies, md5_bytes
from aquagrade.llm.jobs import exact_copies
from aquagrade.llm.statements import EXACT_COPIES_SQL
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents,
    query_documents,
    table,
)

LONG_TEXT = "x" * 3_000_000
ROWS = [
    *make_documents(
        [
            *EDGE_CASE_TEXTS,
            "one",
            "One",
            "one ",
            "two",
            LONG_TEXT + "a",
            LONG_TEXT + "b",
            LONG_TEXT + "a",
        ]
    ),
    *(make_document(100 + i, "hot", source=f"s{i}") for i in range(50)),
    *[make_document(200, "repeated row")] * 2,
    make_document(None, "two", None, None),
    make_document(None, "no id at all"),
]
CONFLICTING_COLUMNS = {"digest": "extra", "content": "extra", "row": "extra"}

# F.length is a deliberately weak hash that forces collisions between different texts.
hashes = pytest.mark.parametrize("content_hash", [md5_bytes, length])
parametrize_keep_policy = pytest.mark.parametrize(
    ("keep", "pick"), [("smallest", min), ("largest", max)]
)


def compute_expected_duplicate_flags(pick) -> list[dict]:
    flags = []
    for row in ROWS:
        ids = [
            other["doc_id"]
            for other in ROWS
            if (other["text"] or "") == (row["text"] or "")
        ]
        keep_id = pick((doc_id for doc_id in ids if doc_id is not None), default=None)
        is_kept = row["doc_id"] == keep_id
        flags.append({"keep_id": keep_id, "group_size": len(ids), "kept": is_kept})
    return flags


@hashes
@parametrize_keep_policy
def test_adds_duplicate_flags_to_every_row(session, content_hash, keep, pick):
    flagged_df = mark_exact_copies(
        table(session, ROWS, [*CONFLICTING_COLUMNS, "kept"]), keep, content_hash
    )
    expected = [
        row | CONFLICTING_COLUMNS | flags
        for row, flags in zip(ROWS, compute_expected_duplicate_flags(pick), strict=True)
    ]
    assert_same_rows(collect_rows(flagged_df), expected)


@hashes
@parametrize_keep_policy
def test_keeps_one_unchanged_row_per_text(session, content_hash, keep, pick):
    deduplicated_df = drop_exact_copies(
        table(session, ROWS, list(CONFLICTING_COLUMNS)), keep, content_hash
    )
    rows_with_flags = zip(ROWS, compute_expected_duplicate_flags(pick), strict=True)
    expected = {
        row["text"]: row | CONFLICTING_COLUMNS
        for row, flags in rows_with_flags
        if flags["kept"]
    }
    assert_same_rows(collect_rows(deduplicated_df), list(expected.values()))


def test_handles_empty_input(session):
    assert collect_rows(mark_exact_copies(table(session, []))) == []
    assert collect_rows(drop_exact_copies(table(session, []))) == []


def test_job_matches_reference_sql(session, supplied):
    expected = query_documents(supplied, EXACT_COPIES_SQL)
    assert_same_rows(collect_rows(exact_copies(session, supplied)), expected)
