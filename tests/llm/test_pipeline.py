import random

import pytest

import corpus_pipeline
from aquagrade.llm.frames import store
from aquagrade.llm.jobs import DOCUMENT_COLUMNS
from aquagrade.llm.mixing import mix_sources
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    apply_random_edits,
    make_documents,
    generate_text,
    table,
)


def test_each_stage_processes_previous_stage_output(session):
    rng = random.Random(0)
    clean_docs = make_documents(generate_text(rng, 120) for _ in range(60))
    near_duplicates = [
        make_document(
            100 + n, f"{apply_random_edits(rng, clean_docs[n]['text'], 1)} end"
        )
        for n in range(5)
    ]
    exact_duplicates = [
        make_document(200 + n, clean_docs[n]["text"]) for n in range(3, 8)
    ] + clean_docs[:1]
    low_quality_docs = [
        make_document(300, None),
        make_document(301, "spam " * 50),
        make_document(302, generate_text(rng, 90).replace(" ", "$$$ ")),
    ]

    docs_df = table(
        session,
        clean_docs + near_duplicates + exact_duplicates + low_quality_docs,
        ["kept"],
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(session, docs_df, "unused"))
        outputs.append(collect_rows(docs_df))

    filtered, exact_deduped, near_deduped, mixed, tokenized = outputs
    assert_same_rows(filtered, clean_docs + near_duplicates + exact_duplicates)
    assert_same_rows(exact_deduped, clean_docs + near_duplicates)
    assert_same_rows(near_deduped, clean_docs)
    assert all(row in clean_docs for row in mixed)
    assert len({row["doc_id"] for row in mixed}) < len(mixed)
    assert sorted(row["doc_id"] for row in tokenized) == sorted(
        row["doc_id"] for row in mixed
    )
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"])
        for row in tokenized
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_in_isolation(session, name, stage):
    null_id_doc = make_document(
        None, generate_text(random.Random(1), 50_000), None, None
    )
    rows = [*make_documents(EDGE_CASE_TEXTS), null_id_doc, null_id_doc]
    result_df = stage(
        session, table(session, rows, ["row", "token_ids", "copy_no"]), "unused"
    )
    expected_counts = {
        "quality_rules": 2,
        "exact_dedup": 8,
        "ngram_jaccard_join": 9,
        "byte_bpe": 10,
    }
    if name == "mix_sources":
        expected_counts[name] = mix_sources(table(session, rows)).count()
    assert result_df.count() == expected_counts[name] > 0
    if name != "byte_bpe":
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
        assert all(row in rows for row in collect_rows(result_df))


def test_handles_empty_input(session, tmp_path):
    table(session, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(corpus_pipeline.run(session, str(tmp_path))) == []


def test_deduplicates_and_tokenizes_supplied_documents(
    session, supplied, supplied_docs
):
    rows = collect_rows(corpus_pipeline.run(session, supplied))
    doc_ids = {row["doc_id"] for row in rows}
    assert (
        len({supplied_docs[doc_id]["text"] for doc_id in doc_ids})
        == len(doc_ids)
        > len(supplied_docs) / 3
    )
    assert all(row["lossless"] for row in rows)
