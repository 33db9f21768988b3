from aquagrade.llm.__main__ import main
from aquagrade.sources.target import Target
from tests.comparing import collect_as_map
from tests.llm.corpus import make_documents, table


def test_publishes_output_under_job_name(session, tmp_path):
    table(session, make_documents(["a", "b", "a"])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["exact_copies", f"--source={tmp_path}", f"--target={tmp_path / 'out'}"])
    output_df = (
        Target(session, tmp_path / "out").table("exact_copies", ["doc_id"]).read()
    )
    assert collect_as_map(output_df, "doc_id", "keep_id") == {0: 2, 1: 1, 2: 2}
