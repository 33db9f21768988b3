"""Exact deduplication by a 128-bit content hash, verified by byte comparison.

Texts are not normalised, except that null is treated as the empty string. A row with a null id is
kept only if all of its duplicates also have null ids. Duplicates are aggregated map-side before
the single shuffle of the texts, so heavily duplicated texts do not cause skew.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, md5, unhex

from aquagrade.llm.frames import pack_row, store, unpack_row, text_or_empty
from aquagrade.operators.relational import aggregate, with_sql_columns, null_safe_join

Keep = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]


def md5_bytes(text: Column) -> Column:
    return unhex(md5(text))


def drop_exact_copies(
    docs_df: DataFrame, keep: Keep = "smallest", content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest or largest `doc_id` unchanged.

    If several rows have the same text and id, exactly one is kept.
    """
    hashed_df = _with_content_hash(docs_df, content_hash)
    # The text is already in the grouping key, so the struct only records whether it was null.
    slim_df = hashed_df.withColumn(
        "row", col("row").withField("text", expr("left(row.text, 0)"))
    )
    deduped_df = _group_by_content(slim_df, keep, "row")
    restored_row = col("chosen").withField("text", concat("chosen.text", "content"))
    return unpack_row(deduped_df.select(restored_row.alias("row")))


def mark_exact_copies(
    docs_df: DataFrame, keep: Keep = "smallest", content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Add `keep_id` (the id retained for the row's text), `group_size` and `kept` to every row.

    Repeated rows each count towards `group_size`, and are all marked `kept` if their id is retained.
    """
    hashed_df = _with_content_hash(docs_df, content_hash)
    groups_df = store(_group_by_content(hashed_df, keep, "doc_id").drop("content"))
    collisions_df = aggregate(groups_df, ["digest"], n_texts="count(*)").filter(
        "n_texts > 1"
    )

    # A digest without collisions identifies its group, so the join key can omit the text.
    if collisions_df.isEmpty():
        marked_df = null_safe_join(hashed_df, groups_df, ["digest"], "inner")
    else:
        collision_free_df = null_safe_join(
            groups_df, collisions_df, ["digest"], "left_anti"
        )
        colliding_df = store(
            null_safe_join(hashed_df, collisions_df, ["digest"], "left_semi")
        )
        marked_df = null_safe_join(
            hashed_df, collision_free_df, ["digest"], "inner"
        ).unionByName(
            null_safe_join(
                colliding_df,
                _group_by_content(colliding_df, keep, "doc_id"),
                ["digest", "content"],
                "inner",
            )
        )
    marked_df = with_sql_columns(marked_df, keep_id="chosen", kept="doc_id <=> chosen")
    return unpack_row(marked_df, "keep_id", "group_size", "kept")


def _with_content_hash(docs_df: DataFrame, content_hash: ContentHash) -> DataFrame:
    content = text_or_empty()
    return pack_row(
        docs_df, doc_id=col("doc_id"), digest=content_hash(content), content=content
    )


def _group_by_content(hashed_df: DataFrame, keep: Keep, column: str) -> DataFrame:
    """Group by text, returning `group_size` and the retained row's `column` as `chosen`.

    Rows are sorted by hash first, so texts are compared only when their hashes are equal.
    """
    strategies = {
        "smallest": ("min_by", "IS NULL"),
        "largest": ("max_by", "IS NOT NULL"),
    }
    if keep not in strategies:
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    agg_func, null_check = strategies[keep]
    chosen_expr = f"{agg_func}({column}, struct(doc_id {null_check}, doc_id))"
    return aggregate(
        hashed_df, ["digest", "content"], chosen=chosen_expr, group_size="count(*)"
    )
