"""Near-duplicate line removal using an exact set-similarity join.

The join is PPJoin (Xiao et al., 2008), implemented with built-in functions only. Each line's words
are sorted rarest first, so two similar lines must share a word in their prefixes. Lines are joined
on those prefixes and must pass the length filter, the positional filter and a bitmap filter (Sandes
et al., 2017), none of which produces false negatives. Jaccard similarity is then verified on the
actual words. Exact duplicates are detected beforehand with a 128-bit hash.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from aquagrade.llm.frames import pack_row, store, materialize_result, unpack_row
from aquagrade.llm.line_index import candidate_pairs, likely_pairs
from aquagrade.llm.line_tokens import (
    DOCUMENT_KEY,
    LINE_KEY,
    SPLIT_LINES_SQL,
    describe_lines,
    hash_words,
    split_line_sql,
)
from aquagrade.operators.relational import (
    aggregate,
    with_sql_columns,
    null_safe_join,
    build_bloom_filter,
    union_all,
)

_LINE_ORDER_KEY = "struct(doc_id IS NULL AS unnamed, doc_id, variant, line_no)"


def drop_similar_lines(
    docs: DataFrame, min_percent: int = 75, n_waves: int = 3
) -> DataFrame:
    """Remove lines from each row's `text` that are near duplicates of an earlier corpus line.

    Two lines are near duplicates if their word sets, split on ASCII whitespace, have a Jaccard
    similarity of at least `min_percent`. The earlier line may itself be removed. Lines are ordered
    by `doc_id` (nulls last) and then by position; different texts with the same id are ordered by
    hash. Lines with no words are kept, a null text stays null, and duplicate rows each get the
    result that a single such row would. `n_lines` is the original line count and `n_removed` is the
    number of lines removed.

    The join runs in `n_waves` sequential passes to reduce peak disk usage.
    """
    if not 0 < min_percent <= 100 or n_waves < 1:
        raise ValueError("need min_percent from 1 to 100 and n_waves >= 1")
    doc_id = col("doc_id").cast("long")
    rows = pack_row(docs, doc_id=doc_id, variant=xxhash64("text"), text=col("text"))
    texts = rows.drop("row")

    def find_lines_to_remove() -> DataFrame:
        lines, duplicates = _split_exact_duplicates(texts, min_percent)
        with _cached_on_disk(lines) as cached:
            similar = _find_similar_lines(cached, texts, min_percent, n_waves)
        return aggregate(
            duplicates.unionByName(similar),
            DOCUMENT_KEY,
            removed="collect_set(line_no)",
        )

    removed = materialize_result(docs.sparkSession, find_lines_to_remove)
    slim_rows = rows.withColumn("row", col("row").withField("text", lit("")))
    return _rebuild(null_safe_join(slim_rows, removed, DOCUMENT_KEY))


@contextmanager
def _cached_on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` on executor disks, as a single struct to avoid column encoding overhead."""
    rows = frame.selectExpr("struct(*) AS row").persist(StorageLevel.DISK_ONLY)
    try:
        yield rows.select("row.*")
    finally:
        rows.unpersist(blocking=True)


def _split_exact_duplicates(
    texts: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Split the lines that contain words into first occurrences and exact duplicates.

    First occurrences get a `line_id` and the columns from `describe_lines`; duplicates have only
    their LINE_KEY. Only lines whose hash may be repeated are shuffled, and the words of a duplicate
    are never counted or sorted.
    """
    with _cached_on_disk(hash_words(texts)) as hashed:
        non_empty = hashed.filter("size(words) > 0")
        repeated_hashes = store(
            aggregate(non_empty, ["high"], n_lines="count(*)").filter("n_lines > 1")
        )
        maybe_duplicate = build_bloom_filter(repeated_hashes, ["high"])
        candidates = non_empty.filter(maybe_duplicate)
        first_line_sql = (
            f"min_by(struct({', '.join(LINE_KEY)}, words), {_LINE_ORDER_KEY})"
        )
        first_lines = store(
            aggregate(candidates, ["high", "low"], first=first_line_sql).select(
                "first.*"
            )
        )
        duplicates = store(
            null_safe_join(
                candidates.select(*LINE_KEY),
                first_lines.select(*LINE_KEY),
                LINE_KEY,
                "left_anti",
            )
        )

        distinct = (
            non_empty.filter(~maybe_duplicate)
            .select(*LINE_KEY, "words")
            .unionByName(first_lines)
        )
        lines = with_sql_columns(
            describe_lines(distinct, percent), line_id="monotonically_increasing_id()"
        )
        return store(lines), duplicates


def _find_similar_lines(
    lines: DataFrame, texts: DataFrame, percent: int, n_waves: int
) -> DataFrame:
    """Return the LINE_KEY of each of the distinct `lines` that is similar to an earlier one."""

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return materialize_result(
            lines.sparkSession, lambda: _verify(store(pairs), lines, texts, percent)
        )

    # Comparing each line with a few likely matches resolves most of a large group of similar lines
    # in linear time. The join can then skip pairs in which both lines are resolved.
    resolved = verify_pairs(likely_pairs(lines, percent))
    marked = _mark_resolved(lines, resolved.select("line_id"))
    pairs = union_all(map(store, candidate_pairs(marked, percent, n_waves)))
    return resolved.union(verify_pairs(pairs.distinct())).select(*LINE_KEY)


def _mark_resolved(lines: DataFrame, settled: DataFrame) -> DataFrame:
    """Flag resolved lines as `settled`, shuffling only the lines that pass a Bloom filter."""
    maybe_resolved = build_bloom_filter(settled, ["line_id"])
    candidates = lines.filter(maybe_resolved).join(
        with_sql_columns(settled, settled="true"), "line_id", "left"
    )
    candidates = store(with_sql_columns(candidates, settled="settled IS NOT NULL"))
    return with_sql_columns(lines.filter(~maybe_resolved), settled="false").unionByName(
        candidates
    )


def _verify(
    pairs: DataFrame, lines: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Return the `line_id` and LINE_KEY of the later line in each pair that meets the threshold."""
    line_ids = pairs.selectExpr("explode(array(line_id, other_id)) AS line_id")
    line_keys = store(
        lines.filter(build_bloom_filter(line_ids, ["line_id"])).select(
            "line_id", *LINE_KEY
        )
    )
    candidate_docs = texts.filter(build_bloom_filter(line_keys, ["doc_id"]))
    doc_lines = candidate_docs.selectExpr(
        *DOCUMENT_KEY, f"posexplode({SPLIT_LINES_SQL}) AS (line_no, line)"
    )
    line_texts = null_safe_join(
        doc_lines.filter(build_bloom_filter(line_keys, LINE_KEY)),
        line_keys,
        LINE_KEY,
        "inner",
    )
    line_texts = store(
        line_texts.selectExpr(
            "line_id", f"{_LINE_ORDER_KEY} AS place", "line"
        ).distinct()
    )

    other_texts = line_texts.selectExpr(
        "line_id other_id", "place other_place", "line other_line"
    )
    joined = pairs.join(line_texts, "line_id").join(other_texts, "other_id")
    joined = with_sql_columns(
        joined, words=split_line_sql("line"), other_words=split_line_sql("other_line")
    )
    overlap = "size(array_remove(array_intersect(words, other_words), ''))"
    similar = joined.filter(f"{100 + percent}L * {overlap} >= {percent}L * both_sizes")
    later_lines = similar.selectExpr(
        "if(place > other_place, line_id, other_id) AS line_id",
        "greatest(place, other_place) AS place",
    )
    return later_lines.select(
        "line_id", *(f"place.{field}" for field in LINE_KEY)
    ).distinct()


def _rebuild(rows: DataFrame) -> DataFrame:
    line_numbers = "if(text IS NULL, array(), sequence(0, size(lines) - 1))"
    rows = with_sql_columns(rows, lines=f"coalesce({SPLIT_LINES_SQL}, array())")
    rows = with_sql_columns(
        rows, staying=f"array_except({line_numbers}, coalesce(removed, array()))"
    )
    rows = with_sql_columns(
        rows, n_lines="size(lines)", n_removed="size(lines) - size(staying)"
    )
    text = (
        r"if(text IS NULL, NULL, array_join(transform(staying, n -> lines[n]), '\n'))"
    )
    rebuilt = rows.withColumn("row", col("row").withField("text", expr(text)))
    return unpack_row(rebuilt, "n_lines", "n_removed")
