"""An inverted index from prefix tokens to lines, and candidate pair generation from its postings.

Lines are paired by an equi-join on the posting list. The filters are part of the join condition, so
rejected pairs are never materialized. To handle skew, the posting list of a frequent token is split
into a grid of cells, so no single task holds a whole hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from aquagrade.llm.frames import store
from aquagrade.llm.line_tokens import (
    BITMAP_COLUMNS,
    min_token_for_frequency,
    may_be_similar,
)
from aquagrade.operators.relational import (
    aggregate,
    with_sql_columns,
    build_bloom_filter,
)

BUCKET_POSTINGS = 100_000
_N_ANCHORS = 4
_SMALL_GROUP = 8
_TRIES_PER_ANCHOR = 16
_LINE_COLUMNS = ["doc_id", "line_id", "n_words", *BITMAP_COLUMNS]
_PAIR_COLUMNS = [
    "a.line_id AS line_id",
    "b.line_id AS other_id",
    "a.n_words + b.n_words AS both_sizes",
]
_DOC_ID_NULLS_LAST = f"nvl(doc_id, {2**63 - 1}L)"


def likely_pairs(lines: DataFrame, percent: int) -> DataFrame:
    """Pair each line with an earlier line that shares one of its anchors (blocking keys).

    An anchor is the hash of two adjacent tokens near the end of the prefix. An edit changes at most
    one anchor, so nearly every line in a group of near-duplicates gets paired. Short lines also use
    their bitmap as an anchor, which matches identical word sets. Anchors shared by only a few lines
    are skipped, because `candidate_pairs` finds those pairs more cheaply.
    """
    fallbacks = [*["NULL"] * (_N_ANCHORS - 1), "xxhash64(bits0)"]
    anchors = ", ".join(
        f"if(size(prefix) > {2 * i}, xxhash64(get(prefix, size(prefix) - {2 * i + 2}), "
        f"get(prefix, size(prefix) - {2 * i + 1})), {fallback})"
        for i, fallback in enumerate(fallbacks)
    )
    anchored = lines.selectExpr(*_LINE_COLUMNS, f"explode(array({anchors})) AS anchor")
    anchored = with_sql_columns(
        anchored.filter("anchor IS NOT NULL"), doc_id=_DOC_ID_NULLS_LAST
    )
    anchor_counts = aggregate(anchored, ["anchor"], n_lines="count(*)")
    frequent = store(anchor_counts.filter(f"n_lines > {_SMALL_GROUP}"))
    # One Bloom filter yields far more false positives than true matches, so add a second, salted one.
    maybe_frequent = build_bloom_filter(frequent, ["anchor"]) & build_bloom_filter(
        frequent, ["anchor", "1"]
    )
    candidates = store(anchored.filter(maybe_frequent))
    return _pair_with_earliest(candidates, percent)


def candidate_pairs(marked: DataFrame, percent: int, n_batches: int) -> list[DataFrame]:
    """Return all pairs that share a prefix token and pass the filters, split into batches.

    A pair may appear in more than one batch. When neither line is `settled`, the smaller one is `b`:
    the overlap is a larger fraction of it, so a shorter prefix is sufficient. A `settled` line is
    already marked for removal, so it is only paired with unsettled lines that may come after it.
    Each token has one posting list per size band of `a`.
    """
    lines = with_sql_columns(marked, doc_id=_DOC_ID_NULLS_LAST)
    postings = lines.selectExpr("*", "posexplode(prefix) AS (position, token)")
    # A word that occurs in only one line cannot produce a pair.
    postings = postings.filter(f"token >= {min_token_for_frequency(2)}")
    # Positional filter: the remaining tokens bound the overlap, and so the size of a match (`reach`).
    postings = with_sql_columns(
        postings,
        reach=f"{100 + percent}L * (n_words - position) DIV {percent} - n_words",
        previous="get(prefix, position - 1)",
    )
    grids = _plan_grids(postings)

    probes = with_sql_columns(
        postings.filter("NOT settled"), band=_size_band("n_words")
    )
    indexed = with_sql_columns(
        postings, smallest=f"if(settled, ({percent}L * n_words + 99) DIV 100, n_words)"
    )
    bands = f"explode(sequence({_size_band('smallest')}, {_size_band('reach')}))"
    indexed = with_sql_columns(indexed.filter("smallest <= reach"), band=bands)
    # Skip pairs that also share the previous token, since they are already joined on that token.
    join_condition = (
        "a.cell = b.cell AND a.n_words <= b.reach AND b.n_words <= a.reach "
        "AND if(b.settled, b.doc_id <= a.doc_id, "
        "b.n_words < a.n_words OR b.n_words = a.n_words AND b.line_id < a.line_id) "
        f"AND nvl(a.previous != b.previous, true) AND {may_be_similar(percent)}"
    )

    def join_batch(batch_id: int) -> DataFrame:
        in_batch = f"pmod(token, {n_batches}) = {batch_id}"
        a, b = _deal_to_cells(probes.filter(in_batch), indexed.filter(in_batch), grids)
        return (
            a.alias("a")
            .join(b.alias("b"), expr(join_condition))
            .selectExpr(*_PAIR_COLUMNS)
        )

    return [join_batch(batch_id).distinct() for batch_id in range(n_batches)]


def _size_band(n_words: str) -> str:
    """Return SQL for a line's size band. This runs per posting, and roots are cheaper than a log."""
    return f"int(4 * sqrt(sqrt({n_words})))"


def _plan_grids(postings: DataFrame) -> DataFrame | None:
    """Return a grid `height` and `width` per token with at least BUCKET_POSTINGS postings, or None."""
    grids = aggregate(
        postings.filter(f"token >= {min_token_for_frequency(BUCKET_POSTINGS)}"),
        ["token"],
        height=f"int(count_if(NOT settled) DIV {BUCKET_POSTINGS}) + 1",
        width=f"int(count(*) DIV {BUCKET_POSTINGS}) + 1",
    )
    grids = store(grids.filter("width > 1"))
    return None if grids.isEmpty() else grids


def _deal_to_cells(
    probes: DataFrame, indexed: DataFrame, grids: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Add the join key `cell` to both sides, salting skewed tokens across their grids.

    Each probe is replicated across one grid row and each indexed posting down one grid column, so
    a probe joins every posting in its list exactly once, in the cell where the two intersect.
    """
    if grids is None:
        return tuple(
            with_sql_columns(side, cell="1024L * token + band")
            for side in (probes, indexed)
        )

    def add_cell(postings: DataFrame, **coords: str) -> DataFrame:
        joined = postings.join(broadcast(grids), "token", "left").fillna(
            1, ["height", "width"]
        )
        return with_sql_columns(
            with_sql_columns(joined, **coords),
            cell="xxhash64(token, band, grid_row, grid_column)",
        )

    salt = "pmod(hash(line_id), {})".format
    replicate = "explode(sequence(0, {} - 1))".format
    return (
        add_cell(probes, grid_row=salt("height"), grid_column=replicate("width")),
        add_cell(indexed, grid_row=replicate("height"), grid_column=salt("width")),
    )


def _pair_with_earliest(anchored: DataFrame, percent: int) -> DataFrame:
    """Pair each line with the earliest preceding line that shares its anchor and passes the filters.

    Only the first _TRIES_PER_ANCHOR lines of each anchor are considered as matches.
    """
    lines = anchored.selectExpr("anchor", f"struct({', '.join(_LINE_COLUMNS)}) AS a")
    rank = "row_number() OVER (PARTITION BY anchor ORDER BY a.doc_id, a.line_id)"
    earliest = with_sql_columns(lines, rank=rank).filter(f"rank <= {_TRIES_PER_ANCHOR}")
    heads = aggregate(earliest, ["anchor"], head="sort_array(collect_list(a))")
    heads = store(heads.filter("size(head) > 1"))
    is_match = (
        f"(b.doc_id, b.line_id) < (a.doc_id, a.line_id) AND {may_be_similar(percent)}"
    )
    matched = with_sql_columns(
        lines.join(heads, "anchor"), b=f"get(filter(head, b -> {is_match}), 0)"
    )
    return matched.filter("b IS NOT NULL").selectExpr(*_PAIR_COLUMNS).distinct()
