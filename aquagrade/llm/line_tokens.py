"""Line signatures for set similarity joins: a line's word count, its rarest words and a bitmap.

Words are deduplicated by their bytes before hashing, so two words whose hashes collide still count
as two. Corpus-wide word frequencies are estimated with a fixed number of hashed counters.
Collisions overestimate frequencies, but prefix filtering is exact under any global token order,
and this order avoids shuffling every word occurrence.

Spark interprets lambdas and their arguments instead of generating code, so both are kept minimal.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame

from aquagrade.llm.frames import store
from aquagrade.operators.relational import aggregate, with_sql_columns

DOCUMENT_KEY = ["doc_id", "variant"]
LINE_KEY = [*DOCUMENT_KEY, "line_no"]
SPLIT_LINES_SQL = r"split(text, '\n')"
OTHER_WHITESPACE = (r"\t", r"\u000B", r"\u000C", r"\r")
BITMAP_COLUMNS = ["bits0", "bits1", "bits2", "bits3"]

_N_COUNTERS = 2**21
_COUNTERS_PER_PAGE = 2**15
_COUNTER_INDEX_SQL = f"word & {_N_COUNTERS - 1}"
# A token packs a frequency level from -32 to 31 above this many bits of the word's hash.
_HASH_BITS = 26
# Sentinels split the hash range into quarters. Each word count threshold adds one quarter's bitmap.
_SENTINELS = (-(2**30), 0, 2**30)
_BITMAP_WIDTH_THRESHOLDS = (48, 96, 144)


def split_line_sql(line: str) -> str:
    """Return SQL that splits a line into words. Consecutive whitespace yields empty strings."""
    needs_normalizing = " OR ".join(
        f"contains({line}, '{char}')" for char in OTHER_WHITESPACE
    )
    normalized = reduce(
        lambda acc, char: f"replace({acc}, '{char}', ' ')", OTHER_WHITESPACE, line
    )
    # Splitting on a literal separator bypasses the regex engine.
    return f"split(if({needs_normalizing}, {normalized}, {line}), ' ')"


def hash_words(texts: DataFrame) -> DataFrame:
    """Return each non-empty line's LINE_KEY, its hash (`high`, `low`) and hashed distinct `words`."""
    lines = texts.selectExpr(
        *DOCUMENT_KEY, f"posexplode({SPLIT_LINES_SQL}) AS (line_no, line)"
    )
    words = f"array_remove(array_distinct({split_line_sql('line')}), '')"
    return lines.filter("line != ''").selectExpr(
        *LINE_KEY,
        "xxhash64(1, line) AS high",
        "xxhash64(2, line) AS low",
        f"transform({words}, word -> hash(word)) AS words",
    )


def describe_lines(hashed: DataFrame, percent: int) -> DataFrame:
    """Compute `n_words`, `prefix` and BITMAP_COLUMNS for each line of `hash_words` that has words.

    `prefix` holds the tokens of the rarest words, enough that any `percent` percent of the line's
    words includes one. Every word toggles a bit of `bits0`. In long lines, each additional bitmap
    column covers the words in one quarter of the hash range. `hashed` is scanned twice.
    """
    # Short lines use only one bitmap, so skip the sort and leave all their words in the first quarter.
    is_short = f"size(words) < {_BITMAP_WIDTH_THRESHOLDS[0]}"
    delimited = f"concat(words, array{_SENTINELS})"
    lines = hashed.filter("size(words) > 0")
    lines = with_sql_columns(
        lines, fenced=f"if({is_short}, {delimited}, sort_array({delimited}))"
    )
    sentinel_positions = [
        f"if({is_short}, size(words) + {i}, int(array_position(fenced, {sentinel})))"
        for i, sentinel in enumerate(_SENTINELS, 1)
    ]
    bounds = ["0", *sentinel_positions, "size(fenced) + 1"]
    lines = with_sql_columns(
        lines, **{f"cut{i}": bound for i, bound in enumerate(bounds)}
    )
    quarters = ", ".join(
        f"slice(fenced, cut{i} + 1, cut{j} - cut{i} - 1)"
        for i, j in pairwise(range(len(bounds)))
    )
    # Wrapping the slices in a generator makes Spark evaluate them in generated code.
    lines = lines.selectExpr(
        *LINE_KEY, "words", f"stack(1, {quarters}) AS ({', '.join(BITMAP_COLUMNS)})"
    )

    toggle_bit = "(bits, word) -> bits ^ shiftleft(1L, word)"
    signatures = _sort_tokens_by_frequency(
        lines, _build_frequency_levels(hashed)
    ).selectExpr(
        *LINE_KEY,
        "size(words) AS n_words",
        f"slice(tokens, 1, int(size(words) * {100 - percent}L DIV 100) + 1) AS prefix",
        *(
            f"aggregate({column}, 0L, {toggle_bit}) AS {column}"
            for column in BITMAP_COLUMNS
        ),
    )
    extra_bitmaps = zip(BITMAP_COLUMNS[1:], _BITMAP_WIDTH_THRESHOLDS, strict=True)
    return with_sql_columns(
        signatures,
        bits0=" ^ ".join(BITMAP_COLUMNS),
        **{
            column: f"if(n_words >= {min_words}, {column}, NULL)"
            for column, min_words in extra_bitmaps
        },
    )


def may_be_similar(percent: int) -> str:
    """Return a SQL predicate that applies the length and bitmap filters to lines `a` and `b`.

    Each differing bit implies at least one differing word.
    """
    quarter_diffs = [
        f"nvl(a.{column} ^ b.{column}, 0)" for column in BITMAP_COLUMNS[1:]
    ]
    remaining_diff = " ^ ".join(["a.bits0", "b.bits0", *quarter_diffs])
    hamming_distance = " + ".join(
        f"bit_count({bits})" for bits in [remaining_diff, *quarter_diffs]
    )
    return (
        f"{100 + percent}L * ({hamming_distance}) <= {100 - percent}L * (a.n_words + b.n_words) "
        f"AND 100L * least(a.n_words, b.n_words) >= {percent}L * greatest(a.n_words, b.n_words)"
    )


def min_token_for_frequency(n_lines: int) -> str:
    """Return SQL for the smallest possible token of a word that occurs in at least `n_lines` lines."""
    return f"shiftleft({_frequency_level(str(n_lines))}, {_HASH_BITS})"


def _frequency_level(n_lines: str) -> str:
    return f"(least(int(2 * log2({n_lines} + 1)), 63) - 32)"


def _build_frequency_levels(hashed: DataFrame) -> Column:
    """Build a constant array of each counter's log frequency, shifted into a token's high bits."""
    spark = hashed.sparkSession
    # Every task shuffles nearly all counters, so coalesce to one task per core.
    words = hashed.coalesce(spark.sparkContext.defaultParallelism).selectExpr(
        "explode(words) word"
    )
    occurrences = words.selectExpr(f"{_COUNTER_INDEX_SQL} AS counter")
    all_counters = spark.range(_N_COUNTERS).selectExpr("int(id)")
    counts = aggregate(
        occurrences.union(all_counters),
        ["counter"],
        level=_frequency_level("count(*) - 1"),
    )
    pages = aggregate(
        with_sql_columns(counts, page=f"counter DIV {_COUNTERS_PER_PAGE}"),
        ["page"],
        entries="sort_array(collect_list(64 * counter + (level & 63)))",
    )
    sorted_entries = "flatten(sort_array(collect_list(struct(page, entries))).entries)"
    levels = f"transform({sorted_entries}, entry -> shiftleft(entry, {_HASH_BITS})) AS levels"
    return store(pages.selectExpr(levels)).scalar()


def _sort_tokens_by_frequency(lines: DataFrame, levels: Column) -> DataFrame:
    """Add a `tokens` column with the tokens of `words`, sorted by frequency level and then hash."""
    # The coalesce makes the elements non-nullable, which sorts much faster.
    token = f"coalesce(levels[{_COUNTER_INDEX_SQL}] | (word & {2**_HASH_BITS - 1}), 0)"
    # `levels` is referenced only once, so Spark inlines it in the lambda instead of copying it per row.
    lines = lines.withColumn("levels", levels)
    return with_sql_columns(
        lines, tokens=f"sort_array(transform(words, word -> {token}))"
    ).drop("levels")
