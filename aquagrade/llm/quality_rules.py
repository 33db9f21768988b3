"""Quality filtering by robust multivariate outlier detection per language and source.

Each document's feature vector holds four ratios under the arcsine square root transform. Spark
quantizes the vectors to a fixed grid with a step of half a tolerance and counts the documents per
language, source and grid point. One task per group then fits the minimum covariance determinant
(MCD) estimator to these weighted points, of which there are under four million regardless of the
group's size. The Mahalanobis distance is computed in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquagrade.llm.frames import pack_row, store, unpack_row
from aquagrade.llm.robust import RobustFit, chi_square_quantile
from aquagrade.llm.texts import Words, map_texts, split_words, struct_array
from aquagrade.operators.relational import aggregate, with_sql_columns, null_safe_join

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5

# Maps each ratio to its tolerance: the minimum spread after the transform. It applies even when
# nearly all documents in a group have the same value, such as zero duplicate lines.
RATIO_FEATURES = {
    "n_words / word_chars": 0.03,
    "n_symbols / word_chars": 0.04,
    "n_dup_lines / n_lines": 0.16,
    "n_repeat_words / n_words": 0.16,
}
_GRID_STEP = 0.5
_GROUP_KEY = ["lang", "source"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter.

    Attributes:
        min_words: Minimum word count needed to pass the base checks.
        max_repeat_percent: Maximum percentage of words in repeated five-word windows allowed by
            the base checks.
        support: Fraction of each group used for the MCD estimate; the rest may be outliers.
        confidence: Fraction of normally distributed feature vectors that would be kept.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.75
    confidence: float = 0.9999

    def __post_init__(self) -> None:
        if (
            self.min_words < 1
            or not 0.5 <= self.support <= 1
            or not 0 < self.confidence < 1
        ):
            raise ValueError(
                "need min_words >= 1, support in [0.5, 1] and confidence in (0, 1)"
            )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, COUNT_COLUMNS, `base_failed`, `kept` and Mahalanobis `distance` per row.

    Documents that fail the base checks, including null and empty texts, get a null distance and
    are excluded from the fit. A null language or source is treated as its own group value.
    Duplicate rows are each counted and get the same result. Groups of fewer than four documents
    are too small to have outliers.
    """
    return unpack_row(
        _apply_quality_rules(docs, ["doc_id"], rules),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "distance",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that `evaluate_documents` marks as `kept`, unchanged."""
    return unpack_row(_apply_quality_rules(docs, [], rules).filter("kept"))


def _apply_quality_rules(
    docs: DataFrame, passthrough_cols: Sequence[str], rules: QualityRules
) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in (*COUNT_COLUMNS, "n_lines"))
    counts_col = map_texts(docs.sparkSession, _count_features, schema)
    group_cols = {name: F.col(name).cast("string") for name in _GROUP_KEY}
    counts_df = store(
        pack_row(docs, *passthrough_cols, **group_cols, n=counts_col).select(
            "row", *_GROUP_KEY, "n.*"
        )
    )

    base_failed = (
        f"n_words < {rules.min_words} "
        f"OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    feature_exprs = {
        f"x{dim}": f"if({base_failed}, NULL, asin(sqrt({ratio})) / {tolerance}D)"
        for dim, (ratio, tolerance) in enumerate(RATIO_FEATURES.items())
    }
    features_df = with_sql_columns(counts_df, base_failed=base_failed, **feature_exprs)
    estimates_df = _fit_group_estimates(
        features_df.filter("NOT base_failed"), list(feature_exprs), rules.support
    )

    dims = range(len(feature_exprs))
    squared_distance = " + ".join(
        f"(x{i} - center[{i}]) * inverse[{i}][{j}] * (x{j} - center[{j}])"
        for i in dims
        for j in dims
    )
    scored_df = with_sql_columns(
        null_safe_join(features_df, estimates_df, _GROUP_KEY),
        distance=f"sqrt(abs({squared_distance}))",
    )
    max_distance = chi_square_quantile(rules.confidence, len(feature_exprs)) ** 0.5
    return with_sql_columns(
        scored_df, kept=f"NOT base_failed AND distance <= {max_distance}D"
    )


def _fit_group_estimates(
    features_df: DataFrame, feature_cols: list[str], support: float
) -> DataFrame:
    """Estimate the robust `center` and `inverse` covariance for each language and source."""
    estimator = RobustFit(len(feature_cols), support)

    def fit_group(grid: pa.Table) -> pa.Table:
        grid = grid.sort_by([(col, "ascending") for col in feature_cols])
        points = _GRID_STEP * np.column_stack(
            [grid[col].to_numpy() for col in feature_cols]
        )
        center, covariance = estimator(points, grid["n_docs"].to_numpy())
        estimate = {
            "center": [center.tolist()],
            "inverse": [np.linalg.inv(covariance).tolist()],
        }
        return pa.table({name: grid[name][:1] for name in _GROUP_KEY} | estimate)

    quantized_df = with_sql_columns(
        features_df,
        **{col: f"int(rint({col} / {_GRID_STEP}D))" for col in feature_cols},
    )
    grid_df = aggregate(quantized_df, [*_GROUP_KEY, *feature_cols], n_docs="count(*)")
    schema = (
        "lang string, source string, center array<double>, inverse array<array<double>>"
    )
    return store(grid_df.groupBy(*_GROUP_KEY).applyInArrow(fit_group, schema))


def _count_features(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    symbol_counts = pc.count_substring_regex(words.distinct, SYMBOL_PATTERN).to_numpy()
    n_lines, n_distinct_lines = _count_lines(texts)
    return struct_array(
        n_words=words.counts,
        word_chars=words.total(word_lengths[words.codes]).astype(np.int64),
        n_symbols=words.total(symbol_counts[words.codes]).astype(np.int64),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=words.total(_in_repeated_window(words)).astype(np.int64),
        n_lines=n_lines,
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    line_codes = lines.dictionary_encode().indices.to_numpy()[has_word]
    distinct_line_text_indices = np.unique(text_indices << 32 | line_codes) >> 32
    n_texts = len(texts)
    return np.bincount(text_indices, minlength=n_texts), np.bincount(
        distinct_line_text_indices, minlength=n_texts
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the word occurrences covered by a window that repeats within its text."""
    last_offset = WINDOW_WORDS - 1
    starts = np.flatnonzero(words.owners[last_offset:] == words.owners[:-last_offset])
    windows = np.empty((len(starts), WINDOW_WORDS + 1), np.int32)
    windows[:, -1] = words.owners[starts]
    for offset in range(WINDOW_WORDS):
        windows[:, offset] = words.codes[starts + offset]
    key_type = pa.binary(windows.shape[1] * windows.itemsize)
    window_keys = pa.Array.from_buffers(
        key_type, len(windows), [None, pa.py_buffer(windows)]
    )
    window_codes = window_keys.dictionary_encode().indices.to_numpy()

    repeated_starts = starts[np.bincount(window_codes)[window_codes] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[repeated_starts + offset] = True
    return is_covered
