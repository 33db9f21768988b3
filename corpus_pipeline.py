"""Pipeline that turns raw documents into a shuffled, tokenized training mixture.

Each stage consumes the full output of the previous one. All stages except the last return only
the columns of the documents table. The first stage drops rows with null or empty text, the second
drops duplicate rows, and empty input produces empty output. See each operator's documentation for
how it handles such rows when a stage is run on its own.

Output rows are shuffled across files, but Parquet does not preserve order between files, so row
order is not guaranteed. For a deterministic order, use the `shuffle_key` that `mix_sources`
returns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from aquagrade.llm.byte_pairs import encode_and_decode
from aquagrade.llm.exact_copies import drop_exact_copies
from aquagrade.llm.frames import materialize_result, text_or_empty
from aquagrade.llm.jaccard_join import drop_near_duplicates
from aquagrade.llm.jobs import (
    DOCUMENT_COLUMNS,
    load_multilingual_vocabulary,
    read_documents,
)
from aquagrade.llm.mixing import mix_sources
from aquagrade.llm.quality_rules import drop_low_quality


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers by language and source."""
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the smallest id."""
    return drop_exact_copies(docs.select(*DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.75 on five-word shingles)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag in `lossless` whether it decodes to the original bytes."""
    return encode_and_decode(docs, load_multilingual_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == text_or_empty().cast("binary")).alias("lossless"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("mix_sources", mix_to_target_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run STAGES on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
