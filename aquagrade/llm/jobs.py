"""Jobs that run the corpus operators with production settings on a folder of tables.

The folder contains `documents.parquet`, `labels.parquet` for the quality classifier, and
`embeddings.parquet` for hard negative mining. Tokenizer files are read from `tokenizer_dir`, which
defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, octet_length, sha2, unhex

from aquagrade.llm.alignment import align_tokens, count_links, tokenize_with_both
from aquagrade.llm.byte_pairs import Vocabulary, encode_and_decode
from aquagrade.llm.cached_tokenizers import CACHE_BYTES, CachedTokenizer
from aquagrade.llm.exact_copies import mark_exact_copies
from aquagrade.llm.frames import store, text_or_empty
from aquagrade.llm.hard_negatives import mine_hard_negatives
from aquagrade.llm.jaccard_join import near_duplicate_groups
from aquagrade.llm.language_id import tag_languages, train_language_tagger
from aquagrade.llm.line_dedup import drop_similar_lines
from aquagrade.llm.mixing import mix_sources
from aquagrade.llm.packing import split_into_pieces, pack_pieces
from aquagrade.llm.pseudo_likelihood import (
    score_pseudo_likelihood,
    shard_corpus,
    train_masked_model,
)
from aquagrade.llm.quality_classifier import score_quality, train_quality_classifier
from aquagrade.llm.quality_rules import evaluate_documents
from aquagrade.llm.sharding import assign_shards

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
N_SHARDS = 24
QUALITY_THRESHOLD = 0.3

# Hold out 20% of the documents, plus any with a null id, to measure accuracy.
IS_HELD_OUT = "nvl(crc32(string(doc_id)) % 5 = 0, true)"
IS_ANCHOR = "vec_id % 100 = 0"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select(*DOCUMENT_COLUMNS)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.from_rank_file(tokenizer_file(RANK_FILE, tokenizer_dir))


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and the results of the base rules and the robust outlier test."""
    return evaluate_documents(read_documents(spark, folder))


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return encode_and_decode(read_documents(spark, folder), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language and language spans, fitting on the training split."""
    docs = read_documents(spark, folder).withColumn("held_out", expr(IS_HELD_OUT))
    tagger = train_language_tagger(docs.filter("NOT held_out"))
    return tag_languages(docs, tagger).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return near_duplicate_groups(read_documents(spark, folder))


def balanced_shards(
    spark: SparkSession, folder: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts.

    A document's size is its UTF-8 length plus 8 bytes for its id. The sharding strategy (`law`) is
    based on bytes rather than keys, so a row's shard after adding one more shard cannot be
    predicted and `grown_shard` is null.
    """
    records = read_documents(spark, folder).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        unhex(sha2(text_or_empty(), 256)).alias("digest"),
    )
    sharded = assign_shards(
        records, n_shards, col("size"), col("digest"), col("doc_id")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark exact duplicates, flagging the document with the largest id in each group as `kept`."""
    docs = read_documents(spark, folder).withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    marked = mark_exact_copies(docs, keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def pseudo_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on the whole corpus."""
    corpus = shard_corpus(read_documents(spark, folder))
    scored = score_pseudo_likelihood(corpus, train_masked_model(corpus))
    return scored.select("doc_id", "n_tokens", "log_probability", "pseudo_perplexity")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, fitting on the training split."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(f"NOT {IS_HELD_OUT}")
    return score_quality(docs, train_quality_classifier(docs, labels)).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least 0.75."""
    deduplicated = drop_similar_lines(read_documents(spark, folder))
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine triplets for every 100th vector: its top five positives, with five negatives each."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return mine_hard_negatives(embeddings, expr(IS_ANCHOR))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    tokenizer = CachedTokenizer.from_json(
        spark, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    )
    docs = read_documents(spark, folder)
    pieces = split_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    checksummed = pieces.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def token_alignment(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' tokens in each document and report how frequent those links are."""
    a_file, b_file = (
        tokenizer_file(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS
    )
    cache_bytes = CACHE_BYTES // 2
    a = CachedTokenizer.from_json(
        spark, a_file, specials_are_text=True, cache_bytes=cache_bytes
    )
    b = CachedTokenizer.from_sentencepiece(spark, b_file, cache_bytes)
    tokenized = tokenize_with_both(read_documents(spark, folder), a, b)
    tokenized = store(tokenized.select("doc_id", "a_ids", "b_ids"))
    return align_tokens(tokenized, a, b, count_links(tokenized, a, b)).selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_groups AS n_links",
        "n_best",
        "count_sum",
        "if(n_groups = 0, '', sha2(alignment, 256)) AS groups_sha256",
    )
