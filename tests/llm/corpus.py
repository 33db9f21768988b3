"""Helpers for building small document tables. All text, including junk text, is synthetic."""

import random
import re
import zlib
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = ("ka", "lo", "mi", "tu", "ren", "sa", "po", "ni", "del", "va", "ti", "mor")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\n\nLead and trail\n\n",
    "no break spaces\x1cor\x85separators",
    "É é 漢字 😀 é \x00 İ",
    "it's <b>#1</b> & 100% | $5 *",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(generate_words(rng, n_words, syllables))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def table(
    spark: SparkSession, rows: Iterable[dict], clashing: Sequence[str] = ()
) -> DataFrame:
    """Build a multi-partition DataFrame with an extra string column for each `clashing` name."""
    df = spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMA)).repartition(3)
    return df.withColumns({name: lit("extra") for name in clashing})


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def query_documents(base_dir: str, sql: str) -> list[dict]:
    return query_table(base_dir, "documents", sql)


def query_table(base_dir: str, name: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.from_arrow(pq.read_table(f"{base_dir}/{name}.parquet")).create(name)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
