"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Edge cases for word splitting, case folding and tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "  It's  WE'RE\n\nI'll   don't  ",
    "Zeile eins\r\nZeile zwei\n\n\n",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|>",
    "ΟΔΥΣΣΕΥΣ İstanbul STRAẞE ǅ",
    "cafe\N{COMBINING ACUTE ACCENT} café \N{COMBINING ACUTE ACCENT}alone",
    "no\xa0break\N{EM SPACE}em\N{IDEOGRAPHIC SPACE}wide\x85next\N{LINE SEPARATOR}line !\x1c! \N{ZERO WIDTH SPACE}",
    "日本語のテキスト、12345 ½ ٣",
    "emoji 👩🏽 🇫🇷 and \x00 a null",
    "x" * 5000,
    "ab " * 3000,
]


def generate_prose(
    seed: int, n_words: int, syllables: str = "ta ri mo sen lu ka po ne dis ver an ol"
) -> str:
    """Generate sentences of random pseudo-words, four sentences per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def perturb_text(text: str, seed: int, n_edits: int) -> str:
    """Return the text with randomly chosen words replaced or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", f"edit{rng.randrange(10**6)}"]
        )
    return " ".join(words)


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_benchmark_df(spark: SparkSession, items: list[tuple]) -> DataFrame:
    """Build a benchmark DataFrame from (item_id, text) tuples."""
    return make_df(spark, "item_id BIGINT, text STRING", items)


def documents(spark: SparkSession, texts: list[str | None] | list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) tuples, or from plain texts with sequential ids starting at 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id BIGINT, text STRING", rows)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dicts indexed by the `key` column, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_sample_table(data_dir: str, table: str) -> list[dict]:
    """Read the rows of a sample table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config option, resetting it to its default on exit."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
