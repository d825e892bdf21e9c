"""Builders for small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ein ung ch ge ver keit ü tz pf".split(),
    "fr": "é eau ai ou ment è ç oi que ier".split(),
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """id version row start anchor salt text_hash tokens rows fingerprint cohort point
    window copies rate spans kept leaks host wrapper distance n_words domain odd.name""".split()

_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)


def generate_text(seed: object, num_words: int = 60, lang: str = "en") -> str:
    rng = Random(f"{seed} {lang}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of up to three partitions from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in padded_rows],
        _DOCUMENT_SCHEMA,
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank, tiny and huge texts, and duplicate rows and ids."""
    duplicate_row = (-5, generate_text("twice"), "en", "web")
    return [
        (-1, None, None, None),
        (-2, "", "en", None),
        (-3, " \t\n\r\x0b\x0c ", None, "web"),
        (-4, "Wörd\x00 🙂", "", ""),
        duplicate_row,
        duplicate_row,
        (-6, generate_text("one of two"), None, None),
        (-6, generate_text("two of two"), "en", "web"),
        (None, generate_text("no id"), "en", "web"),
        (2**62, generate_text("long", 50_000), "en", "web"),
        (-7, "a" * 100_000, "en", "web"),
        (-8, "la " * 5_000, "en", "web"),
    ]
