"""Small synthetic corpora for the tests."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.tables import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "block",
    "component",
    "count",
    "excerpt",
    "found",
    "key",
    "label",
    "lane",
    "length",
    "owner",
    "row",
    "shard",
    "size",
    "source_key",
    "target",
    "token",
    "turn",
    "odd.name",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "12 34",
    "Ünï cödé 🙂 joined too \x00 \x1c",
    "a b c a b c\na b c\n\n \na b c\n \n",
    "x" * 70_000,
    "la " * 30_000,
)
_SYLLABLES = {
    "north": ("sk", "ør", "va", "ll", "en", "hj"),
    "south": ("qui", "to", "ña", "ri", "os", "za"),
    "east": ("да", "ни", "ко", "ст", "ра", "ву"),
}
LANGUAGES = tuple(_SYLLABLES)


def generate_text(rng: Random, num_words: int, language: str = "south") -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize()
        for start in range(0, num_words, 9)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a corpus from (id, text) rows with optional language and source, adding the ``CLASHING_NAMES`` columns."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), len(row[1]) if row[1] else None)
        for row in rows
    ]
    return create_small_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    )


def make_corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a corpus with sequential ids starting at 0."""
    return documents(spark, list(enumerate(texts)))


def by_id(result: DataFrame) -> list[dict]:
    """Collect a result as dicts sorted by ``doc_id``."""
    return result.toArrow().sort_by("doc_id").to_pylist()


def to_string_array(texts: list[str]) -> pa.Array:
    return pa.array(texts, pa.string())
