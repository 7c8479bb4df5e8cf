"""Builders for small test corpora. All text, addresses and personal data are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string"
PAGES = "page_id long, url string, html string"

SYLLABLES = {
    "en": "th the ing wh ed ly sh ea ou and".split(),
    "de": "sch ung keit ein ü ß ver ich tz ge".split(),
    "fr": "eau é è oi que eux ç ment ier ai".split(),
}

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key row count salt length size offset kept stays shard lot fingerprint component_id language score piece host "
    "spans weight target block partition"
).split()

EDGE_CASE_ROWS = [
    (900, None, None, None),
    (901, "", "en", "a"),
    (902, " \t\r\n\x0b\x0c", "", ""),
    (903, "One", "en", "a"),
    (904, "ÀB İ ß x y \x1c é 😀 \x00 z", "xx-Latn", "b"),
    (905, "the same row twice over", "en", "b"),
    (905, "the same row twice over", "en", "b"),
    (None, "a row that has no id", "en", "a"),
    (-7, "x" * 30_000, "en", None),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(f"{seed} {lang}")
    syllables = SYLLABLES[lang]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3])))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return spark.createDataFrame(
        [(*row, *("en", "a")[len(row) - 2 :]) for row in rows], DOCUMENTS
    ).coalesce(3)


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PAGES).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("mine")
        for name in [*CLASHING_NAMES, "a.b"]
        if name not in rows.columns
    }
    return rows.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def collect_by_id(rows: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in rows.collect()}
