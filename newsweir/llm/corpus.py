"""Readers for the corpus tables, and helpers that extract document metadata from web pages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Matches the numeric id at the end of a URL path, e.g. /en/7817, /en/7817/ or /en/7817.html?page=2.
_DOC_ID_PATTERN = r"^[^?#]*[^/?#]/([0-9]+)(?:/|\.[A-Za-z]+)?(?:[?#]|\z)"
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[/?#:]|\z)"


@dataclass(frozen=True)
class Corpus:
    """Reads corpus tables from ``<folder>/<table>.parquet``."""

    spark: SparkSession
    folder: str

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def pages(self) -> DataFrame:
        """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def labels(self) -> DataFrame:
        """Read the quality labels for a subset of the documents: ``doc_id`` and ``quality`` (0 or 1)."""
        return self._read("labels")

    def embeddings(self) -> DataFrame:
        """Read the embeddings: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL or bare hostname, or an empty string if there is none."""
    return F.coalesce(
        F.regexp_extract(F.lower(F.trim(url)), _HOST_PATTERN, 1), F.lit("")
    )


def extract_page_attributes(pages: DataFrame, **attributes: Column) -> DataFrame:
    """Return the given page ``attributes`` for each ``doc_id``, without shuffling the HTML.

    The ``doc_id`` is parsed from the end of the ``url`` path. If several pages match, the smallest ``page_id`` is used.
    """
    doc_id = (
        F.regexp_extract("url", _DOC_ID_PATTERN, 1).try_cast("long").alias("doc_id")
    )
    page = F.struct(
        "page_id", *[column.alias(name) for name, column in attributes.items()]
    ).alias("page")
    doc_pages = pages.select(doc_id, page).filter(F.col("doc_id").isNotNull())
    return (
        doc_pages.groupBy("doc_id")
        .agg(F.min("page").alias("page"))
        .select("doc_id", "page.*")
        .drop("page_id")
    )
