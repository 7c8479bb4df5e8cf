"""Replace articles that were stored without themes. This is the only exception to the first-write-wins rule."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.functions.parsing import has_blocks
from newsweir.functions.records import is_valid_record
from newsweir.functions.relevance import HOME, Relevance
from newsweir.operators.articles import LoadMetadata, parse_articles
from newsweir.operators.copies import deduplicate_records
from newsweir.operators.keys import semi_join_keys
from newsweir.operators.sizes import measure
from newsweir.scratch import materialize, materialize_with_metrics, tidy
from newsweir.sources.store import ArticleStore

REPAIR_LABEL = "repair"


def is_themeless() -> Column:
    """Return a predicate matching articles with an empty ``theme_codes`` array."""
    return F.size("theme_codes") == 0


@dataclass(frozen=True)
class Repairs:
    """Replacement rows for all articles with no themes: ``n_repaired`` repaired records, and the rest unchanged."""

    articles: DataFrame
    n_repaired: int


def find_repairs(
    articles: DataFrame,
    feed: DataFrame,
    stamp: LoadMetadata,
    relevance: Relevance = HOME,
) -> Repairs:
    """Find the best feed record with themes for each article that has none. Other articles are excluded from the joins."""
    themeless = materialize(articles.filter(is_themeless()))
    ids = themeless.select(F.col("gkg_record_id").alias("gkgrecordid"))
    candidates = feed.filter(
        relevance.holds() & has_blocks(F.col("v2themes")) & is_valid_record()
    )
    replacements = deduplicate_records(
        semi_join_keys(candidates, ids, measure(ids))
    ).join(ids, "gkgrecordid", "left_semi")
    repaired, n_repaired = materialize_with_metrics(
        parse_articles(replacements, stamp), F.count("*")
    )
    unrepaired = themeless.join(
        repaired.select("gkg_record_id"), "gkg_record_id", "left_anti"
    )
    return Repairs(repaired.unionByName(unrepaired), n_repaired)


def repair_themeless(
    store: ArticleStore,
    feed: DataFrame,
    *,
    relevance: Relevance = HOME,
    stamp: LoadMetadata | None = None
) -> int:
    """Atomically repair articles with no themes and return the number repaired. Skip the rewrite if that is zero."""
    with tidy():
        repairs = find_repairs(
            store.articles.read(), feed, stamp or LoadMetadata(REPAIR_LABEL), relevance
        )
        if repairs.n_repaired:
            store.articles.exchange(is_themeless(), repairs.articles)
    return repairs.n_repaired
