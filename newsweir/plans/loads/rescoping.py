"""Apply a revised local outlet rule to a store that was loaded under the previous rule."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.logic import is_true
from newsweir.functions.relevance import HOME, Relevance
from newsweir.operators.articles import LoadMetadata, select_new_records, parse_articles
from newsweir.operators.sizes import materialize_with_size, measure
from newsweir.plans.loads.rehearsals import create_working_copy
from newsweir.scratch import materialize, tidy
from newsweir.sources.snapshot import Snapshot
from newsweir.sources.store import ArticleStore

RESCOPE_LABEL = "rescope"


def rescope(
    store: ArticleStore,
    feed: DataFrame,
    old_rule: Relevance,
    new_rule: Relevance,
    metadata: LoadMetadata | None = None,
) -> tuple[int, int]:
    """Delete the articles that match only the old outlet rule, and insert those that match only the new one.

    Returns the deleted and inserted row counts. Deleted articles are first archived in full in the ``withdrawn`` table,
    and the store is then updated atomically, so the job is safe to interrupt and rerun.
    """
    mentions_country = is_true(
        F.array_contains("location_mentions.country_code", new_rule.country_code)
    )
    is_out_of_scope = (
        old_rule.local_outlet("media_outlet")
        & ~new_rule.local_outlet("media_outlet")
        & ~mentions_country
    )
    articles = store.articles.read()
    withdrawn = store.withdrawn.read()
    with tidy():
        newly_relevant = materialize(
            feed.filter(
                new_rule.local_outlet()
                & ~old_rule.local_outlet()
                & ~old_rule.mentions_country()
            )
        )
        # Treat ids withdrawn by this rule change as existing, so a duplicate feed record cannot reinsert them.
        existing = articles.unionByName(withdrawn.filter(is_out_of_scope))
        to_insert = select_new_records(
            newly_relevant, existing, measure(newly_relevant.select("gkgrecordid"))
        )
        to_insert, insert_size = materialize_with_size(
            parse_articles(to_insert, metadata or LoadMetadata(RESCOPE_LABEL))
        )
        to_delete, delete_size = materialize_with_size(articles.filter(is_out_of_scope))
        if delete_size.n_rows:
            store.withdrawn.append(
                to_delete.join(withdrawn, ["gkg_record_id", "loaded_at"], "left_anti")
            )
        if delete_size.n_rows or insert_size.n_rows:
            store.articles.exchange(is_out_of_scope, to_insert)
    return delete_size.n_rows, insert_size.n_rows


def relevance_rescope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply strict (whole domain label) outlet matching to a working copy, and report the action taken per article."""
    snapshot = Snapshot(spark, data_dir)
    metadata = LoadMetadata(RESCOPE_LABEL)
    store = create_working_copy(snapshot)
    rescope(store, snapshot.feed(), HOME, replace(HOME, strict_outlets=True), metadata)
    stored_articles = store.articles.read().withColumn(
        "action", F.when(metadata.wrote(), "added").otherwise("kept")
    )
    all_articles = stored_articles.unionByName(
        store.withdrawn.read().withColumn("action", F.lit("withdrawn"))
    )
    return all_articles.select(
        "gkg_record_id", "action", "published_at", "media_outlet", "url", "tone_raw"
    )
