"""Thematic views: articles partitioned by research category, so that each category can be read independently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from newsweir.functions.aggregates import tone
from newsweir.operators.articles import LoadMetadata, select_new_records, parse_articles
from newsweir.operators.categories import Categories, Demand
from newsweir.operators.keys import semi_join_keys, anti_join_keys
from newsweir.operators.sizes import measure
from newsweir.plans.loads.rehearsals import create_working_copy
from newsweir.plans.loads.repair import REPAIR_LABEL, repair_themeless
from newsweir.scratch import materialize, materialize_with_metrics, new_folder, tidy
from newsweir.sources import schemas
from newsweir.sources.snapshot import Snapshot
from newsweir.sources.table import ParquetTable

_THEME_AND_ORGANIZATION = Demand(themes=1, organizations=1)
COMBINED_DEFINITIONS = {
    "mining": [_THEME_AND_ORGANIZATION],
    "financial_system": [_THEME_AND_ORGANIZATION],
    "environment": [_THEME_AND_ORGANIZATION, Demand(themes=2)],
    "corporate_governance": [_THEME_AND_ORGANIZATION, Demand(themes=2)],
}

VIEW_SCHEMA = StructType(
    [
        *schemas.ARTICLES,
        *[
            StructField(name, BooleanType())
            for name in ("via_theme", "via_organization")
        ],
        *[
            StructField(name, schemas.INT)
            for name in ("alternative", "n_themes", "n_organizations")
        ],
        StructField("category", schemas.TEXT),
        StructField("view", schemas.TEXT),
        StructField("published_year", schemas.INT),
    ]
)

_KEY_COLUMNS = ["category", "gkg_record_id"]
# An updated article keeps its ID but gets a new load timestamp.
_VERSION_COLUMNS = ["gkg_record_id", "loaded_at"]


def _partition_name(category: Column) -> Column:
    """Return the category name if it is valid on all file systems, otherwise its MD5 hash."""
    return F.when(category.rlike(r"^[a-z0-9][a-z0-9_-]{0,99}\z"), category).otherwise(
        F.md5(category)
    )


def _with_partition_columns(members_df: DataFrame) -> DataFrame:
    return members_df.withColumns(
        {
            "view": _partition_name(F.col("category")),
            "published_year": F.year("published_at"),
        }
    )


class ThematicViews:
    """A table with all article columns, partitioned by category and ``published_year``.

    Each task writes its articles directly to their category partitions, so publishing needs no shuffle. Superseded
    article versions are tombstoned and filtered out by :meth:`read` until the next publish removes them.
    """

    def __init__(self, spark: SparkSession, path: str):
        description = "One row per research category and article that belongs to it."
        self.table = ParquetTable(
            spark,
            path,
            VIEW_SCHEMA,
            description,
            partition_by=("view", "published_year"),
        )

    def publish(self, articles_df: DataFrame, categories: Categories) -> None:
        """Fully rebuild all views. Required when the rules change."""
        self.table.replace(
            _with_partition_columns(categories.members(articles_df, explained=True))
        )

    def add(self, articles_df: DataFrame, categories: Categories) -> None:
        """Append articles to the views that do not already contain them, without rewriting existing data."""
        with tidy():
            members_df = materialize(categories.members(articles_df, explained=True))
            keys_df = members_df.select(_KEY_COLUMNS)
            self.table.append(
                _with_partition_columns(
                    anti_join_keys(members_df, self.read(), keys_df, measure(keys_df))
                )
            )

    def follow(
        self,
        changed_df: DataFrame,
        categories: Categories,
        deleted_df: DataFrame | None = None,
    ) -> None:
        """Idempotently apply the inserts and updates in ``changed_df`` and the deletes in ``deleted_df``.

        Only rows for the affected articles are written, regardless of the size of the views.
        """
        current_versions_df = changed_df.select(_VERSION_COLUMNS)
        affected_ids_df = (
            current_versions_df.union(deleted_df.select(_VERSION_COLUMNS))
            if deleted_df
            else current_versions_df
        ).select("gkg_record_id")
        existing_df = semi_join_keys(
            self.read().select(_VERSION_COLUMNS),
            affected_ids_df,
            measure(affected_ids_df),
        ).distinct()
        with tidy():
            existing_df = materialize(existing_df)
            stale_df = existing_df.join(
                current_versions_df, "gkg_record_id", "left_semi"
            ).join(current_versions_df, _VERSION_COLUMNS, "left_anti")
            if deleted_df:
                stale_df = stale_df.union(
                    existing_df.join(deleted_df, _VERSION_COLUMNS, "left_semi")
                )
            stale_df, n_stale = materialize_with_metrics(stale_df, F.count("*"))
            if n_stale:
                self._retired().append(stale_df)
        self.add(changed_df, categories)

    def read(self, category: str | None = None) -> DataFrame:
        """Read all views, or a single category using partition pruning."""
        df = self.table.read()
        if category is not None:
            df = df.filter(
                (F.col("view") == _partition_name(F.lit(category)))
                & (F.col("category") == category)
            )
        return df.join(self._retired().read(), _VERSION_COLUMNS, "left_anti").select(
            df.drop("view").columns
        )

    def _retired(self) -> ParquetTable:
        path = f"{self.table.current_folder() or self.table.path}/_retired"
        return ParquetTable(
            self.table.spark,
            path,
            StructType([VIEW_SCHEMA[name] for name in _VERSION_COLUMNS]),
        )

    def sizes(self, count_col: str) -> DataFrame:
        """Return the article count of each category's view in a column named ``count_col``."""
        return self.read().groupBy("category").agg(F.count("*").alias(count_col))


def thematic_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and return each category's articles with the rule types they matched."""
    snapshot = Snapshot(spark, data_dir)
    views = ThematicViews(spark, new_folder(spark, "views"))
    views.publish(snapshot.articles(), Categories(snapshot.rules()))
    return views.read().select(
        *_KEY_COLUMNS,
        "via_theme",
        "via_organization",
        "published_at",
        "media_outlet",
        "url",
        tone(),
    )


def thematic_views_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views, append new articles from the staged batch, and return category counts before and after."""
    snapshot = Snapshot(spark, data_dir)
    views = ThematicViews(spark, new_folder(spark, "views"))
    categories = Categories(snapshot.rules())
    views.publish(snapshot.articles(), categories)
    before_df = materialize(views.sizes("n_before"))
    staged_df = snapshot.staging()
    new_records_df = select_new_records(
        staged_df, snapshot.articles(), measure(staged_df.select("gkgrecordid"))
    )
    views.add(parse_articles(new_records_df, LoadMetadata()), categories)
    counts_df = categories.names.join(before_df, "category", "left").join(
        views.sizes("n_after"), "category", "left"
    )
    n_added = (F.col("n_after") - F.col("n_before")).alias("n_added")
    return counts_df.fillna(0).select("category", "n_before", n_added, "n_after")


def combined_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish views using combined theme and organization criteria, and return each article's match details."""
    snapshot = Snapshot(spark, data_dir)
    views = ThematicViews(spark, new_folder(spark, "views"))
    views.publish(
        snapshot.articles(), Categories(snapshot.rules(), COMBINED_DEFINITIONS)
    )
    match_cols = ["alternative", "n_themes", "n_organizations"]
    return views.read().select(
        *_KEY_COLUMNS, *match_cols, "published_at", "media_outlet", "url", tone()
    )


def views_follow_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views, repair a working copy of the store, sync the views, and return each row's change type."""
    snapshot = Snapshot(spark, data_dir)
    views = ThematicViews(spark, new_folder(spark, "views"))
    store = create_working_copy(snapshot)
    categories = Categories(snapshot.rules())
    load_metadata = LoadMetadata(REPAIR_LABEL)
    views.publish(store.articles.read(), categories)
    before_df = materialize(
        views.read().select(*_KEY_COLUMNS, F.struct("url", "tone_raw").alias("old"))
    )
    repair_themeless(store, snapshot.feed(), stamp=load_metadata)
    views.follow(store.articles.read().filter(load_metadata.wrote()), categories)

    after_df = views.read().select(
        *_KEY_COLUMNS, "loaded_at", F.struct("url", "tone_raw").alias("new")
    )
    matched_change_type = F.when(load_metadata.wrote(), "updated").otherwise("kept")
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise(matched_change_type)
    )
    diff_df = before_df.join(after_df, _KEY_COLUMNS, "full").withColumns(
        {"change": change_type, "shown": F.coalesce("new", "old")}
    )
    return diff_df.select(*_KEY_COLUMNS, "change", "shown.*")
