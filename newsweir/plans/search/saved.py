"""Evaluate any number of saved searches in a single pass over the articles.

Testing every search against every article would require a cross join. Instead, each search is indexed by the values
of its most selective condition, called its anchor. Articles are joined to searches on those values, and the remaining
conditions are evaluated only on the resulting candidate pairs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.lists import (
    contains_all,
    contains_any,
    map_by_kind,
    string_array,
)
from newsweir.functions.logic import all_hold
from newsweir.functions.periods import Grain, truncate_to_month
from newsweir.operators.joins import join_lookup
from newsweir.sources.snapshot import Snapshot

_SEARCHED_COLUMNS = (
    "gkg_record_id",
    "published_at",
    "media_outlet",
    "theme_codes",
    "organization_names",
    "person_names",
)
_SEARCH_LISTS = ("all_themes", "any_organizations", "any_persons")


def _anchor_columns() -> dict[str, tuple[Column, Column]]:
    """Map each anchor kind to its (search, article) arrays of join keys, most selective kind first.

    The search array is null if the search has no condition of that kind.
    """

    def array_or_null(value: Column) -> Column:
        return F.when(value.isNotNull(), F.array(value))

    months = Grain.MONTH.starts(F.col("from_day"), F.col("to_day")).cast(
        "array<string>"
    )
    return {
        "person": (F.col("any_persons"), F.col("person_names")),
        "organization": (F.col("any_organizations"), F.col("organization_names")),
        "outlet": (array_or_null(F.col("wanted_outlet")), F.array("media_outlet")),
        "theme": (array_or_null(F.col("anchor_theme")), F.col("theme_codes")),
        "country": (array_or_null(F.col("country_code")), F.col("countries")),
        "month": (
            months,
            F.array(truncate_to_month(F.col("published_at")).cast("string")),
        ),
        "everything": (string_array([""]), string_array([""])),
    }


def _meets_all_conditions() -> Column:
    day = F.col("published_at").cast("date")
    predicates = {
        "all_themes": contains_all("theme_codes", F.col("all_themes")),
        "any_organizations": contains_any(
            "organization_names", F.col("any_organizations")
        ),
        "any_persons": contains_any("person_names", F.col("any_persons")),
        "country_code": F.array_contains("countries", F.col("country_code")),
        "wanted_outlet": F.col("media_outlet") == F.col("wanted_outlet"),
        "from_day": day >= F.col("from_day"),
        "to_day": day < F.col("to_day"),
    }
    return all_hold(
        F.isnull(column) | predicate for column, predicate in predicates.items()
    )


def _is_first_match() -> Column:
    """Deduplicate article-search pairs that join on several anchor values by keeping only the smallest value."""
    kind = F.col("kind")
    shared_names = F.when(
        kind == "person", F.array_intersect("any_persons", "person_names")
    ).when(
        kind == "organization",
        F.array_intersect("any_organizations", "organization_names"),
    )
    return F.col("anchor") == F.coalesce(F.array_min(shared_names), "anchor")


def with_anchor_theme(searches: DataFrame, theme_counts: DataFrame | None) -> DataFrame:
    """Add ``anchor_theme``, the least frequent theme in ``all_themes``.

    Themes missing from ``theme_counts`` are treated as rarest. Without counts, the last theme in sort order is used.
    """
    if theme_counts is None:
        return searches.withColumn("anchor_theme", F.array_max("all_themes"))
    required_themes = searches.select(
        "all_themes", F.explode("all_themes").alias("theme")
    )
    with_counts = required_themes.join(
        theme_counts.select("theme", "n_articles"), "theme", "left"
    )
    rarest_theme = F.min(F.struct("n_articles", "theme"))["theme"].alias("anchor_theme")
    return searches.join(
        with_counts.groupBy("all_themes").agg(rarest_theme), "all_themes", "left"
    )


def match_searches(
    articles: DataFrame, searches: DataFrame, theme_counts: DataFrame | None = None
) -> DataFrame:
    """Return one row per search and article that meets all its conditions. Null fields and empty lists are ignored.

    ``theme_counts`` (theme, n_articles), e.g. from an earlier theme frequency report, reduces the number of candidate
    articles for multi-theme searches. Stale counts affect performance but never the result.
    """
    anchors = _anchor_columns()
    cleaned = {
        name: F.array_except(name, string_array([None])) for name in _SEARCH_LISTS
    }
    searches = searches.withColumns(
        {name: F.when(F.size(values) > 0, values) for name, values in cleaned.items()}
    )
    searches = with_anchor_theme(searches, theme_counts)
    anchor_maps = [
        F.when(values.isNotNull(), map_by_kind({kind: values}))
        for kind, (values, _) in anchors.items()
    ]
    search_index = _explode_anchors(
        searches.withColumnRenamed("media_outlet", "wanted_outlet"),
        F.coalesce(*anchor_maps),
    )

    searchable = articles.select(
        *_SEARCHED_COLUMNS, F.col("location_mentions.country_code").alias("countries")
    )
    keyed_articles = _explode_anchors(
        searchable, map_by_kind({kind: values for kind, (_, values) in anchors.items()})
    )
    matches = join_lookup(keyed_articles, search_index, ["kind", "anchor"]).filter(
        _meets_all_conditions() & _is_first_match()
    )
    return matches.select("search_id", "gkg_record_id", "published_at")


def _explode_anchors(df: DataFrame, anchors_by_kind: Column) -> DataFrame:
    by_kind = df.select("*", F.explode(anchors_by_kind).alias("kind", "anchors"))
    return by_kind.withColumn("anchor", F.explode(F.array_distinct("anchors"))).drop(
        "anchors"
    )


def saved_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches for all of the researchers' saved searches."""
    snapshot = Snapshot(spark, data_dir)
    return match_searches(snapshot.articles(), snapshot.searches())
