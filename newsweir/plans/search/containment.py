"""Ad hoc searches. Each scans only the columns it needs, once and without a shuffle. String matching is exact."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.aggregates import tone
from newsweir.functions.lists import (
    contains_all,
    contains_any,
    select_struct_fields,
    string_array,
)
from newsweir.functions.logic import all_hold
from newsweir.sources.snapshot import Snapshot

RESULT_COLUMNS = ("gkg_record_id", "published_at", "media_outlet", "url")


def find_by_themes(
    articles: DataFrame,
    all_of: Collection[str] = (),
    any_of: Collection[str] = (),
    none_of: Collection[str] = (),
) -> DataFrame:
    """Return articles with every theme in ``all_of``, at least one in ``any_of`` and none in ``none_of``.

    Empty collections are ignored. Adds ``n_any``, the number of themes matched from ``any_of``.
    """
    condition = contains_all("theme_codes", string_array(all_of)) & ~contains_any(
        "theme_codes", string_array(none_of)
    )
    if any_of:
        condition &= contains_any("theme_codes", string_array(any_of))
    return articles.filter(condition).withColumn(
        "n_any", F.size(F.array_intersect("theme_codes", string_array(any_of)))
    )


def articles_by_themes(
    spark: SparkSession,
    data_dir: str,
    all_of: Collection[str] = ("MINING_COPPER", "GENERAL_OFFICIAL"),
    any_of: Collection[str] = ("NATURE_WATER", "NATURE_GLACIER", "MINING_TAILINGS"),
    none_of: Collection[str] = ("GENERAL_CRISIS",),
) -> DataFrame:
    """Search articles by theme. Defaults to official news on copper mining and water, excluding crises."""
    matches = find_by_themes(
        Snapshot(spark, data_dir).articles(), all_of, any_of, none_of
    )
    return matches.select(*RESULT_COLUMNS, tone(), "n_any")


def find_by_names(
    articles: DataFrame,
    organizations: Collection[str] = (),
    persons: Collection[str] = (),
) -> DataFrame:
    """Return articles that mention any of the organizations or persons, with a match flag for each entity type."""
    flags = {
        "has_organization": contains_any(
            "organization_names", string_array(organizations)
        ),
        "has_person": contains_any("person_names", string_array(persons)),
    }
    return articles.withColumns(flags).filter(
        F.col("has_organization") | F.col("has_person")
    )


def articles_by_names(
    spark: SparkSession,
    data_dir: str,
    organizations: Collection[str] = ("Minera Torvalque", "Banco Zelmirano"),
    persons: Collection[str] = ("Ilvarax Quenzor",),
) -> DataFrame:
    """Search articles by organization and person names."""
    matches = find_by_names(
        Snapshot(spark, data_dir).articles(), organizations, persons
    )
    return matches.select(*RESULT_COLUMNS, tone(), "has_organization", "has_person")


def find_by_location(articles: DataFrame, **fields: object) -> DataFrame:
    """Return articles in which a single location mention matches all the given field values.

    Adds the number of matching mentions, the number of distinct places among them, and the offset of the first.
    """

    def matches_fields(mention: Column) -> Column:
        return all_hold(mention[name] == value for name, value in fields.items())

    if not fields:
        raise ValueError("Name at least one location field to search by.")
    mentions = select_struct_fields(
        "location_mentions", *sorted({*fields, "feature_id", "char_offset"})
    )
    matches = articles.filter(F.exists(mentions, matches_fields)).withColumn(
        "matching", F.filter(mentions, matches_fields)
    )
    match_stats = {
        "n_mentions": F.size("matching"),
        "n_places": F.size(F.array_distinct(F.array_compact("matching.feature_id"))),
        "first_offset": F.array_min("matching.char_offset"),
    }
    return matches.withColumns(match_stats).drop("matching")


def articles_by_location(
    spark: SparkSession, data_dir: str, **fields: object
) -> DataFrame:
    """Search articles by location fields. Defaults to the towns of one region."""
    fields = fields or {"location_type": 4, "country_code": "CI", "adm1_code": "CI03"}
    matches = find_by_location(Snapshot(spark, data_dir).articles(), **fields)
    return matches.select(*RESULT_COLUMNS, "n_mentions", "n_places", "first_offset")


def find_by_outlet(articles: DataFrame, outlet: str) -> DataFrame:
    """Return the articles published by ``outlet``."""
    return articles.filter(F.col("media_outlet") == outlet)


def articles_by_outlet_and_time(
    spark: SparkSession,
    data_dir: str,
    outlet: str = "diarioquelmar.cl.example",
    start: date = date(2017, 1, 1),
    end: date = date(2019, 7, 1),
) -> DataFrame:
    """Return an outlet's articles published in ``[start, end)``. The bounds may be dates or datetimes."""
    matches = find_by_outlet(Snapshot(spark, data_dir).articles(start, end), outlet)
    return matches.select("gkg_record_id", "published_at", "media_type", "url", tone())


def find_in_quotes(
    articles: DataFrame, phrase: str, context_chars: int = 20
) -> DataFrame:
    """Return articles whose raw quotations contain ``phrase`` as a literal substring.

    Adds the hit count, the position of the first hit, and a snippet of that hit with up to ``context_chars`` code
    points on either side.
    """
    if not phrase:
        raise ValueError("The phrase to search for is empty.")
    quotes = F.col("mentioned_quotes")
    position = F.instr(quotes, phrase)
    snippet_start = F.greatest(position - context_chars, F.lit(1))
    matched_chars = F.length(quotes) - F.length(F.replace(quotes, F.lit(phrase)))
    return articles.filter(quotes.contains(phrase)).withColumns(
        {
            "n_hits": (matched_chars / len(phrase)).cast("int"),
            "first_position": position,
            "snippet": quotes.substr(
                snippet_start, position - snippet_start + len(phrase) + context_chars
            ),
        }
    )


def quote_search(
    spark: SparkSession, data_dir: str, phrase: str = "water rights"
) -> DataFrame:
    """Search the stored quotations for a phrase."""
    matches = find_in_quotes(Snapshot(spark, data_dir).articles(), phrase)
    return matches.select(*RESULT_COLUMNS, "n_hits", "first_position", "snippet")
