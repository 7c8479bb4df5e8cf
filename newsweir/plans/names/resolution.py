"""Entity resolution for name mentions, based on spelling and article themes.

1. Spellings that match after normalizing case, accents, punctuation and legal form share a *form*, keyed 'kind:core'.
2. A form that matches another except for missing letters or a missing word is merged into it if their themes agree.
3. A name whose articles fall into groups with almost no distinctive themes in common is split into namesakes.

All decisions are made on counts aggregated per form, then joined back to the mentions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsweir.functions.aggregates import most_frequent_value
from newsweir.functions.lists import NAME_COLUMNS
from newsweir.functions.spelling import canonicalise_name
from newsweir.operators.components import find_roots
from newsweir.operators.joins import join_lookup
from newsweir.operators.mentions import (
    count_values,
    explode_values_by_kind,
    explode_distinct_values,
)
from newsweir.operators.sizes import materialize_with_size
from newsweir.plans.names import namesakes, shortenings
from newsweir.scratch import materialize, materialize_with_metrics
from newsweir.sources.snapshot import Snapshot


def resolve_entities(articles: DataFrame) -> DataFrame:
    """Return one row per article and name, with an ``entity_id`` and its canonical spelling, ``entity_name``."""
    mentions = explode_values_by_kind(
        articles, NAME_COLUMNS, "name", "gkg_record_id", "theme_codes"
    )
    spellings = mentions.groupBy("kind", "name").agg(F.count("*").alias("n_spelled"))
    spellings = materialize(
        spellings.withColumn(
            "form",
            F.concat_ws(":", "kind", canonicalise_name(F.col("name"), F.col("kind"))),
        )
    )
    join_attributes = partial(_join_form_attributes, spellings)

    is_tested = (F.col("form") == F.col("entity")) & F.isnotnull("traits")
    entities, n_tested = materialize_with_metrics(
        _describe_forms(spellings, mentions, articles), F.count_if(is_tested)
    )

    # Few names are ambiguous. Disambiguating them first keeps the theme arrays out of the large join.
    with_traits = join_attributes(
        mentions,
        entities.filter(F.isnotnull("traits")).select("form", "entity", "traits"),
    )
    ambiguous_entities = entities.join(
        namesakes.find_namesakes(with_traits, n_tested), "entity"
    )
    numbered = join_attributes(
        mentions, ambiguous_entities.select("form", "bearers"), "left"
    )
    numbered = numbered.select(
        "gkg_record_id",
        "kind",
        "name",
        namesakes.assign_namesake_number().alias("bearer"),
    )
    resolved = join_attributes(
        numbered, entities.select("form", "entity", "entity_name")
    )
    entity_id = F.concat_ws("#", "entity", "bearer").alias("entity_id")
    return resolved.select("gkg_record_id", "kind", "name", entity_id, "entity_name")


def entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every name in the store to an organization or person."""
    return resolve_entities(Snapshot(spark, data_dir).articles())


def _join_form_attributes(
    spellings: DataFrame, mentions: DataFrame, facts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the per-form attributes in ``facts`` to mentions via ``spellings``, so each spelling is normalized once."""
    return join_lookup(mentions, spellings.join(facts, "form"), ["kind", "name"], how)


def _describe_forms(
    spellings: DataFrame, mentions: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return each ``form`` with its ``entity``, ``entity_name`` and, for frequently mentioned entities, ``traits``."""
    forms, size = materialize_with_size(_count_forms(spellings))
    candidates = materialize(shortenings.find_candidates(forms, size))

    frequent_forms = forms.filter(
        F.col("n_form") >= namesakes.MIN_ARTICLES_TO_SPLIT
    ).select("form", "n_form")
    forms_to_profile = frequent_forms.union(
        shortenings.forms_to_compare(candidates)
    ).distinct()
    contexts = _join_form_attributes(
        spellings, mentions.drop("gkg_record_id"), forms_to_profile
    )
    profiles, profiles_size = materialize_with_size(
        _build_theme_profiles(contexts, articles)
    )

    entities = _with_entities(
        forms,
        find_roots(shortenings.confirm_candidates(candidates, profiles, profiles_size)),
    )
    return entities.join(
        namesakes.find_traits(profiles, profiles_size), "entity", "left"
    )


def _count_forms(spellings: DataFrame) -> DataFrame:
    """Return each ``form`` with its mention count, ``n_form``, and most frequent spelling, ``usual_name``."""
    canonical_name = most_frequent_value("name", "n_spelled").alias("usual_name")
    return spellings.groupBy("form").agg(
        F.sum("n_spelled").alias("n_form"), canonical_name
    )


def _build_theme_profiles(mentions: DataFrame, articles: DataFrame) -> DataFrame:
    """Build a TF-IDF theme profile for each form, with one row per form and theme.

    ``n_with`` is how many of the form's ``n_form`` mentions have the theme, ``base_rate`` is the share of all articles
    with the theme, and ``weight`` is the theme's L2-normalized TF-IDF weight.
    """
    grouped = explode_distinct_values(
        mentions, "theme_codes", "theme", "form", "n_form"
    ).groupBy("form", "n_form", "theme")
    theme_counts = count_values(articles, "theme_codes", "theme")
    base_rates = theme_counts.withColumn(
        "base_rate", F.col("n_articles") / articles.agg(F.count("*")).scalar()
    )
    with_rates = join_lookup(
        grouped.agg(F.count("*").alias("n_with")),
        base_rates,
        ["theme"],
        weight="n_articles",
    )
    tf_idf = F.col("n_with") * -F.log("base_rate")
    # Each window partition is bounded by the size of the theme vocabulary.
    l2_norm = F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("form")))
    return with_rates.withColumn("weight", F.try_divide(tf_idf, l2_norm)).drop(
        "n_articles"
    )


def _with_entities(forms: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each form to its ``entity`` (its root, or most complete, form) and that form's most frequent spelling."""
    linked = forms.join(roots.toDF("form", "fullest"), "form", "left")
    linked = linked.select(
        "form", "n_form", F.coalesce("fullest", "form").alias("entity")
    )
    return linked.join(
        forms.select("form", "usual_name").toDF("entity", "entity_name"), "entity"
    )
