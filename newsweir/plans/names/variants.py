"""Name variant detection based on spelling alone."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsweir.functions.aggregates import most_frequent_value
from newsweir.functions.lists import NAME_COLUMNS, distinct_values, map_by_kind
from newsweir.functions.spelling import normalise_name, remove_substring
from newsweir.operators.components import with_component
from newsweir.operators.deletions import assign_text_ids, generate_deletion_keys
from newsweir.operators.joins import with_group_stats
from newsweir.operators.mentions import (
    count_values,
    is_first_occurrence,
    explode_sorted_entries,
)
from newsweir.scratch import materialize
from newsweir.sources.snapshot import Snapshot


def unify_spellings(articles: DataFrame) -> DataFrame:
    """Group spellings that differ only in case, accents or spacing, returning one row per spelling.

    Each group's canonical name is the spelling with the highest article count.
    """

    def build_name_entry(name: Column) -> Column:
        return F.struct(normalise_name(name).alias("folded_name"), name.alias("name"))

    name_lists = map_by_kind(
        {kind: F.col(column) for kind, column in NAME_COLUMNS.items()}
    )
    by_kind = articles.select(F.explode(name_lists).alias("kind", "names"))
    spellings = (
        explode_sorted_entries(
            by_kind, F.transform(distinct_values("names"), build_name_entry), "kind"
        )
        .filter(F.col("entry.folded_name") != "")
        .groupBy("kind", "entry.name", "entry.folded_name")
        .agg(
            F.count("*").alias("n_articles"),
            F.count_if(is_first_occurrence("folded_name")).alias("n_opening"),
        )
    )
    grouped = with_group_stats(
        spellings,
        ["kind", "folded_name"],
        n_spellings=F.count("*"),
        canonical_name=most_frequent_value("name", "n_articles"),
        group_articles=F.sum("n_opening"),
    )
    return grouped.select(
        "kind",
        "name",
        "folded_name",
        "canonical_name",
        "n_articles",
        "n_spellings",
        "group_articles",
    )


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical spelling of every organization and person name."""
    return unify_spellings(Snapshot(spark, data_dir).articles())


def build_typo_edges(forms: DataFrame) -> DataFrame:
    """Build ``(left, right)`` edges that connect distinct forms exactly when a chain of single-character edits does.

    Each form is bucketed by its own text and by each single-character deletion of it. Forms with the same key and
    deletion position differ by a substitution; a form that matches the key unchanged differs from the rest by an
    insertion. Each form links to one hub in its bucket rather than to every member, so the edge count grows linearly.
    Bucket size is bounded by alphabet size and name length, regardless of the number of names. Only fixed-width keys
    are bucketed.
    """
    forms = assign_text_ids(forms)
    deletion_pos = F.col("cut")
    key_window = Window.partitionBy("key").orderBy(deletion_pos)
    has_exact_match = F.first(deletion_pos).over(key_window) == 0
    hub = F.when(has_exact_match, F.first("text_id").over(key_window))
    hub = hub.otherwise(F.min("text_id").over(key_window.rangeBetween(0, 0)))
    keys = generate_deletion_keys(forms, "form").withColumn("hub", hub)
    pairs = (
        keys.filter(F.col("text_id") != F.col("hub"))
        .groupBy("text_id", "hub")
        .agg(F.min(deletion_pos).alias("cut"))
    )
    form_pairs = pairs.join(forms.toDF("left", "text_id"), "text_id").join(
        forms.toDF("right", "hub"), "hub"
    )
    left_variant = remove_substring(F.col("left"), deletion_pos)
    right = F.col("right")
    return form_pairs.filter(
        left_variant.isin(right, remove_substring(right, deletion_pos))
    ).select("left", "right")


def cluster_spellings(articles: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster organization spellings connected by case changes or single-character edits.

    Edits are only considered between names of at least ``min_length`` characters.
    """
    counts = count_values(articles, "organization_names", "organization")
    spellings = materialize(counts.withColumn("form", F.lower("organization")))
    forms = spellings.select("form").filter(F.length("form") >= min_length).distinct()
    clustered = with_component(spellings, "form", build_typo_edges(forms), "cluster")
    most_frequent = most_frequent_value("organization", "n_articles")
    clusters = with_group_stats(
        clustered, ["cluster"], cluster_size=F.count("*"), canonical_name=most_frequent
    )
    return clusters.select(
        "organization", "n_articles", "canonical_name", "cluster_size"
    )


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of organization spellings connected by typos."""
    return cluster_spellings(Snapshot(spark, data_dir).articles())
