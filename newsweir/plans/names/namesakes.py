"""Disambiguation of namesakes (distinct entities with the same name) using the themes of their articles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweir.operators.joins import with_group_stats
from newsweir.operators.sizes import Size

# A theme is distinctive if at least this share of its occurrences is with names for which it has at least this lift
# over its base rate. Evaluating it across all names keeps one namesake's articles from diluting another's themes.
MIN_DISTINCTIVE_SHARE = 0.5
MIN_DISTINCTIVE_LIFT = 2.0
# A distinctive theme is a trait of a name if it appears in at least this number and share of the name's articles. The
# share threshold caps a name's trait count at ten times its mean number of themes per article.
MIN_TRAIT_ARTICLES = 3
MIN_TRAIT_SHARE = 0.1
# Two traits belong to the same namesake if their ratio of observed to expected co-occurrences is at least this.
MIN_JOINT_LIFT = 0.25
# A namesake needs at least this many articles, and more than one trait.
MIN_NAMESAKE_ARTICLES = 5
MIN_ARTICLES_TO_SPLIT = 2 * MIN_NAMESAKE_ARTICLES
# Family-wise error rate: the accepted probability, across all names tested, of splitting a single entity by chance.
FALSE_SPLIT_RISK = 0.1


def find_traits(profiles: DataFrame, size: Size) -> DataFrame:
    """Return the ``traits`` of each frequent form in descending frequency order, with the form as ``entity``."""
    n_with = F.col("n_with")
    share = F.col("n_with") / F.col("n_form")
    n_high_lift = F.sum(
        F.when(share >= MIN_DISTINCTIVE_LIFT * F.col("base_rate"), n_with)
    )
    frequent_forms = profiles.filter(F.col("n_form") >= MIN_ARTICLES_TO_SPLIT)
    with_stats = with_group_stats(
        frequent_forms,
        ["theme"],
        size.n_bytes,
        n_typical=n_high_lift,
        n_uses=F.sum(n_with),
    )
    is_distinctive = F.col("n_typical") >= MIN_DISTINCTIVE_SHARE * F.col("n_uses")
    is_trait = (
        is_distinctive & (n_with >= MIN_TRAIT_ARTICLES) & (share >= MIN_TRAIT_SHARE)
    )
    traits = F.sort_array(F.collect_list(F.struct("n_with", "theme")), asc=False)[
        "theme"
    ]
    return (
        with_stats.filter(is_trait)
        .groupBy(F.col("form").alias("entity"))
        .agg(traits.alias("traits"))
    )


def find_namesakes(mentions: DataFrame, n_tested: int) -> DataFrame:
    """Return each ambiguous ``entity`` with ``bearers``, which maps traits to namesakes numbered by article count.

    ``mentions`` must have the entity's ``traits`` and the article's ``theme_codes``. Each mention links its matching
    traits to the most frequent of them, its ``lead``. Each connected component of frequent links is a candidate
    namesake. To correct for multiple testing, a split needs more evidence as ``n_tested`` grows.
    """
    matched = mentions.filter(F.size("traits") > 1).withColumn(
        "shown", F.array_intersect("traits", "theme_codes")
    )
    edges = matched.select(
        "entity",
        F.get("shown", 0).alias("lead"),
        F.explode_outer("shown").alias("trait"),
    )
    edges = (
        edges.groupBy("entity", "lead", "trait")
        .agg(F.count("*").alias("n_tied"))
        .repartition("entity")
    )

    # Every mention has exactly one row in which lead equals trait; both are null if it matches no trait.
    n_articles = F.sum(
        F.when(F.col("lead").eqNullSafe(F.col("trait")), F.col("n_tied"))
    )
    edges = edges.withColumn("n_entity", n_articles.over(Window.partitionBy("entity")))
    lead_share = n_articles.over(Window.partitionBy("entity", "lead")) / F.col(
        "n_entity"
    )
    n_expected = lead_share * F.sum("n_tied").over(
        Window.partitionBy("entity", "trait")
    )
    entities = (
        edges.withColumn(
            "is_frequent",
            F.isnotnull("lead") & (F.col("n_tied") >= MIN_JOINT_LIFT * n_expected),
        )
        .filter("is_frequent")
        .groupBy("entity", "n_entity", "lead")
        .agg(
            F.struct(
                n_articles.alias("n_articles"), F.collect_list("trait").alias("traits")
            ).alias("group")
        )
        .groupBy("entity", "n_entity")
        .agg(F.collect_list("group").alias("groups"))
        .withColumn(
            "bearers",
            F.sort_array(
                F.filter(_merge_overlapping(F.col("groups")), _is_namesake), asc=False
            ),
        )
    )
    expected_cooccurrences = (
        F.get("bearers.n_articles", 0)
        / F.col("n_entity")
        * F.get("bearers.n_articles", 1)
    )
    ambiguous_entities = entities.filter(
        n_tested * F.exp(-expected_cooccurrences) <= FALSE_SPLIT_RISK
    )
    namesake_numbers = F.transform(
        "bearers.traits",
        lambda traits, index: F.array_repeat(index + 1, F.size(traits)),
    )
    namesakes = F.struct(
        F.flatten("bearers.traits").alias("traits"),
        F.flatten(namesake_numbers).alias("numbers"),
    )
    return ambiguous_entities.select("entity", namesakes.alias("bearers"))


def assign_namesake_number() -> Column:
    """Return the number of the first namesake in ``bearers`` with a trait in the mention's themes, defaulting to 1."""
    # A lambda here would break whole-stage codegen and copy the article's themes once for every name in it.
    first_match = F.get(F.array_intersect("bearers.traits", "theme_codes"), 0)
    position = F.array_position("bearers.traits", first_match).cast("int")
    return F.coalesce(F.get("bearers.numbers", position - 1), F.lit(1))


def _is_namesake(group: Column) -> Column:
    return (group["n_articles"] >= MIN_NAMESAKE_ARTICLES) & (
        F.size(group["traits"]) > 1
    )


def _merge_overlapping(groups: Column) -> Column:
    """Merge the ``(n_articles, traits)`` structs in ``groups`` that share a trait."""

    def merge_into(acc: Column, group: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return F.arrays_overlap(other["traits"], group["traits"])

        merged_group = F.aggregate(F.filter(acc, overlaps), group, _merge_groups)
        return F.array_append(
            F.filter(acc, lambda other: ~overlaps(other)), merged_group
        )

    return F.aggregate(groups, F.slice(groups, 1, 0), merge_into)


def _merge_groups(one: Column, other: Column) -> Column:
    n_articles = one["n_articles"] + other["n_articles"]
    return F.struct(
        n_articles.alias("n_articles"),
        F.array_union(one["traits"], other["traits"]).alias("traits"),
    )
