"""Rule maintenance reports: themes to add, rules to remove, and overlap between categories."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsweir.functions.lists import distinct_values, string_array
from newsweir.operators.categories import Categories, latest_labels
from newsweir.operators.ranking import top_n_per_group
from newsweir.scratch import materialize
from newsweir.sources.snapshot import Snapshot


def suggest_themes(
    articles_df: DataFrame,
    categories: Categories,
    min_articles: int = 3,
    limit: int = 25,
) -> DataFrame:
    """Return each category's top themes not yet in its rules, ranked by the share of their articles in the category."""
    # A null category or theme means "all", so one pass computes the contingency table and its marginal totals.
    themes_with_null = F.concat(distinct_values("theme_codes"), string_array([None]))
    category_themes_df = categories.members_and_all(articles_df).select(
        "category", F.explode(themes_with_null).alias("theme")
    )
    counts_df = materialize(
        category_themes_df.groupBy("category", "theme").agg(
            F.count("*").alias("n_inside")
        )
    )
    theme_totals_df = counts_df.filter(F.isnull("category")).select(
        "theme", F.col("n_inside").alias("n_total")
    )
    category_totals_df = counts_df.filter(F.isnull("theme")).select(
        "category", F.col("n_inside").alias("n_category")
    )
    n_articles = theme_totals_df.filter(F.isnull("theme")).select("n_total").scalar()

    theme_rules_df = categories.rules.filter(F.col("kind") == "theme").select(
        "category", F.col("value").alias("theme")
    )
    candidates_df = (
        counts_df.dropna()
        .filter(F.col("n_inside") >= min_articles)
        .join(theme_rules_df, ["category", "theme"], "left_anti")
    )
    category_share = F.col("n_inside") / F.col("n_total")
    order_by = [category_share.desc(), F.desc("n_inside"), "theme"]
    top_candidates_df = top_n_per_group(
        candidates_df.join(theme_totals_df, "theme"),
        ["category"],
        order_by,
        limit,
        "candidate_rank",
    )
    lift = (category_share * n_articles / F.col("n_category")).alias("lift")
    return top_candidates_df.join(category_totals_df, "category").select(
        "category", "theme", "candidate_rank", "n_inside", "n_total", lift
    )


def category_theme_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the themes that curators should consider adding to each category."""
    snapshot = Snapshot(spark, data_dir)
    return suggest_themes(snapshot.articles(), Categories(snapshot.rules()))


def measure_rule_contribution(
    articles_df: DataFrame, categories: Categories
) -> DataFrame:
    """Count the articles each rule matches, and those that no other rule in its category matches."""
    rule_keys = ["category", "kind", "value"]
    # A category appears in this array once for each of its rules that the article matches.
    tagged_df = categories.tag(articles_df).withColumn(
        "matched", F.concat("by_theme", "by_organization")
    )
    is_only_match = (
        F.size("matched") - F.size(F.array_remove("matched", F.col("category"))) == 1
    )
    matches_df = categories.hits(tagged_df, "matched").withColumn(
        "is_alone", is_only_match
    )
    counts_df = matches_df.groupBy(rule_keys).agg(
        F.count("*").alias("n_articles"), F.count_if("is_alone").alias("n_only")
    )
    verdict = (
        F.when(F.col("n_articles") == 0, "dead")
        .when(F.col("n_only") == 0, "redundant")
        .otherwise("needed")
    )
    return (
        categories.rules.join(counts_df, rule_keys, "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def rule_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rule as ``dead``, ``redundant`` or ``needed``."""
    snapshot = Snapshot(spark, data_dir)
    return measure_rule_contribution(snapshot.articles(), Categories(snapshot.rules()))


def evaluate_rules(
    articles_df: DataFrame, categories: Categories, reviews_df: DataFrame
) -> DataFrame:
    """Compute each rule's match counts, precision and recall on the articles labelled by curators.

    ``rule_recall`` is the share of all articles labelled with the rule's category that the rule matches.
    """
    rule_keys = ["category", "kind", "value"]
    labels_df = materialize(
        latest_labels(reviews_df).join(
            articles_df.select("gkg_record_id"), "gkg_record_id", "left_semi"
        )
    )
    matches_df = categories.hits(articles_df, "gkg_record_id").join(
        labels_df, "gkg_record_id"
    )
    is_true_positive = F.col("label") == F.col("category")
    match_counts_df = matches_df.groupBy(rule_keys).agg(
        F.count("*").alias("n_reviewed"), F.count_if(is_true_positive).alias("n_agreed")
    )
    label_counts_df = labels_df.groupBy(F.col("label").alias("category")).agg(
        F.count("*").alias("n_labelled")
    )
    return (
        categories.rules.join(match_counts_df, rule_keys, "left")
        .fillna(0)
        .join(label_counts_df, "category", "left")
        .withColumn("rule_precision", F.try_divide("n_agreed", "n_reviewed"))
        .withColumn("rule_recall", F.col("n_agreed") / F.col("n_labelled"))
        .drop("n_labelled")
    )


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's precision and recall against curator labels."""
    snapshot = Snapshot(spark, data_dir)
    return evaluate_rules(
        snapshot.articles(), Categories(snapshot.rules()), snapshot.reviews()
    )


def measure_overlap(articles_df: DataFrame, categories: Categories) -> DataFrame:
    """Compute shared article counts and Jaccard similarity for all category pairs, including those with no overlap.

    Articles are pre-aggregated by category combination, so pairs are generated once per combination. A zero-count
    row containing all categories ensures that every pair appears in the output.
    """
    combination_counts_df = (
        categories.tag(articles_df)
        .groupBy(F.sort_array("categories").alias("combination"))
        .count()
    )
    all_categories_df = categories.names.agg(
        F.collect_list("category").alias("combination"), F.lit(0).alias("count")
    )
    category_a = F.col("category_a")
    category_b = F.col("category_b")
    pairs_df = (
        combination_counts_df.unionByName(all_categories_df)
        .withColumn("category_a", F.explode_outer("combination"))
        .withColumn("category_b", F.explode_outer("combination"))
        .filter(category_a <= category_b)
        .groupBy(category_a, category_b)
        .agg(F.sum("count").alias("n_both"))
    )
    # A category's largest overlap is with itself, so the maximum equals its article count.
    n_a, n_b = (
        F.max("n_both").over(Window.partitionBy(side))
        for side in (category_a, category_b)
    )
    overlap_df = pairs_df.select(
        category_a, category_b, n_a.alias("n_a"), n_b.alias("n_b"), "n_both"
    ).filter(category_a < category_b)
    return overlap_df.withColumn(
        "jaccard", F.try_divide("n_both", F.col("n_a") + F.col("n_b") - F.col("n_both"))
    )


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the article overlap between research categories."""
    snapshot = Snapshot(spark, data_dir)
    return measure_overlap(snapshot.articles(), Categories(snapshot.rules()))
