"""Naive Bayes classifier for research categories, trained on curator labels."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.aggregates import vector_sum
from newsweir.functions.lists import distinct_values, string_array
from newsweir.functions.periods import timestamp_ntz_literal
from newsweir.operators.categories import RULE_COLUMNS, latest_labels
from newsweir.operators.joins import join_lookup
from newsweir.operators.sizes import materialize_with_size
from newsweir.scratch import materialize_with_metrics
from newsweir.sources.snapshot import Snapshot

_BIAS_TERM = "article"


def _extract_terms() -> Column:
    """Return an article's themes and organizations, prefixed by kind, plus a bias term shared by all articles."""

    def prefix_terms(kind: str, column: str) -> Column:
        return F.transform(
            distinct_values(column), lambda value: F.concat(F.lit(f"{kind}:"), value)
        )

    return F.concat(
        *[prefix_terms(kind, column) for kind, column in RULE_COLUMNS.items()],
        string_array([_BIAS_TERM]),
    )


def classify_articles(
    articles: DataFrame, reviews: DataFrame, train_before: date = date(2019, 1, 1)
) -> DataFrame:
    """Predict a category for every article, training only on labelled articles published before ``train_before``.

    The remaining labelled articles get the ``role`` 'test', so holdout accuracy can be computed from the result.
    """
    is_before_cutoff = F.col("published_at") < timestamp_ntz_literal(train_before)
    role = (
        F.when(F.isnull("label"), "unlabelled")
        .when(is_before_cutoff, "train")
        .otherwise("test")
        .alias("role")
    )
    labelled = articles.join(latest_labels(reviews), "gkg_record_id", "left")
    examples = labelled.select(
        "gkg_record_id", role, "label", _extract_terms().alias("terms")
    )
    examples, labels = materialize_with_metrics(
        examples, F.collect_set(F.when(F.col("role") == "train", F.col("label")))
    )
    if not labels:
        null_predictions = {
            "predicted": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return examples.drop("terms").withColumns(null_predictions)

    labels = sorted(labels)
    max_score = F.array_max("scores")
    predicted = F.get(
        string_array(labels), F.array_position("scores", max_score).cast("int") - 1
    )
    confidence = 1 / F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    scored = _score_naive_bayes(
        examples, examples.filter(F.col("role") == "train"), labels
    )
    return scored.withColumns({"predicted": predicted, "confidence": confidence}).drop(
        "scores"
    )


def _score_naive_bayes(
    examples: DataFrame, training: DataFrame, labels: list[str]
) -> DataFrame:
    """Replace each example's ``terms`` with ``scores``, its unnormalized joint log probability for each of ``labels``.

    The model is a table with one row per term in ``training``, so rare terms do not need to be pruned.
    """
    per_label = F.array([F.count_if(F.col("label") == label) for label in labels])
    counts = (
        training.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(per_label.alias("counts"))
    )
    n_examples = F.max(F.when(F.col("term") == _BIAS_TERM, F.col("counts")))
    counts, size, term_totals, n_examples = materialize_with_size(
        counts, vector_sum("counts", len(labels)), n_examples
    )
    weights = F.zip_with(
        "counts",
        F.lit(list(term_totals)),
        lambda n, total: F.log((n + 1) / (total + size.n_rows)),
    )

    terms = examples.withColumn("term", F.explode("terms")).drop("terms")
    weighted = join_lookup(
        terms,
        counts.select("term", weights.alias("weights")),
        ["term"],
        max_bytes=size.n_bytes,
    )
    scores = F.zip_with(
        "evidence",
        F.lit(list(n_examples)),
        lambda log_likelihood, n: log_likelihood + F.log(n),
    )
    summed = weighted.groupBy(examples.drop("terms").columns).agg(
        vector_sum("weights", len(labels)).alias("evidence")
    )
    return summed.withColumn("scores", scores).drop("evidence")


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted category and its probability for every stored article."""
    snapshot = Snapshot(spark, data_dir)
    return classify_articles(snapshot.articles(), snapshot.reviews())
