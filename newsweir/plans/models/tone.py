"""Regression of tone on themes, to separate an article's subject from its sentiment."""

import math
from fractions import Fraction

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.aggregates import tone
from newsweir.functions.lists import distinct_values, string_array
from newsweir.operators.mentions import count_values
from newsweir.scratch import materialize
from newsweir.sources.snapshot import Snapshot

# Above 4,096 features, MLlib uses an iterative solver instead of the normal equations.
_MAX_ITERATIONS = 10_000


def fit_theme_effects(
    articles: DataFrame, min_share: Fraction = Fraction(1, 100), penalty: float = 0.001
) -> DataFrame:
    """Fit a ridge regression of tone on the themes found in at least ``min_share`` of articles with a non-null tone.

    The fit minimizes the mean squared error plus ``penalty`` times the sum of squared coefficients. There are at most
    (themes per article) / ``min_share`` features, regardless of the size of the store.
    """
    training = articles.filter(F.isnotnull("tone_avg")).select(
        tone(), distinct_values("theme_codes").alias("themes")
    )
    n_examples, intercept, rmse = training.agg(
        F.count("*"), F.avg("tone_avg"), F.stddev_pop("tone_avg")
    ).first()
    features = materialize(
        count_values(training, "themes", "theme", math.ceil(min_share * n_examples))
    )
    # A theme present in every article is collinear with the intercept, so the penalty drives its coefficient to 0.
    vocabulary = sorted(
        row.theme for row in features.filter(F.col("n_articles") < n_examples).collect()
    )
    coefficients = [0.0] * len(vocabulary)
    if vocabulary and rmse:
        vectors = CountVectorizerModel.from_vocabulary(
            vocabulary, "themes", "features"
        ).transform(training)
        # Spark divides regParam by the label's standard deviation, which equals the intercept-only RMSE.
        ridge = LinearRegression(
            labelCol="tone_avg",
            regParam=penalty * rmse,
            standardization=False,
            tol=1e-12,
        )
        model = ridge.setMaxIter(_MAX_ITERATIONS).fit(vectors)
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            raise ArithmeticError(
                f"The regression on {len(vocabulary)} themes did not converge; raise the penalty."
            )
        coefficients = model.coefficients.toArray().tolist()
        intercept = model.intercept
        rmse = model.summary.rootMeanSquaredError
    coefficient_map = F.map_from_arrays(
        string_array(vocabulary), F.lit(coefficients).cast("array<double>")
    )
    return features.withColumns(
        {
            "coefficient": F.coalesce(
                F.try_element_at(coefficient_map, "theme"), F.lit(0.0)
            ),
            "intercept": F.lit(intercept).cast("double"),
            "rmse": F.lit(rmse).cast("double"),
        }
    )


def theme_tone_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each common theme on article tone."""
    return fit_theme_effects(Snapshot(spark, data_dir).articles())
