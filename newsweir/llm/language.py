"""Language identification by Bayesian fusion of a document's text, markup and URL.

    P(language | all) ~ P(text | language) * P(declared language | language) * P(language | host)

The last two factors are estimated from the corpus itself by summing the text-only probabilities per group. Priors are
smoothed hierarchically: host towards domain, domain towards suffix (such as ``de``), and suffix towards the corpus.
Group counts are leave-one-out, so a document's own text is not counted twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.llm.corpus import extract_host, extract_page_attributes
from newsweir.llm.letter_model import UNDETERMINED, LetterModel, language_code
from newsweir.llm.rows import filter_documents, row_id
from newsweir.llm.texts import map_texts
from newsweir.operators.joins import join_lookup
from newsweir.operators.sizes import materialize_with_size
from newsweir.scratch import materialize

MIN_CONFIDENCE = 0.5
PRIOR_STRENGTH = 10.0

_HIERARCHY = ("suffix", "domain", "host")
# Prior probability that a declared language is correct, before updating on the corpus.
_MARKUP_CONFIDENCE = 0.9
_LANGUAGE_TAG_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z_-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z_-]+)""",
)
_SUFFIX_PATTERN = r"\.([a-z][a-z0-9-]*)\z"
# Matches the last two labels of a host, or three for suffixes like co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*))\z"


def declared_language(html: Column) -> Column:
    """Return the language declared on the root element, falling back to meta tags and then to an empty string."""
    matches = [
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _LANGUAGE_TAG_PATTERNS
    ]
    return language_code(F.coalesce(*matches))


def identify_languages(
    docs: DataFrame,
    pages: DataFrame,
    model: LetterModel,
    min_confidence: float = MIN_CONFIDENCE,
    prior_strength: float = PRIOR_STRENGTH,
) -> DataFrame:
    """Predict the language of each row of ``docs`` (doc_id, text, source).

    Returns ``doc_id``, ``language``, ``confidence``, ``kept`` and the signals behind the prediction.

    ``pages`` (page_id, url, html) provides the markup and URL; a document without a page uses ``source`` as its host.
    Null signals are ignored. A text with no letters (including null or empty) or in none of the model's languages is
    labelled ``und``. These documents, and those below ``min_confidence``, are not ``kept``. Ties are broken
    alphabetically by language, and duplicate rows get the same result. ``prior_strength`` is the number of documents at
    which a group's own counts have the same weight as its parent's prior. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    return _predict_languages(docs, pages, model, min_confidence, prior_strength).drop(
        "row_id"
    )


def filter_known_languages(
    docs: DataFrame,
    pages: DataFrame,
    model: LetterModel,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rows kept by :func:`identify_languages`, with all columns unchanged."""
    return filter_documents(
        docs,
        _predict_languages(docs, pages, model, min_confidence, PRIOR_STRENGTH).select(
            "row_id", "kept"
        ),
    )


def _predict_languages(
    docs: DataFrame,
    pages: DataFrame,
    model: LetterModel,
    min_confidence: float,
    prior_strength: float,
) -> DataFrame:
    texts = docs.select("doc_id", row_id().alias("row_id"), "source", "text")
    scored = map_texts(texts, model.log_likelihoods, "scores", "array<double>")
    page_attributes = extract_page_attributes(
        pages, url=F.col("url"), declared=declared_language(F.col("html"))
    )
    host = extract_host(F.coalesce("url", "source"))
    signals = scored.join(page_attributes, "doc_id", "left").select(
        "doc_id",
        "row_id",
        F.coalesce("declared", F.lit("")).alias("declared"),
        F.regexp_extract(host, _SUFFIX_PATTERN, 1).alias("suffix"),
        F.regexp_extract(host, _DOMAIN_PATTERN, 1).alias("domain"),
        host.alias("host"),
        _normalise_weights(
            F.transform("scores", lambda score: F.exp(score - F.array_max("scores")))
        ).alias("by_text"),
    )
    posteriors = _with_posterior(materialize(signals), model.classes, prior_strength)

    def predict_class(probability_col: str) -> Column:
        position = F.array_position(probability_col, F.array_max(probability_col)).cast(
            "int"
        )
        return F.element_at(F.lit(model.classes), F.coalesce(position, F.lit(1)))

    confidence = F.coalesce(F.array_max("posterior"), F.lit(0.0))
    return posteriors.select(
        "doc_id",
        "row_id",
        predict_class("posterior").alias("language"),
        confidence.alias("confidence"),
        (
            (predict_class("posterior") != UNDETERMINED)
            & (confidence >= min_confidence)
        ).alias("kept"),
        predict_class("by_text").alias("text_language"),
        F.nullif("declared", F.lit("")).alias("declared_language"),
        F.nullif("host", F.lit("")).alias("host"),
    )


def _normalise_weights(weights: Column) -> Column:
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda a, b: a + b,
        lambda total: F.transform(weights, lambda w: w / total),
    )


def _with_posterior(
    signals: DataFrame, classes: list[str], prior_strength: float
) -> DataFrame:
    """Add a ``posterior`` column, given the grouping columns and the per-class probabilities in ``by_text``."""

    def sum_per_class(counts: Column) -> Column:
        return F.array(
            [F.coalesce(F.sum(counts[i]), F.lit(0.0)) for i in range(len(classes))]
        )

    def leave_one_out(group_col: str) -> Column:
        return F.zip_with(
            f"in_{group_col}",
            "by_text",
            lambda count, prob: F.greatest(count - prob, F.lit(0.0)),
        )

    def smooth_counts(counts: Column, prior: Column) -> Column:
        return F.zip_with(
            counts, prior, lambda count, prob: count + prior_strength * prob
        )

    group_cols = [*_HIERARCHY, "declared"]
    counts = F.col("counts")
    group_counts = signals.groupBy(group_cols).agg(
        sum_per_class(F.col("by_text")).alias("counts"), F.count("*").alias("n")
    )
    group_counts, size, corpus_counts, declared_counts = materialize_with_size(
        group_counts,
        sum_per_class(counts),
        sum_per_class(F.when(F.col("declared") != "", counts)),
    )
    for group_col in group_cols:
        totals = group_counts.groupBy(group_col).agg(
            sum_per_class(counts).alias(f"in_{group_col}"), F.sum("n").alias("n")
        )
        signals = join_lookup(
            signals, totals, [group_col], weight="n", max_bytes=size.n_bytes
        ).drop("n")

    signals = signals.withColumn(
        "prior", _normalise_weights(F.lit([count + 1 for count in corpus_counts]))
    )
    for group_col in _HIERARCHY:
        group_prior = _normalise_weights(
            smooth_counts(leave_one_out(group_col), F.col("prior"))
        )
        signals = signals.withColumn(
            "prior",
            F.when(F.col(group_col) != "", group_prior).otherwise(F.col("prior")),
        )

    error_prob = (1 - _MARKUP_CONFIDENCE) / len(classes)
    markup_prior = F.array(
        [
            F.when(F.col("declared") == name, _MARKUP_CONFIDENCE).otherwise(error_prob)
            for name in classes
        ]
    )
    n_declared = F.zip_with(
        F.lit(list(declared_counts)),
        "by_text",
        lambda count, prob: count - prob + prior_strength,
    )
    markup_likelihood = F.zip_with(
        smooth_counts(leave_one_out("declared"), markup_prior),
        n_declared,
        lambda count, total: count / total,
    )
    joint = F.zip_with("by_text", "prior", lambda a, b: a * b)
    joint = F.when(
        F.col("declared") != "",
        F.zip_with(joint, markup_likelihood, lambda a, b: a * b),
    ).otherwise(joint)
    return signals.withColumn("joint", joint).withColumn(
        "posterior", _normalise_weights(F.col("joint"))
    )
