"""Queries that run each operator with production parameters on its full input table in a corpus directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.llm.corpus import Corpus
from newsweir.llm.exact_dedup import find_exact_duplicates, normalised_text
from newsweir.llm.hamming_search import find_nearest_codes, binarise_embeddings
from newsweir.llm.language import identify_languages
from newsweir.llm.letter_model import LetterModel
from newsweir.llm.ngram.encoding import encode_texts
from newsweir.llm.ngram.model import NgramModel
from newsweir.llm.pii.rules import KINDS
from newsweir.llm.pii.tagging import detect_pii
from newsweir.llm.pii.training import train_tagger
from newsweir.llm.quality.cotraining import score_quality
from newsweir.llm.recipe import pack_for_training, plan_training_mix
from newsweir.llm.simhash import find_near_duplicates
from newsweir.llm.warc.normalising import normalise_archives
from newsweir.llm.warc.reading import fetch_records, read_index
from newsweir.llm.warc.writing import write_archives
from newsweir.scratch import new_folder, tidy

QUERY_SAMPLE_MODULUS = 100
HOLDOUT_MODULUS = 10


def quality_cotraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's combined and per-view probabilities of good quality."""
    corpus = Corpus(spark, data_dir)
    return score_quality(corpus.documents(), corpus.pages(), corpus.labels())


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(Corpus(spark, data_dir).documents())
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. The ``lang`` column only trains the letter model and is not a feature."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    return identify_languages(docs, corpus.pages(), LetterModel.fit(docs))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest covering only the rule-based matches."""
    docs = Corpus(spark, data_dir).documents()
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detected = detect_pii(docs, train_tagger(docs))
    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return detected.select(
        "doc_id",
        *map(count_rule_spans, KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and return the metadata of each record read back by offset."""
    archive_dir = new_folder(spark, "archives")
    with tidy():
        streams = write_archives(
            Corpus(spark, data_dir).pages(), new_folder(spark, "streams")
        )
        if (
            damaged := normalise_archives(streams, archive_dir)
            .filter("error IS NOT NULL")
            .first()
        ):
            raise OSError(f"{damaged.source} is damaged: {damaged.error}")
    return fetch_records(read_index(spark, archive_dir)).drop("payload")


def hamming_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every hundredth embedding among all embeddings, by sign-bit Hamming distance."""
    codes = binarise_embeddings(Corpus(spark, data_dir).embeddings())
    return find_nearest_codes(
        codes.filter(F.col("id") % QUERY_SAMPLE_MODULUS == 0), codes
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(Corpus(spark, data_dir).documents())


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(Corpus(spark, data_dir).documents()).summary()


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical document, with the SHA-256 of its text after removing whitespace."""
    digest = F.sha2(normalised_text(), 256).alias("text_sha256")
    return find_exact_duplicates(Corpus(spark, data_dir).documents(), report=[digest])


def ngram_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fitted on a 90% split. Null ids are held out."""
    is_train = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS != 0
    texts = encode_texts(Corpus(spark, data_dir).documents(), is_train)
    model = NgramModel.fit(texts)
    held_out = ~F.col("trains")
    train_tokens = F.lit(model.vocabulary.counts.n_tokens).cast("long")
    scores = model.score(texts).withColumns(
        {"held_out": held_out, "train_tokens": train_tokens}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query
    for query in (
        quality_cotraining,
        simhash_near_dedup,
        language_id,
        personal_data,
        warc_round_trip,
        hamming_top_k,
        best_fit_packing,
        source_mixing,
        exact_dedup,
        ngram_scoring,
    )
}
