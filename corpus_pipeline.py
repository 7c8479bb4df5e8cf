"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages except the last
preserve the columns of ``docs``, regardless of their names. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from newsweir.llm.corpus import Corpus
from newsweir.llm.exact_dedup import drop_exact_duplicates
from newsweir.llm.language import filter_known_languages
from newsweir.llm.letter_model import LetterModel
from newsweir.llm.recipe import pack_for_training, plan_training_mix
from newsweir.llm.simhash import drop_near_duplicates
from newsweir.scratch import new_folder, tidy
from newsweir.sources import files


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages in ``lang``, including those with no letters or no text."""
    return filter_known_languages(
        docs, Corpus(spark, sf_dir).pages(), LetterModel.fit(docs)
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace and treating null as empty. Keep the longest, then the smallest id."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights. Repeated rows keep their ``doc_id``.

    Null is treated as a separate source, and texts with no words are dropped.
    """
    return plan_training_mix(docs).apply(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including repeats, into training sequences. Null text yields only an end token."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is materialized in the shared scratch directory and read back. Its temporary tables and the
    previous stage's output are deleted once the write completes.
    """
    docs = Corpus(spark, sf_dir).documents()
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = new_folder(spark, name)
        with tidy():
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        if previous_dir:
            files.remove(spark, previous_dir)
        docs = spark.read.parquet(stage_dir)
        previous_dir = stage_dir
    return docs
