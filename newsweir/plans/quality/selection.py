"""Audits of which records pass the relevance filter and validation, and why."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsweir.functions.periods import truncate_to_month
from newsweir.functions.records import is_valid_record
from newsweir.functions.relevance import HOME, Relevance, relevance_basis
from newsweir.operators.articles import LoadMetadata
from newsweir.operators.joins import join_lookup
from newsweir.operators.keys import semi_join_keys
from newsweir.operators.sizes import measure
from newsweir.plans.loads.inserting import quarantine_bad_rows
from newsweir.plans.loads.rehearsals import create_scratch_store
from newsweir.sources.feed import extract
from newsweir.sources.schemas import RAW_COLUMNS
from newsweir.sources.snapshot import Snapshot


def extract_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2019, 1, 1),
    end: date = date(2020, 1, 1),
    relevance: Relevance = HOME,
) -> DataFrame:
    """Extract the relevant records ingested in ``[start, end)``, with a flag for each relevance criterion."""
    return extract(Snapshot(spark, data_dir).feed(), start, end, relevance).select(
        *RAW_COLUMNS,
        relevance.mentions_country().alias("mentions_country"),
        relevance.local_outlet().alias("local_outlet"),
    )


def trace_relevance(feed: DataFrame, relevance: Relevance = HOME) -> DataFrame:
    """Count rows, distinct IDs and distinct outlets per month and combination of relevance criteria met."""
    basis = relevance_basis(relevance.mentions_country(), relevance.local_outlet())
    counts = feed.groupBy(
        truncate_to_month(F.col("ingest_date")).alias("month_start"),
        basis.alias("basis"),
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("gkgrecordid").alias("n_ids"),
        F.count_distinct("sourcecommonname").alias("n_outlets"),
    )
    return counts.withColumn(
        "row_share",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("month_start")),
    )


def relevance_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why feed records are included or excluded, by month."""
    return trace_relevance(Snapshot(spark, data_dir).feed())


def audit_outlet_rule(feed: DataFrame, relevance: Relevance = HOME) -> DataFrame:
    """Find outlets for which substring (loose) and whole-label (strict) matching disagree.

    ``n_decided`` counts the rows that do not mention the country, whose relevance therefore depends on the outlet rule.
    """
    loose, strict = (
        replace(relevance, strict_outlets=flag).local_outlet() for flag in (False, True)
    )
    match_type = F.when(loose, "loose_only").otherwise("strict_only").alias("verdict")
    mismatches = feed.filter(loose != strict)
    return mismatches.groupBy("sourcecommonname", match_type).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~relevance.mentions_country()).alias("n_decided"),
        F.min("ingest_date").alias("first_day"),
        F.max("ingest_date").alias("last_day"),
    )


def outlet_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely false positives and false negatives of the local outlet rule."""
    return audit_outlet_rule(Snapshot(spark, data_dir).feed())


def assess_rejects(quarantined: DataFrame, records: DataFrame) -> DataFrame:
    """Flag whether each quarantined row has a valid record with the same ID in the source ``records``."""
    rejects = quarantined.select(
        "ingest_date", "gkgrecordid", "date", "documentidentifier", "reason"
    )
    rejected_ids = rejects.select("gkgrecordid").dropna().distinct()
    size = measure(rejected_ids)
    valid_ids = semi_join_keys(
        records.filter(is_valid_record()).select("gkgrecordid"), rejected_ids, size
    ).distinct()
    valid_ids = valid_ids.withColumn("has_sound_copy", F.lit(True))
    flagged = join_lookup(
        rejects, valid_ids, ["gkgrecordid"], "left", max_bytes=2 * size.n_bytes
    )
    return flagged.fillna(False).select(*rejects.columns, "has_sound_copy")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the relevant records that fail validation and return them."""
    records = Snapshot(spark, data_dir).feed().filter(HOME.holds())
    store = create_scratch_store(spark)
    quarantine_bad_rows(store, records, LoadMetadata("validation"))
    return assess_rejects(store.quarantine.read(), records)
