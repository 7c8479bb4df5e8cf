"""Exact deduplication by progressive refinement, using only built-in DataFrame functions.

Texts are grouped by length, then by prefix hash, and only the remaining duplicate candidates are re-read and hashed in
full. Texts are never shuffled, and every grouping uses map-side partial aggregation, so the job tolerates any amount of
skew from a heavily duplicated text.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweir.llm.rows import null_safe_key, filter_documents, row_id
from newsweir.llm.texts import WHITESPACE, sanitise_text
from newsweir.operators.joins import join_lookup
from newsweir.operators.sizes import check_broadcastable, materialize_with_size

PREFIX_BYTES = 256


def normalised_text() -> Column:
    """Return ``text`` with ASCII whitespace removed, for comparison."""
    return reduce(
        lambda text, space: F.replace(text, F.lit(space)), WHITESPACE, sanitise_text()
    )


def find_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES, report: Sequence[Column] = ()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``report`` for each row of ``docs`` (doc_id, text).

    Texts are duplicates if they differ only in whitespace; null, empty and blank texts form one group. Each group keeps
    the longest original text, with ties broken by smallest id (nulls last). Duplicate rows each count towards
    ``group_size`` and get the same result. ``prefix_bytes`` affects performance only. The ``report`` columns are
    evaluated on ``docs`` and passed through. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    report_struct = F.struct("doc_id", *report).alias("reported")
    texts = docs.select(
        null_safe_key("doc_id"),
        report_struct,
        normalised_text().cast("binary").alias("content"),
    )
    prefix_hash = F.xxhash64(F.substring("content", 1, prefix_bytes))
    signatures, size = materialize_with_size(
        texts.select(
            "key",
            "reported",
            F.length("content").alias("length"),
            prefix_hash.alias("prefix"),
        )
    )

    candidates = signatures.drop("reported")
    for blocking_keys in (["length"], ["length", "prefix"]):
        collisions = candidates.groupBy(blocking_keys).count().filter("count > 1")
        candidates = join_lookup(
            candidates,
            collisions,
            blocking_keys,
            "left_semi",
            weight="count",
            max_bytes=size.n_bytes,
        )
    candidate_keys, is_broadcastable = check_broadcastable(
        candidates.select("key").distinct()
    )

    digest_cols = [
        "key",
        report_struct,
        F.sha2(normalised_text(), 256).alias("digest"),
        F.length(sanitise_text()).alias("length"),
    ]
    keyed_docs = docs.withColumn("key", null_safe_key("doc_id"))
    if is_broadcastable:
        candidate_keys = F.broadcast(candidate_keys)
        digests = keyed_docs.join(candidate_keys, "key", "left_semi").select(
            digest_cols
        )
    else:
        # Hash before joining: shuffling the texts by id would cost more than hashing all of them.
        digests = keyed_docs.select(digest_cols).join(
            candidate_keys, "key", "left_semi"
        )

    unique_docs = signatures.join(candidate_keys, "key", "left_anti").select(
        "reported",
        F.col("key.doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
    )
    decisions = unique_docs.unionByName(_group_by_digest(digests))
    passthrough_cols = [
        F.col("reported")[name].alias(name)
        for name in decisions.schema["reported"].dataType.names[1:]
    ]
    return decisions.select(
        "reported.doc_id", "keep_id", "group_size", "kept", *passthrough_cols
    )


def _group_by_digest(digests: DataFrame) -> DataFrame:
    digests, size = materialize_with_size(digests)
    doc_id = F.col("key.doc_id")
    sort_key = F.struct(
        (-F.col("length")).alias("shortness"), doc_id.isNull().alias("unnamed"), doc_id
    )
    groups = digests.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.min(sort_key).alias("best")
    )
    return join_lookup(
        digests, groups, ["digest"], weight="group_size", max_bytes=size.n_bytes
    ).select(
        "reported",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (sort_key == F.col("best")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that :func:`find_exact_copies` keeps, with all their columns; a repeated row stays once."""
    decisions = find_exact_duplicates(docs.select(row_id().alias("doc_id"), "text"))
    return filter_documents(docs, decisions.select("doc_id", "kept"), once=True)
