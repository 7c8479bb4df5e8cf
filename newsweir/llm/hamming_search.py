"""Exact top-k search by Hamming distance.

Codes are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard's
multi-index for one block of queries, and the per-shard results are merged by query. Nothing is broadcast or collected.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from newsweir.llm.multi_index import SEGMENT_BITS, MultiIndex
from newsweir.llm.texts import utf8_bytes
from newsweir.operators.joins import repartition_for_expansion
from newsweir.operators.ranking import top_n_per_group
from newsweir.scratch import materialize_with_metrics

N_NEIGHBOURS = 10
# Multi-index hashing performs best with about one code per key.
CODES_PER_SHARD = 1 << SEGMENT_BITS
QUERIES_PER_BLOCK = 1 << 14


def binarise_embeddings(embeddings: DataFrame) -> DataFrame:
    """Convert ``(vec_id, embedding)`` to ``(id, code)``, with one bit per dimension, set if the value is positive.

    Null and NaN values map to 0. A null embedding produces a null code.
    """
    bits = F.transform(
        "embedding",
        lambda value: F.when((value > 0) & ~F.isnan(value), "1").otherwise("0"),
    )
    octets = F.regexp_extract_all(F.array_join(bits, ""), F.lit(".{1,8}"), 0)
    hex_octets = F.transform(
        octets, lambda octet: F.lpad(F.conv(F.rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return embeddings.select(
        F.col("vec_id").alias("id"), F.unhex(F.array_join(hex_octets, "")).alias("code")
    )


def find_nearest_codes(
    queries: DataFrame,
    codes: DataFrame,
    k: int = N_NEIGHBOURS,
    codes_per_shard: int = CODES_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the ``k`` nearest ``codes`` per query as ``(query_id, rank, neighbour_id, distance)``, ranked from 1.

    Both inputs are ``(id, code)`` with binary codes; shorter codes are zero-padded. Ties are broken by smallest id, and
    a query that appears in ``codes`` matches itself. Rows with a null id or code are dropped, and both inputs are
    deduplicated. Other columns are ignored. The result is empty if either input is empty.
    """
    queries, codes = (
        df.select("id", "code").dropna().distinct() for df in (queries, codes)
    )
    # Among rows with the same code, only the k smallest ids can appear in the result.
    codes = top_n_per_group(codes, ["code"], ["id"], k, "copy").drop("copy")
    metrics = F.count("*"), F.coalesce(F.max(F.length("code")), F.lit(0))
    (queries, n_queries, query_bytes), (codes, n_codes, code_bytes) = (
        materialize_with_metrics(df, *metrics) for df in (queries, codes)
    )
    n_segments = math.ceil(8 * max(query_bytes, code_bytes, 1) / SEGMENT_BITS)
    n_shards = math.ceil(n_codes / codes_per_shard)
    n_blocks = math.ceil(n_queries / queries_per_block)

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return repartition_for_expansion(
            df.select(
                "id",
                F.rpad("code", n_segments * SEGMENT_BITS // 8, F.lit(b"\0")).alias(
                    "code"
                ),
                F.pmod(F.xxhash64("id", "code"), max(n_buckets, 1))
                .cast("int")
                .alias(bucket_col),
                F.explode(F.sequence(F.lit(0), F.lit(max(n_replicas - 1, 0)))).alias(
                    replica_col
                ),
            ),
            "block",
            "shard",
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        indices = distances = np.empty((len(block), 0), np.int64)
        if len(block) and len(shard):
            query_codes, shard_codes = (
                utf8_bytes(table["code"].combine_chunks()).view(np.uint16)
                for table in (block, shard)
            )
            indices, distances = MultiIndex(
                shard_codes.reshape(-1, n_segments)
            ).nearest(query_codes.reshape(-1, n_segments), k)
        query_rows = block.take(np.arange(len(block)).repeat(indices.shape[1]))
        return pa.table(
            [
                query_rows["id"],
                query_rows["code"],
                shard["id"].take(indices.ravel()),
                distances.ravel(),
            ],
            names,
        )

    names = ["query_id", "code", "neighbour_id", "distance"]
    types = [
        *(field.dataType for field in queries.schema),
        codes.schema["id"].dataType,
        LongType(),
    ]
    blocks = bucket_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    shards = bucket_and_replicate(codes, "shard", n_shards, "block", n_blocks).groupBy(
        "block", "shard"
    )
    candidates = blocks.cogroup(shards).applyInArrow(
        search_shard, StructType(list(map(StructField, names, types)))
    )
    ranked = top_n_per_group(
        candidates, ["query_id", "code"], ["distance", "neighbour_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "neighbour_id", "distance")
