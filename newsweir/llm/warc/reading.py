"""Read normalised archives using their sidecar indexes. Filter the index first to read a subset of records."""

import gzip
import io
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsweir.llm.arrays import chunk_slices
from newsweir.llm.storage import open_file
from newsweir.llm.warc.normalising import INDEX_SCHEMA, INDEX_SUFFIX
from newsweir.llm.warc.records import (
    BLANK_LINE,
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    field,
    parse_records,
    payload_digest,
)
from newsweir.sources import files

_COMPRESSED_BYTES_PER_BATCH = 1 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per record in ``archive_dir``, with its full ``archive`` path. Empty if nothing was written."""
    if not files.exists(spark, archive_dir):
        return spark.createDataFrame([], INDEX_SCHEMA)
    entries = spark.read.json(
        archive_dir, INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn("archive", F.concat(F.lit(f"{archive_dir}/"), "archive"))


def fetch_records(index: DataFrame) -> DataFrame:
    """Read and decompress only the gzip members referenced by ``index``.

    ``payload_bytes`` and ``payload_digest`` are computed from ``payload``. Revisit records have no payload, so these
    values come from their headers and describe the payload of the page in ``refers_to``.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(
                batch["length"].to_numpy(), _COMPRESSED_BYTES_PER_BATCH
            ):
                for path, entries in groupby(
                    batch[row_slice].to_pylist(), itemgetter("archive")
                ):
                    with open_file(path) as archive:
                        members = [
                            archive.read_at(entry["length"], entry["offset"])
                            for entry in entries
                        ]
                    yield pa.RecordBatch.from_pylist(
                        [_parse_member(member) for member in members], _RECORD_SCHEMA
                    )

    return index.select("archive", "offset", "length").mapInArrow(
        fetch_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def _parse_member(member: bytes) -> dict:
    ((header, payload),) = parse_records(io.BytesIO(gzip.decompress(member)))
    http_header = b""
    if (field(header, "Content-Type") or "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
    metadata = {
        "page_id": _parse_int(field(header, PAGE_ID)),
        "record_type": field(header, "WARC-Type"),
        "refers_to": _parse_int(field(header, REFERS_TO_PAGE_ID)),
        "url": field(header, "WARC-Target-URI"),
    }
    if metadata["record_type"] != "revisit":
        digest = payload_digest(payload)
        return metadata | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    digest = (field(header, "WARC-Payload-Digest") or "").removeprefix("sha1:") or None
    return metadata | {
        "payload_bytes": _parse_int(field(http_header, "Content-Length")),
        "payload_digest": digest,
    }


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None
