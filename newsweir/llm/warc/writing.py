"""Write pages to WARC archives, deduplicating identical payloads."""

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.llm.storage import create_file
from newsweir.llm.texts import slice_batches
from newsweir.llm.warc.records import (
    BLANK_LINE,
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    Record,
    payload_digest,
)
from newsweir.operators.joins import join_lookup
from newsweir.scratch import materialize

ARCHIVE_BYTES = 256 << 20

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + BLANK_LINE
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    gzip_level: int = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the ``path`` of each archive.

    Each archive is a single gzip stream of about ``archive_bytes``. Use only the returned paths, since failed tasks may
    leave orphaned archives. The payload is the UTF-8 encoded HTML, or empty for null. Among identical payloads of at
    least ``min_revisit_bytes``, the page with the largest ``page_id`` becomes the response record and the others become
    revisit records. Null ids sort first, and duplicate rows are each written with the same record type. Pages without a
    URL use ``urn:page:<id>``. Payloads are not truncated, other columns are ignored, and empty input writes no archive.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page = F.struct("page_id", F.make_valid_utf8("url").alias("url")).alias("page")
    hashed = pages.select(
        page, payload.alias("text"), F.sha2(payload, 256).alias("digest")
    )
    duplicates = hashed.filter(F.length("text") >= min_revisit_bytes).groupBy("digest")
    duplicates = duplicates.agg(
        F.max("page").alias("response"), F.count("*").alias("n_pages")
    ).filter("n_pages > 1")
    joined = join_lookup(hashed, duplicates, ["digest"], "left", weight="n_pages")
    original = F.when(F.col("response") != F.col("page"), F.col("response")).alias(
        "original"
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        for first_row in rows:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            with create_file(path) as file, gzip.GzipFile(
                "", "wb", gzip_level, file, mtime=0
            ) as stream:
                for row in chain([first_row], rows):
                    stream.write(
                        _build_record(
                            row["page"], row["text"], row["original"], warc_date
                        ).to_bytes()
                    )
                    if file.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    return materialize(
        joined.select("page", "text", original).mapInArrow(write_batches, "path string")
    )


def _build_record(
    page: dict, payload: bytes, original: dict | None, warc_date: str
) -> Record:
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, warc_date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    return Record.of(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _target_uri(page: dict) -> str:
    """Return the page's URI, percent-encoding spaces and control characters so it cannot break the header field."""
    return re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: quote(match[0]),
        page["url"] or f"urn:page:{page['page_id']}",
    )


def _record_id(page: dict, digest: str, warc_date: str) -> str:
    name = f"{page['page_id']} {_target_uri(page)} {digest} {warc_date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
