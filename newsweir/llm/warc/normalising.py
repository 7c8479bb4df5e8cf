"""Recompress WARC archives to make them splittable.

An archive compressed as a single gzip stream can only be read sequentially, by one task. This module decompresses it
once, compresses each record as a separate gzip member, and writes the member offsets to a sidecar index. The result is
still a standard gzip file with the same records, but any number of tasks can read any part of it.
"""

import gzip
import hashlib
import json
import posixpath
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsweir.llm.storage import create_file, open_file
from newsweir.llm.warc.records import field, parse_records
from newsweir.operators.joins import repartition_for_expansion
from newsweir.scratch import materialize

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"

_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)


def normalise_archives(
    archives: DataFrame, output_dir: str, gzip_level: int = 6
) -> DataFrame:
    """Rewrite each archive listed in the ``path`` column to ``output_dir``, along with a sidecar index.

    Returns ``source``, the new ``path``, ``n_records`` and ``error``. For a corrupt archive, the records before the
    corruption are kept and the failure is reported in ``error``. Null and duplicate paths are skipped. Output names are
    derived from the source path, so a retried task overwrites its own files.
    """

    def normalise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [_normalise_archive(source, output_dir, gzip_level)], _RESULT_SCHEMA
                )

    sources = repartition_for_expansion(
        archives.select("path").where(F.col("path").isNotNull()).distinct()
    )
    return materialize(
        sources.mapInArrow(normalise_batches, from_arrow_schema(_RESULT_SCHEMA))
    )


def _normalise_archive(source: str, output_dir: str, gzip_level: int) -> dict:
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
    filename = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    path = f"{output_dir}/{filename}"
    offset = 0
    n_records = 0
    error = None
    # Close the index last so that it never references an archive that does not exist yet.
    with create_file(path + INDEX_SUFFIX) as index, create_file(
        path
    ) as target, open_file(source) as compressed:
        try:
            for record in parse_records(gzip.GzipFile(fileobj=compressed, mode="rb")):
                length = target.write(
                    gzip.compress(record.to_bytes(), gzip_level, mtime=0)
                )
                entry = {
                    "archive": filename,
                    "offset": offset,
                    "length": length,
                    "record_type": field(record.head, "WARC-Type"),
                    "record_id": field(record.head, "WARC-Record-ID"),
                    "url": field(record.head, "WARC-Target-URI"),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                offset, n_records = offset + length, n_records + 1
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {"source": source, "path": path, "n_records": n_records, "error": error}
