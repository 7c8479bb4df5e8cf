"""Tests for lossless WARC round trips, independently readable gzip members and corrupt input."""

import base64
import gzip
import hashlib
import json
from pathlib import Path

import pytest

from newsweir.llm.warc.normalising import INDEX_SUFFIX, normalise_archives
from newsweir.llm.warc.reading import fetch_records, read_index
from newsweir.llm.warc.records import Record
from newsweir.llm.warc.writing import write_archives
from tests.comparing import assert_same_rows
from tests.llm.building import pages, generate_text, with_clashing_columns

WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
ROWS = [
    (1, "https://a.example/1", "<p>é😀</p>"),
    (9, "https://a.example/9", "<p>é😀</p>"),
    (None, "https://a.example/none", "<p>é😀</p>"),
    (2, None, None),
    (3, "https://a.example/a b\r\nWARC-Type: forged", ""),
    (-4, "https://a.example/4", WARC_LIKE_PAYLOAD),
    (5, "https://a.example/5", generate_text(5, 300_000)),
    (6, "https://a.example/6", "a repeated row"),
    (6, "https://a.example/6", "a repeated row"),
]

# Records as another tool might write them: an older WARC version, lowercase header names and a folded header.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n  ftp://a.example/x\r\n"
    b"Content-Length: 2\r\n\r\n\0\xff\r\n\r\n",
]


def make_expected_record(page_id, html, refers_to):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if refers_to is None:
        return page_id, len(payload), digest, "response", None, payload
    return page_id, len(payload), digest, "revisit", refers_to, None


def run_normalise_archives(spark, base_dir, **archives):
    for name, content in archives.items():
        (base_dir / name).write_bytes(content)
    paths_df = spark.createDataFrame(
        [(None,), *[(str(base_dir / name),) for name in archives] * 2], "path string"
    )
    return {
        Path(row.source).name: row
        for row in normalise_archives(paths_df, f"{base_dir}/out").collect()
    }


@pytest.mark.parametrize(
    ("least", "revisits"), [(0, {1: 9, None: 9, 2: 3}), (1, {1: 9, None: 9})]
)
def test_pages_round_trip_through_archives(spark, tmp_path, request, least, revisits):
    if least:
        request.getfixturevalue("as_if_huge")
    archives_df = write_archives(
        with_clashing_columns(pages(spark, ROWS)),
        f"{tmp_path}/in",
        least,
        archive_bytes=1000,
    )
    normalise_archives(archives_df, f"{tmp_path}/out")
    records_df = fetch_records(read_index(spark, f"{tmp_path}/out"))
    assert_same_rows(
        records_df.drop("url").collect(),
        [
            make_expected_record(page_id, html, revisits.get(page_id))
            for page_id, _, html in ROWS
        ],
    )
    assert (
        records_df.filter("page_id = 3").first().url
        == "https://a.example/a%20b%0D%0AWARC-Type:%20forged"
    )


def test_each_record_is_a_gzip_member_in_the_sidecar_index(spark, tmp_path):
    (result,) = run_normalise_archives(
        spark, tmp_path, whole=gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    ).values()
    content = Path(result.path).read_bytes()
    entries = [
        json.loads(line)
        for line in Path(result.path + INDEX_SUFFIX).read_text().splitlines()
    ]
    assert gzip.decompress(content) == b"".join(THIRD_PARTY_RECORDS)
    assert [
        gzip.decompress(content[entry["offset"] :][: entry["length"]])
        for entry in entries
    ] == THIRD_PARTY_RECORDS
    entry_df = read_index(spark, f"{tmp_path}/out").filter("url = 'ftp://a.example/x'")
    assert fetch_records(entry_df).select("record_type", "payload").collect() == [
        ("resource", b"\0\xff")
    ]


def test_recovers_records_preceding_archive_corruption(spark, tmp_path):
    valid_warc = b"".join(THIRD_PARTY_RECORDS)
    # The corrupt archives are synthetic.
    results = run_normalise_archives(
        spark,
        tmp_path,
        empty=gzip.compress(b""),
        members=b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
        no_gzip=valid_warc,
        cut=gzip.compress(
            valid_warc + Record.of({}, generate_text(0, 50_000).encode()).to_bytes()
        )[:-5000],
        noise=gzip.compress(valid_warc + b"noise"),
        too_long=gzip.compress(
            valid_warc + b"WARC/1.1\r\nContent-Length: 99999999999999\r\n\r\nabc"
        ),
    )
    actual = {name: (row.n_records, row.error is None) for name, row in results.items()}
    expected_corrupt = dict.fromkeys(["cut", "noise", "too_long"], (2, False))
    assert actual == {
        "empty": (0, True),
        "members": (2, True),
        "no_gzip": (0, False),
        **expected_corrupt,
    }
