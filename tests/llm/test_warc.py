"""All pages and URLs in this file are synthetic."""

import gzip
import io
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256
from http.client import parse_headers

import pytest
from pyspark.sql import functions as F

from kinfold.llm.capture_index import url_key
from kinfold.llm.queries import archived_pages
from kinfold.llm.warc import write_archive
from tests.llm.samples import EDGE_CASE_TEXTS, stored, tables

SCHEMA = "page_id long, url string, html string"
SHARED_TEXT = "é" * 50
PAGES = [
    *(
        (i, f"http://example.com/{i}", text)
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ),
    *((100 + i, "http://hot.example.com/", SHARED_TEXT) for i in range(30)),
    *(
        (200 + i, f"https://s{i % 3}.example.org:8080/{i}", SHARED_TEXT[1:] + "e")
        for i in range(9)
    ),
    (100, "http://hot.example.com/", SHARED_TEXT),
    (None, "http://example.community/", SHARED_TEXT),
    (-1, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (2**62, "not a url\r\nWARC-Type: revisit 水", "x"),
]


def expected_records(pages: list[tuple]) -> Counter:
    records = Counter()
    for page_id, url, text in pages:
        payload = (text or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_text in pages
            if other_text == text and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id not in (first_id, None)
        records[
            page_id,
            url,
            "revisit" if is_revisit else "response",
            first_id if is_revisit else None,
            payload,
        ] += 1
    return records


@pytest.fixture(scope="module")
def written(tight_spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages = tight_spark.createDataFrame(PAGES, SCHEMA).withColumns(
        {"payload": F.lit(1), "refers_to": F.lit("x")}
    )
    return (
        write_archive(
            pages, str(archive_dir), datetime(2020, 1, 2, tzinfo=UTC), block_lines=4
        ),
        archive_dir,
    )


def test_all_pages_round_trip_through_index(tight_spark, written):
    archive, _ = written
    records = archive.fetch(
        archive.captures_of(tight_spark.createDataFrame(PAGES, SCHEMA))
    )
    assert Counter(map(tuple, records.collect())) == expected_records(PAGES)


def test_output_files_are_valid_warc(written):
    records = []
    for path in written[1].glob("records/*.warc.gz"):
        stream = io.BytesIO(gzip.decompress(path.read_bytes()))
        while version := stream.readline():
            headers = parse_headers(stream)
            records.append((headers, stream.read(int(headers["Content-Length"]))))
            assert (version, stream.read(4), headers["WARC-Date"]) == (
                b"WARC/1.1\r\n",
                b"\r\n\r\n",
                "2020-01-02T00:00:00Z",
            )
    payloads = {
        headers["WARC-Record-ID"]: block.partition(b"\r\n\r\n")[2]
        for headers, block in records
    }
    captures = [headers for headers, _ in records if headers["WARC-Type"] != "warcinfo"]
    assert len(captures) == len(PAGES)
    for headers in captures:
        payload = payloads[headers["WARC-Refers-To"] or headers["WARC-Record-ID"]]
        assert headers["WARC-Payload-Digest"] == f"sha256:{sha256(payload).hexdigest()}"
        assert (
            headers["WARC-Type"] == "response"
            or payloads[headers["WARC-Record-ID"]] == b""
        )


def test_domain_lookup_matches_only_domain_and_subdomains(tight_spark, written):
    for domain, count in {
        "example.com": 2 * len(EDGE_CASE_TEXTS) + 31,
        "s1.Example.org": 3,
        "ample.com": 0,
    }.items():
        assert (
            written[0]
            .captures_within(tight_spark.createDataFrame([(domain,)], "domain string"))
            .count()
            == count
        )


def test_lookup_reads_only_blocks_selected_by_secondary_index(spark, tmp_path):
    pages = spark.createDataFrame(
        [(i, f"http://example.com/{i:03}", "x") for i in range(200)], SCHEMA
    )
    archive = write_archive(pages, str(tmp_path), block_lines=10)
    (idx_path,), (cdxj_path,) = tmp_path.glob("index/*.idx"), tmp_path.glob(
        "index/*.cdxj.gz"
    )
    entries = [line.split() for line in idx_path.read_text().splitlines()]
    assert [key for key, _, _ in entries] == [
        f"com,example)/{i:03}" for i in range(0, 200, 10)
    ]

    start, size = map(int, entries[12][1:])
    cdxj_path.write_bytes(bytes(start) + cdxj_path.read_bytes()[start : start + size])
    urls = spark.createDataFrame(
        [("HTTPS://www.example.com/123/#top",), ("http://example.com/123a",)],
        "url string",
    )
    assert [
        row.page_id for row in archive.fetch(archive.captures_of(urls)).collect()
    ] == [123]


def test_url_keys(spark):
    keys = {
        "https://www.Example.com/a?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "http://user:word@m.example.com:80": "com,example,m)/",
        "http://example.com:8080/a/b c/?": "com,example:8080)/a/b%20c",
        "example.com?q=a@b": "com,example)/?q=a@b",
        "": ")/",
    }
    urls = spark.createDataFrame([(url,) for url in keys], "url string")
    assert dict(urls.select("url", url_key(urls.url)).collect()) == keys


def test_empty_archive_is_readable_and_rejects_overwrite(spark, tmp_path):
    archive = write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert (
        archive.fetch(
            archive.captures_of(spark.createDataFrame(PAGES, SCHEMA))
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path))


def test_job_reports_sizes_and_digests(spark):
    records = expected_records([tuple(page.values()) for page in stored("pages")])
    expected = [
        (page_id, len(payload), sha256(payload).hexdigest(), kind, first_id)
        for page_id, _, kind, first_id, payload in records
    ]
    assert sorted(archived_pages(spark, tables()).collect()) == expected
