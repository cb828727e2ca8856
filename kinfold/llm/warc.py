"""Write web archives in the WARC 1.1 format and read them back by URL through a `capture_index`.

Each record is a separate gzip member, so it can be fetched with one range read. Payloads are deduplicated: one page
is stored as a response and its duplicates get short revisit records. Folder layout:

    records/*.warc.gz    one file per task
    index/               the capture index, whose manifest is written last
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.capture_index import CaptureIndex, write_capture_index
from kinfold.llm.corpus import sanitize_text
from kinfold.llm.files import TaskFolder, to_byte_ranges
from kinfold.llm.tasks import Batches, Columns, map_batches, slice_batches
from kinfold.operators.lookup import Lookup
from kinfold.sources.folders import Folder
from kinfold.sources.scratch import checkpoint

_BYTE_RANGE_TYPE = "struct<file: string, offset: long, length: long>"
_CAPTURE_SCHEMA = f"page_id long, url string, payload_digest string, payload_bytes long, refers_to long, record {_BYTE_RANGE_TYPE}"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

# Files are divided into byte ranges of this size. Records that start in the same range are fetched by the same task.
_STRETCH_BYTES = 2**20


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_dedup_bytes: int = 100,
    block_lines: int = 1000,
    level: int = 4,
) -> Archive:
    """Write one record per (page_id, url, html) row to a new folder, timestamped `captured_at` (default: now).

    Payloads of at least `min_dedup_bytes` are deduplicated: the smallest page_id is the response and the others are
    revisits. Duplicate rows each get a record. Rows tied for the smallest id and pages with a null id are always
    responses. Null html becomes an empty payload, and payloads are never truncated. A null URL is written as
    about:blank and matches lookups for a null or empty URL. Empty input produces an empty archive. Other columns are
    ignored. Payloads are shuffled only if the lookup table of duplicates is too large to broadcast.
    """
    root = Folder(pages.sparkSession, folder)
    if root.names():
        raise FileExistsError(f"{folder} is not empty")
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payload = sanitize_text("html").cast("binary")
    df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    can_dedup = F.col("page_id").isNotNull() & (
        F.col("payload_bytes") >= min_dedup_bytes
    )
    duplicates = (
        df.groupBy("payload_digest")
        .agg(
            F.min(F.when(can_dedup, F.struct("page_id", "url"))).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    refers_to = F.when(
        F.col("page_id") > F.col("original.page_id"), F.col("original.page_id")
    )
    marked_df = (
        Lookup(duplicates, "payload_digest")
        .attach(df, facts_per_key="copies")
        .withColumn("refers_to", refers_to)
    )
    write_partition = partial(
        _write_records, f"{root.uri}/records", f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", level
    )
    captures = checkpoint(map_batches(marked_df, write_partition, _CAPTURE_SCHEMA))

    is_revisit = F.col("refers_to").isNotNull()
    responses = (
        captures.groupBy("payload_digest")
        .agg(
            F.min_by("record", "page_id").alias("response"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    resolved_df = Lookup(responses, "payload_digest").attach(
        captures, facts_per_key="copies"
    )
    fields = F.to_json(
        F.struct(
            *captures.columns, F.when(is_revisit, F.col("response")).alias("response")
        )
    )
    entries = resolved_df.select(
        "url", F.concat(F.lit(f"{timestamp:%Y%m%d%H%M%S} "), fields).alias("entry")
    )
    write_capture_index(entries, f"{folder}/index", block_lines)
    return Archive(pages.sparkSession, folder)


class Archive:
    """Reader for a completed archive. Capture lookups use only the index; `fetch` reads the records."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._records = Folder(spark, f"{folder}/records").uri
        self._index = CaptureIndex(spark, f"{folder}/index")

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Return the captures of each `url`, matched on its normalised `url_key`. Unknown URLs produce no rows."""
        return _parse_index_entries(self._index.by_url(urls))

    def captures_within(self, domains: DataFrame) -> DataFrame:
        """Return the captures from each `domain` and its subdomains."""
        return _parse_index_entries(self._index.by_domain(domains))

    def fetch(self, captures: DataFrame) -> DataFrame:
        """Return page_id, url, record_type, refers_to and payload per capture. Revisits get the original's payload."""
        ranges_df = captures.select(
            "url",
            "payload_bytes",
            "record",
            F.coalesce("response", "record").alias("response"),
        )
        partition_cols = "record.file", F.floor(F.col("record.offset") / _STRETCH_BYTES)
        schema = "page_id long, url string, record_type string, refers_to long, payload binary"
        sorted_df = ranges_df.repartition(*partition_cols).sortWithinPartitions(
            "record"
        )
        return map_batches(sorted_df, partial(_read_records, self._records), schema)


def _parse_index_entries(entries: DataFrame) -> DataFrame:
    fields = F.from_json(
        F.split("entry", " ", 2)[1], f"{_CAPTURE_SCHEMA}, response {_BYTE_RANGE_TYPE}"
    )
    return entries.select(F.inline(F.array(fields)))


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    fields = headers | {"Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _to_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(
            date, page["page_id"], page["url"], page["payload_digest"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEADER_TEMPLATE.format(page["payload_bytes"]).encode()
    if page["refers_to"] is None:
        return _serialize_record(headers, http_headers + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, page["refers_to"], page["original"]["url"], page["payload_digest"]
        ),
        "WARC-Refers-To-Target-URI": _to_target_uri(page["original"]["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def _write_records(
    folder: str, date: str, level: int, batches: Batches
) -> Iterator[Columns]:
    slices = slice_batches(batches, "payload")
    if (first_batch := next(slices, None)) is None:
        return
    name, file = TaskFolder(folder).create(".warc.gz")

    def append_record(record: bytes) -> tuple[str, int, int]:
        return name, file.tell(), file.write(gzip.compress(record, level, mtime=0))

    with file:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(name),
            "WARC-Date": date,
            "WARC-Filename": name,
        }
        append_record(
            _serialize_record(
                headers | {"Content-Type": "application/warc-fields"},
                b"software: kinfold\r\n",
            )
        )
        for batch in chain([first_batch], slices):
            ranges = [
                append_record(_build_page_record(page, date))
                for page in batch.to_pylist()
            ]
            yield *batch.select(
                ["page_id", "url", "payload_digest", "payload_bytes", "refers_to"]
            ).columns, ranges


def _read_record(member: bytes) -> tuple[int | None, str, bytes]:
    """Decompress a record and return its page id, record type and HTTP payload."""
    raw_headers, block = gzip.decompress(member).split(_BLANK_LINE, 1)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    payload = block[
        block.index(_BLANK_LINE) + len(_BLANK_LINE) : int(headers["Content-Length"])
    ]
    return (
        int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        headers["WARC-Type"],
        payload,
    )


def _read_records(folder: str, batches: Batches) -> Iterator[Columns]:
    files = TaskFolder(folder)
    for batch in slice_batches(batches, "payload_bytes"):
        record_ranges = to_byte_ranges(batch["record"])
        response_ranges = to_byte_ranges(batch["response"])
        unique_ranges = list({*record_ranges, *response_ranges})
        records = dict(
            zip(unique_ranges, map(_read_record, files.read_ranges(unique_ranges)))
        )
        page_ids, types, _ = zip(*map(records.get, record_ranges))
        response_ids, _, payloads = zip(*map(records.get, response_ranges))
        refers_to = [
            page_id if record_type == "revisit" else None
            for record_type, page_id in zip(types, response_ids)
        ]
        yield page_ids, batch["url"], types, refers_to, payloads
