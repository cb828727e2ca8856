"""A two-level index of web captures: sorted lines in compressed blocks, with a sparse block index.

Each line starts with a SURT-style URL key, whose reversed host keeps a domain's captures together. Lines are
sorted across shards and compressed per block. Each shard has a block index (`directory`) with the first key of every
block, and the manifest has the first key of every shard. A lookup binary-searches the manifest and then a block
index, fetches the block with a range read, and binary-searches its lines.
"""

from __future__ import annotations

import gzip
import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, islice
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.corpus import sanitize_text
from kinfold.llm.files import ByteRange, TaskFolder
from kinfold.llm.tasks import Batches, Columns, map_batches
from kinfold.sources.folders import Folder

_MANIFEST = "manifest.json"
_ROWS_PER_BATCH = 4096


class _Shard(NamedTuple):
    first_key: str
    blocks: str
    directory: str


def url_key(url: Column) -> Column:
    """`https://www.Example.com/a?y=1&x=2#top` as `com,example)/a?x=2&y=1`.

    Case, scheme, user, "www.", a standard port, a final slash, the order of parameters and the fragment do not count.
    """
    normalized = F.regexp_replace(
        F.lower(F.trim(url)), r"(?s)^[a-z][a-z0-9+.-]*+://(?:[^/?#@]*+@)?|#.*", ""
    )
    normalized = F.regexp_replace(normalized, r"[\x00-\x20]", "%20")
    pattern = (
        r"(?s)^(?:www\d*\.)?([^/?:]*)(?::(?:80|443)(?![^/?]))?([^/?]*)/?([^?]*)\??(.*)"
    )
    host, port, path, query = (
        F.regexp_extract(normalized, pattern, group) for group in (1, 2, 3, 4)
    )
    parameters = F.nullif(
        F.array_join(F.sort_array(F.split(query, "&")), "&"), F.lit("")
    )
    return F.concat_ws(
        "?",
        F.concat(_reverse_host(host), port, F.lit(")/"), F.rtrim(path, F.lit("/"))),
        parameters,
    )


def write_capture_index(captures: DataFrame, folder: str, block_lines: int) -> None:
    """Index each `entry` by `url`. Entries must not contain line breaks. A URL with many captures may span shards."""
    lines = captures.select(
        F.concat_ws(" ", url_key(sanitize_text("url")), "entry").alias("line")
    )
    root = Folder(captures.sparkSession, folder)
    shards = map_batches(
        lines.repartitionByRange("line").sortWithinPartitions("line"),
        partial(_write_shard, root.uri, block_lines),
        "shard int, first_key string, blocks string, directory string",
    )
    # The collect returns one row per shard, so it is bounded by the number of shuffle partitions.
    root.publish_text(
        _MANIFEST,
        json.dumps([_Shard(*row[1:])._asdict() for row in sorted(shards.collect())]),
    )


class CaptureIndex:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        root = Folder(spark, folder)
        self._uri = root.uri
        self._shards = [
            _Shard(**shard) for shard in json.loads(root.read_text(_MANIFEST))
        ]

    def by_url(self, urls: DataFrame) -> DataFrame:
        """Return the `entry` of every capture whose key matches a `url` in `urls`, once per capture."""
        key = F.col("low")
        keys = urls.select(url_key(sanitize_text("url")).alias("low")).distinct()
        return self._between(keys.select(key, F.concat(key, F.lit(" ")).alias("high")))

    def by_domain(self, domains: DataFrame) -> DataFrame:
        """For each distinct `domain` in `domains`, return the `entry` of every capture from it or its subdomains."""
        hosts = domains.select(
            _reverse_host(F.lower(sanitize_text("domain"))).alias("host")
        ).distinct()
        # In a key, the host is followed by the delimiter for a path, a subdomain or a port.
        prefixes = hosts.select("host", F.explode(F.lit([")", ",", ":"])).alias("mark"))
        high = F.concat("host", F.char(F.ascii("mark") + 1))
        return self._between(
            prefixes.select(F.concat("host", "mark").alias("low"), high.alias("high"))
        )

    def _between(self, ranges: DataFrame) -> DataFrame:
        """Scan each key range in the shards it overlaps. Ranges are sorted so that each block is read once."""
        route = partial(_route_to_shards, [shard.first_key for shard in self._shards])
        routed = map_batches(ranges, route, "shard int, low string, high string")
        sorted_ranges = routed.repartition("shard").sortWithinPartitions("shard", "low")
        return map_batches(
            sorted_ranges,
            partial(_scan_shards, self._uri, self._shards),
            "entry string",
        )


def _reverse_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


def _parse_line_key(line: str) -> str:
    return line[: line.index(" ")]


def _find_overlapping_partitions(first_keys: list[str], low: str, high: str) -> range:
    """Return the indices of the shards or blocks that may hold keys in [low, high), given the first key of each."""
    return range(
        max(0, bisect_left(first_keys, low) - 1), bisect_left(first_keys, high)
    )


def _rows(batches: Batches) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _batched(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    return iter(lambda: list(islice(items, size)), [])


def _write_shard(uri: str, block_lines: int, batches: Batches) -> Iterator[Columns]:
    blocks = _batched((line for (line,) in _rows(batches)), block_lines)
    if (first_block := next(blocks, None)) is None:
        return
    folder = TaskFolder(uri)
    (blocks_name, blocks_file), (index_name, index_file) = folder.create(
        ".cdxj.gz"
    ), folder.create(".idx")
    with blocks_file, index_file:
        for lines in chain([first_block], blocks):
            block = gzip.compress(
                "".join(f"{line}\n" for line in lines).encode(), 6, mtime=0
            )
            index_file.write(
                f"{_parse_line_key(lines[0])} {blocks_file.tell()} {len(block)}\n".encode()
            )
            blocks_file.write(block)
    yield [TaskContext.get().partitionId()], [_parse_line_key(first_block[0])], [
        blocks_name
    ], [index_name]


def _route_to_shards(first_keys: list[str], batches: Batches) -> Iterator[Columns]:
    routed = (
        (shard, low, high)
        for low, high in _rows(batches)
        for shard in _find_overlapping_partitions(first_keys, low, high)
    )
    return (list(zip(*rows)) for rows in _batched(routed, _ROWS_PER_BATCH))


def _scan_shards(uri: str, shards: list[_Shard], batches: Batches) -> Iterator[Columns]:
    folder = TaskFolder(uri)

    @lru_cache(maxsize=1)
    def read_block_index(shard: _Shard) -> tuple[list[str], list[ByteRange]]:
        rows = [
            line.split(" ")
            for line in folder.read(shard.directory).decode().split("\n")[:-1]
        ]
        return [key for key, _, _ in rows], [
            ByteRange(shard.blocks, int(start), int(size)) for _, start, size in rows
        ]

    @lru_cache(maxsize=2)
    def read_block(byte_range: ByteRange) -> list[str]:
        return (
            gzip.decompress(*folder.read_ranges([byte_range])).decode().split("\n")[:-1]
        )

    def iter_entries() -> Iterator[str]:
        for shard, low, high in _rows(batches):
            first_keys, byte_ranges = read_block_index(shards[shard])
            for lines in (
                read_block(byte_ranges[i])
                for i in _find_overlapping_partitions(first_keys, low, high)
            ):
                matches = lines[
                    bisect_left(lines, low, key=_parse_line_key) : bisect_left(
                        lines, high, key=_parse_line_key
                    )
                ]
                yield from (line.split(" ", 1)[1] for line in matches)

    return ([entries] for entries in _batched(iter_entries(), _ROWS_PER_BATCH))
