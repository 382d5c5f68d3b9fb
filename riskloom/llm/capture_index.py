"""A two-level CDXJ index from URLs to the locations of their captures in web archives.

Each capture is one line: a SURT key (reversed host first), a space and a JSON entry. Spark sorts
the lines into shards, and each shard is a file of compressed blocks followed by a sparse block
index. A lookup searches the shard list, then the shard's block index, and reads only the blocks
that may contain its key. A URL with a very large number of captures spans several shards, and so
several tasks.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, islice
from operator import itemgetter

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.archive_files import MemberReader, MemberWriter
from riskloom.llm.arrays import map_partitions
from riskloom.sources.tables import read_table, write_table

LINES_PER_BLOCK = 1000

_SHARDS_DIR = "shards"
_SHARD_SCHEMA = "first string, last string, file string, offset bigint, length bigint"

# Percent-encodings for the characters that would terminate a key or a header.
_URL_ESCAPES = {" ": "%20", "\t": "%09", "\n": "%0A", "\r": "%0D"}

# Skips the scheme, user info and "www", then captures the host, port, path and query.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)\.?(:\d+)?(?=[/?#]|\z)/?([^?#]*)\??([^#]*)"
)


def to_target_uri(url: Column) -> Column:
    """Return the archived form of a URL: whitespace escaped, ``about:blank`` if null or empty."""
    url = F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))
    for character, escape in _URL_ESCAPES.items():
        url = F.replace(url, F.lit(character), F.lit(escape))
    return url


def surt_key(uri: Column) -> Column:
    """Build the SURT key for a ``to_target_uri`` result, such as ``org,example,news)/a?p=1&q=2``.

    Keys from the same site sort together. Case, scheme, user info, a leading ``www``, ports 80 and
    443, the fragment and query parameter order are ignored.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(uri), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")/"),
        path,
        F.regexp_replace(sorted_query, "(?s)^(?=.)", "?"),
    )


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in a directory shared by all executors."""

    folder: str

    def write(
        self, captures_df: DataFrame, lines_per_block: int = LINES_PER_BLOCK
    ) -> None:
        """Overwrite the index with these captures, whose ``url`` comes from ``to_target_uri``."""
        line = F.concat_ws(
            " ", surt_key(captures_df.url), F.to_json(F.struct("*"))
        ).alias("line")
        sorted_df = (
            captures_df.select(line)
            .repartitionByRange("line")
            .sortWithinPartitions("line")
        )
        write_shard = partial(_write_shard, self.folder, lines_per_block)
        write_table(
            map_partitions(sorted_df, write_shard, _SHARD_SCHEMA),
            self.folder,
            _SHARDS_DIR,
        )

    def lookup_urls(self, urls_df: DataFrame, schema: str) -> DataFrame:
        """Return each entry whose key matches any ``url`` once, parsed with ``schema``."""
        uris_df = urls_df.select(to_target_uri(urls_df.url).alias("uri"))
        keys_df = uris_df.select(
            F.concat(surt_key(uris_df.uri), F.lit(" ")).alias("prefix")
        )
        return self.lookup_prefixes(keys_df, schema)

    def lookup_prefixes(self, prefixes_df: DataFrame, schema: str) -> DataFrame:
        """Return the entries matching each distinct key ``prefix``, such as ``org,example)``."""
        spark = prefixes_df.sparkSession
        # Small enough to collect: there is one shard per partition of the sort.
        shard_list = sorted(
            map(tuple, read_table(spark, self.folder, _SHARDS_DIR).collect())
        )
        shards = spark.sparkContext.broadcast(shard_list)

        @F.udf("array<int>", useArrow=True)
        def find_shards(prefix: str) -> list[int]:
            return list(_find_ranges_for_prefix(shards.value, prefix))

        distinct_df = prefixes_df.select("prefix").dropna().distinct()
        requests_df = distinct_df.select(
            F.explode(find_shards("prefix")).alias("shard"), "prefix"
        )
        sorted_df = requests_df.repartition("shard").sortWithinPartitions(
            "shard", "prefix"
        )
        entries_df = map_partitions(
            sorted_df, partial(_search_shards, self.folder, shards), "entry string"
        )
        return entries_df.select(F.inline(F.array(F.from_json("entry", schema))))


def _write_shard(
    folder: str, lines_per_block: int, rows: Iterator[dict]
) -> Iterator[tuple]:
    blocks = iter(lambda: [row["line"] for row in islice(rows, lines_per_block)], [])
    if first_block := next(blocks, None):
        with MemberWriter(folder, "cdxj.gz") as writer:
            block_index = []
            for lines in chain([first_block], blocks):
                location = writer.append(
                    "".join(f"{line}\n" for line in lines).encode()
                )
                block_index.append(
                    (
                        _extract_line_key(lines[0]),
                        _extract_line_key(lines[-1]),
                        *location,
                    )
                )
            location = writer.append(json.dumps(block_index).encode())
        yield block_index[0][0], block_index[-1][1], writer.name, *location


def _search_shards(
    folder: str, shards: Broadcast, requests: Iterator[dict]
) -> Iterator[tuple[str]]:
    """Yield matching entries. Requests are sorted by shard and prefix so they share block reads."""
    with MemberReader(folder) as reader:
        read_block_index = lru_cache(1)(
            lambda *location: json.loads(reader.read(*location))
        )
        read_block = lru_cache(2)(
            lambda *location: reader.read(*location).decode().split("\n")[:-1]
        )
        for request in requests:
            _, _, file_name, *location = shards.value[request["shard"]]
            block_index = read_block_index(file_name, *location)
            for block_no in _find_ranges_for_prefix(block_index, request["prefix"]):
                lines = read_block(file_name, *block_index[block_no][2:])
                for line_no in _find_ranges_for_prefix(
                    lines, request["prefix"], str, str
                ):
                    yield (lines[line_no].partition(" ")[2],)


def _find_ranges_for_prefix(
    ranges: Sequence,
    prefix: str,
    first_key: Callable = itemgetter(0),
    last_key: Callable = itemgetter(1),
) -> range:
    """Binary search sorted key ranges for the indices of those that may contain the prefix."""
    end = bisect_right(
        ranges, prefix, key=lambda entry: first_key(entry)[: len(prefix)]
    )
    return range(bisect_left(ranges, prefix, hi=end, key=last_key), end)


def _extract_line_key(line: str) -> str:
    return line[: line.index(" ") + 1]
