"""Tests for writing and reading WARC archives. All sites are synthetic."""

import gzip
import re
from collections import Counter
from pathlib import Path

from riskloom.llm.capture_index import to_target_uri, surt_key
from riskloom.llm.jobs import archive_pages
from riskloom.llm.warc import WebArchive
from riskloom.sources.workspace import create_small_df
from riskloom.sql import load_sql_definition
from tests.support import assert_same_table, run_duckdb_sql

SCHEMA = "page_id bigint, url string, html string"


def make_lookup_df(spark, column: str, *values: str):
    return create_small_df(spark, zip(values), f"{column} string")


def read_warc_records(folder: Path) -> list[dict[str, str]]:
    """Return the headers of every record, reading sequentially like a standard WARC reader."""
    records = []
    for path in folder.glob("*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                assert version == b"WARC/1.1\r\n"
                lines = iter(file.readline, b"\r\n")
                records.append(
                    dict(line.decode()[:-2].split(": ", 1) for line in lines)
                )
                file.read(int(records[-1]["Content-Length"]))
                assert file.read(4) == b"\r\n\r\n"
    return records


def test_archive_pages_matches_sql_definition(spark, sample):
    expected = run_duckdb_sql(load_sql_definition("archived_pages"), sample)
    assert_same_table(archive_pages(spark, sample), expected)


def test_surt_keys_start_with_reversed_host(spark):
    expected_keys = {
        "https://me@WWW.News.Example.org:443/A b?q=2&p=1#top": "org,example,news)/a%20b?p=1&q=2",
        "http://example.org.:8080": "org,example:8080)/",
        "example.org?x": "org,example)/?x",
        None: "about:blank)/",
    }
    urls_df = make_lookup_df(spark, "url", *expected_keys)
    assert (
        dict(urls_df.select("url", surt_key(to_target_uri(urls_df.url))).collect())
        == expected_keys
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    special_chars = "\r\n\r\nWARC/1.1\r\n\0é😀"
    long_page = "long " * 1_000_000
    rows = [
        (2, None, None),
        (1, "http://a.example/", ""),
        (3, "x\r\nInjected: 1", special_chars),
    ]
    rows += [
        (None, "http://a.example/", special_chars),
        (5, "http://é.example/", long_page),
    ]
    rows += [(4, "http://b.example/", long_page)] * 2
    pages_df = create_small_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS first"
    )
    archive = WebArchive(str(tmp_path / "an archive"))
    archive.write(pages_df, file_bytes=1)
    fetched = archive.fetch(pages_df).collect()
    assert Counter(
        (r.page_id, r.url, r.refers_to, r.payload.decode()) for r in fetched
    ) == Counter(
        [
            *[(1, "http://a.example/", None, ""), (2, "about:blank", 1, "")],
            *[
                (3, "x%0D%0AInjected:%201", None, special_chars),
                (None, "http://a.example/", None, special_chars),
            ],
            *[(4, "http://b.example/", None, long_page)] * 2,
            (5, "http://é.example/", 4, long_page),
        ]
    )
    records = read_warc_records(tmp_path / "an archive")
    assert Counter(r["WARC-Type"] for r in records) == {
        "warcinfo": 7,
        "response": 5,
        "revisit": 2,
    }
    response_ids = {
        r["WARC-Record-ID"] for r in records if r["WARC-Type"] == "response"
    }
    for revisit in (r for r in records if r["WARC-Type"] == "revisit"):
        assert (
            revisit["WARC-Refers-To"] in response_ids
            and int(revisit["Content-Length"]) < 100
        )


def test_lookups_span_shards_and_read_only_matching_blocks(
    spark, too_large_to_broadcast, tmp_path
):
    urls = {key: f"http://s{key % 5}.example/{key}" for key in range(400)}
    urls |= dict.fromkeys(range(400, 700), "http://hot.example/")
    pages_df = create_small_df(
        spark, [(key, url, "ab"[: key % 3]) for key, url in urls.items()], SCHEMA
    )
    archive = WebArchive(str(tmp_path))
    archive.write(pages_df, min_revisit_bytes=2, lines_per_block=10)
    hot_url_df = archive.fetch(
        make_lookup_df(spark, "url", "https://www.hot.example", urls[400], "http://no/")
    )
    assert sorted(hot_url_df.select("page_id", "refers_to").collect()) == [
        (key, 2 if key % 3 == 2 else None) for key in range(400, 700)
    ]

    # Corrupt the index blocks with no entry for the target site, so that reading one would fail.
    n_corrupted = 0
    for shard in (tmp_path / "index").glob("*.cdxj.gz"):
        members = re.split(b"(?=\x1f\x8b\x08\0\0\0\0\0)", shard.read_bytes())[1:]
        for i, block in enumerate(members[:-1]):
            if b"example,s3)" not in gzip.decompress(block):
                members[i], n_corrupted = b"?" * len(block), n_corrupted + 1
        shard.write_bytes(b"".join(members))
    site_rows = archive.fetch_under(
        make_lookup_df(spark, "prefix", "example,s3)")
    ).collect()
    assert sorted(row.page_id for row in site_rows) == list(range(3, 400, 5))
    assert n_corrupted > 55


def test_empty_archive_returns_no_rows(spark, tmp_path):
    archive = WebArchive(str(tmp_path))
    archive.write(create_small_df(spark, [], SCHEMA))
    assert (
        archive.fetch(make_lookup_df(spark, "url", "http://a.example/")).collect() == []
    )
