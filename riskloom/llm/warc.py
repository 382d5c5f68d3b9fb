"""Write web pages to WARC 1.1 archives, and fetch them by URL through a capture index.

Each record is a separate gzip member, so it can be read by byte range. Payloads are deduplicated:
each is stored once in a response record, and later pages with the same payload become revisit
records that refer to it.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.archive_files import MemberReader, MemberWriter
from riskloom.llm.arrays import map_partitions
from riskloom.llm.capture_index import LINES_PER_BLOCK, CaptureIndex, to_target_uri
from riskloom.llm.groups import SALT, column, add_salt, aggregate_per_salt
from riskloom.operators.joins import broadcast_if_small
from riskloom.sources.workspace import materialize

# Reads are partitioned by file and by byte ranges of about this compressed size.
READ_SPAN_BYTES = 2**22

_LOCATION_TYPE = "struct<file: string, offset: bigint, length: bigint>"
_INDEX_ENTRY_SCHEMA = f"url string, place {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
_CAPTURE_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload binary, payload_digest string"
)


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: Mapping[str, object]
    block: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        header, _, body = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        if (
            not version.startswith("WARC/")
            or len(body) != int(fields["Content-Length"]) + 4
        ):
            raise ValueError("These bytes are not one whole WARC record")
        return cls(fields, body[:-4])

    def to_bytes(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = "".join(
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        return f"WARC/1.1\r\n{lines}\r\n".encode() + self.block + b"\r\n\r\n"

    @property
    def page_id(self) -> int | None:
        return int(self.fields["Page-ID"]) if "Page-ID" in self.fields else None

    @property
    def payload(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2]


@dataclass(frozen=True)
class WebArchive:
    """WARC files and their index, under an absolute path or URI that all executors can access."""

    folder: str

    @property
    def index(self) -> CaptureIndex:
        return CaptureIndex(f"{self.folder}/index")

    def write(
        self,
        pages: DataFrame,
        id_column: str = "page_id",
        url_column: str = "url",
        html_column: str = "html",
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = 2**30,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> None:
        """Write one record per row, with its UTF-8 HTML as the payload, and overwrite the index.

        Among identical payloads of at least ``min_revisit_bytes``, the row with the smallest
        integer id becomes the response and the rest become revisits. Null HTML is written as an
        empty payload, and a null URL as ``about:blank``. Rows with a null id, and duplicates of a
        response's row, are always responses. Other columns are not read. Empty input produces an
        empty archive.
        """
        pages_df = pages.select(
            column(pages, id_column).cast("bigint").alias("page_id"),
            to_target_uri(column(pages, url_column)).alias("url"),
            F.coalesce(column(pages, html_column), F.lit(""))
            .cast("binary")
            .alias("payload"),
        )
        # Records use SHA-1 as the payload digest, but it has known collisions: deduplicate on SHA-256.
        pages_df = add_salt(
            pages_df.withColumn("content", F.unhex(F.sha2("payload", 256))), "page_id"
        )
        originals_df = aggregate_per_salt(
            pages_df.filter(
                f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
            ),
            ["content"],
            "first.page_id < last_id",
            first="min(struct(page_id, url))",
            last_id="max(page_id)",
        )
        joined_df = pages_df.join(
            broadcast_if_small(materialize(originals_df)), ["content", SALT], "left"
        )
        joined_df = joined_df.withColumn(
            "first", F.expr("if(page_id > first.page_id, first, NULL)")
        )

        date = f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        written_df = map_partitions(
            joined_df.select("page_id", "url", "payload", "first"),
            partial(_write_warc_files, self.folder, date=date, file_bytes=file_bytes),
            f"url string, place {_LOCATION_TYPE}, response_id string, is_revisit boolean",
        )
        self.index.write(
            materialize(_resolve_revisits(materialize(written_df))), lines_per_block
        )

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return all captures whose ``surt_key`` matches a given ``url``, skipping unknown URLs.

        Each row has ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original's id, for a
        revisit), the full ``payload`` and its base-32 SHA-1 ``payload_digest``. A corrupt record
        raises an error.
        """
        return _read_captures(
            self.folder, self.index.lookup_urls(urls, _INDEX_ENTRY_SCHEMA)
        )

    def fetch_under(self, prefixes: DataFrame) -> DataFrame:
        """Like ``fetch``, but match keys that start with a ``prefix``, e.g. to fetch a whole site."""
        return _read_captures(
            self.folder, self.index.lookup_prefixes(prefixes, _INDEX_ENTRY_SCHEMA)
        )


def _write_warc_files(
    folder: str, pages: Iterator[dict], date: str, file_bytes: int
) -> Iterator[tuple]:
    for first_page in pages:
        with MemberWriter(folder, "warc.gz") as writer:
            writer.append(_build_warcinfo_record(writer.name, date).to_bytes())
            for page in chain([first_page], pages):
                record = _build_page_record(page, date)
                location = (writer.name, *writer.append(record.to_bytes()))
                response_id = record.fields.get(
                    "WARC-Refers-To", record.fields["WARC-Record-ID"]
                )
                yield page["url"], location, response_id, page["first"] is not None
                if writer.size >= file_bytes:
                    break


def _read_captures(folder: str, entries_df: DataFrame) -> DataFrame:
    def read_partition(entries: Iterator[dict]) -> Iterator[tuple]:
        with MemberReader(folder) as reader:
            read_record = lru_cache(8)(
                lambda *location: Record.parse(reader.read(*location))
            )
            for entry in entries:
                record = read_record(*entry["place"].values())
                original = entry["original"] and read_record(
                    *entry["original"].values()
                )
                yield _to_capture_row(record, original)

    locations_df = entries_df.drop("url").repartition(
        "place.file", F.expr(f"place.offset DIV {READ_SPAN_BYTES}")
    )
    return map_partitions(
        locations_df.sortWithinPartitions("place"), read_partition, _CAPTURE_SCHEMA
    )


def _resolve_revisits(written_df: DataFrame) -> DataFrame:
    """Build index entries with each record's location and, for a revisit, its ``original``'s."""
    salted_df = add_salt(written_df, "place")
    originals_df = aggregate_per_salt(
        salted_df,
        ["response_id"],
        "is_revisited",
        is_revisited="bool_or(is_revisit)",
        original="min(if(is_revisit, NULL, place))",
    )
    resolved_df = salted_df.join(originals_df, ["response_id", SALT], "left")
    return resolved_df.selectExpr(
        "url", "place", "if(is_revisit, original, NULL) AS original"
    )


def _build_warcinfo_record(file_name: str, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: riskloom\r\nformat: WARC File Format 1.1\r\n")


def _build_page_record(page: dict, date: str) -> Record:
    payload = page["payload"]
    original = page["first"]
    digest = _sha1_base32(page["payload"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _response_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original is None:
        return Record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _response_id(original, digest),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
    }
    return Record(fields | revisit_fields, http_header)


def _to_capture_row(record: Record, original: Record | None) -> tuple:
    payload = (original or record).payload
    digest = _sha1_base32(payload)
    url = record.fields["WARC-Target-URI"]
    if record.fields["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise ValueError(f"The archived payload of {url} does not match its digest")
    refers_to = original.page_id if original else None
    return record.page_id, url, record.fields["WARC-Type"], refers_to, payload, digest


def _response_id(page: dict, digest: str) -> str:
    """Return a deterministic record id, which a revisit can derive without reading the response."""
    name = f"{page['url']} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
