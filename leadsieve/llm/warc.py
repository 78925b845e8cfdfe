"""Read and write deterministic WARC 1.1 archives (ISO 28500), sorted by URL with one gzip member per record."""

import base64
import gzip
import hashlib
import itertools
import json
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.llm.batches import arrow_schema
from leadsieve.llm.shards import (
    Folder,
    StagedFile,
    read_manifest,
    read_shards,
    partition_by_range,
    write_shards,
)
from leadsieve.llm.tables import working_tables
from leadsieve.operators.joins import lookup
from leadsieve.operators.unions import union_all

_SORT_KEY = ("url", "page_id", "payload_sha256")
_RECORD_DDL = (
    "page_id bigint, url string, record_type string, record_id string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, refers_to_record string, file string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_BYTES = 500
_READ_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    location: str,
    *,
    max_file_bytes: int = 1_000_000_000,
    min_revisit_bytes: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
    range_bytes: int | None = None,
) -> DataFrame:
    """Write one record per row, with UTF-8 encoded `html` as its payload, and return the archive manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest `page_id` is stored
    as a response and the rest as revisits of it. Files roll over before their compressed size would exceed
    `max_file_bytes`; a single record above that limit gets its own file. Headers, lengths, record ids and digests are
    derived from the row and `date`, never from the system clock.

    A null `html` becomes an empty payload and a null or empty `url` becomes `about:blank`; whitespace and control
    characters in URLs are percent-encoded. A null `page_id` sorts below all others. Rows tied for the largest id are
    all responses, and every duplicate row is written with its own record id.
    """
    payloads = pages.selectExpr(
        "string(url) AS url",
        "bigint(page_id) AS page_id",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("payload_sha256", F.sha2("payload", 256))

    with working_tables(pages.sparkSession) as materialize:
        digests = materialize(
            payloads.select(
                *_SORT_KEY, F.octet_length("payload").alias("payload_bytes")
            )
        )
        candidates = digests.filter(F.col("payload_bytes") >= min_revisit_bytes).select(
            *_SORT_KEY
        )
        groups = candidates.groupBy("payload_sha256").agg(
            F.max(F.struct("page_id", "url")).alias("original"), F.count("*")
        )
        originals = materialize(
            groups.toDF("payload_sha256", "original", "copies")
            .filter("copies > 1")
            .drop("copies")
        )
        revisits = lookup(candidates, originals, ["payload_sha256"], "inner").filter(
            "NOT page_id <=> original.page_id"
        )

        # Each revisit marker row sorts just before its page, which avoids shuffling the payloads again for a join.
        sizes = digests.withColumn("bytes", F.col("payload_bytes") + _HEADER_BYTES)
        partitioned = partition_by_range(
            union_all([payloads, revisits]), _SORT_KEY, sizes, range_bytes
        )
        sorted_rows = partitioned.sortWithinPartitions(*_SORT_KEY, F.isnull("original"))
        return write_shards(
            sorted_rows,
            location,
            partial(_write_range, max_file_bytes, date),
            "records bigint",
        )


def read_warc(
    spark: SparkSession, location: str, *, with_payloads: bool = True
) -> DataFrame:
    """Read the archives committed by `write_warc` into one row per record. A digest mismatch raises an error.

    `payload_bytes` and the hexadecimal SHA-1 `payload_digest` describe the full payload, even for revisits. A revisit
    has a null `payload` and references its response through `refers_to` (the page id) and `refers_to_record`.
    """
    schema = arrow_schema(_RECORD_DDL)

    def read_file(file: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for headers, block in _parse_records(gzip.GzipFile(fileobj=file, mode="rb")):
            rows.append(
                _record_to_row(headers, block, with_payloads) | {"file": entry["file"]}
            )
            buffered_bytes += len(block) + _HEADER_BYTES
            if buffered_bytes > _READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return read_shards(read_manifest(spark, location), location, read_file, _RECORD_DDL)


def _write_range(
    max_file_bytes: int, date: str, folder: Folder, rows: Iterator[dict]
) -> Iterator[dict]:
    members = _iter_gzip_members(rows, date)
    range_index, member = next(members, (None, None))
    for file_index in itertools.count():
        if member is None:
            return
        record_count = 0
        with StagedFile(folder, range_index, file_index, ".warc.gz") as file:
            while member and (
                not record_count or file.size + len(member) <= max_file_bytes
            ):
                file.write(member)
                record_count += 1
                _, member = next(members, (None, None))
        yield file.manifest_entry() | {"records": record_count}


def _iter_gzip_members(rows: Iterator[dict], date: str) -> Iterator[tuple[int, bytes]]:
    """Yield the range index and compressed record for each page in a sorted stream of pages and revisit markers."""
    for _, group in itertools.groupby(
        rows, lambda row: [row[name] for name in _SORT_KEY]
    ):
        original, copy_counter = None, itertools.count()
        for row in group:
            if row["original"]:
                original = row | row["original"]
            else:
                yield row["range"], zlib.compress(
                    _serialize_record(row, next(copy_counter), original, date),
                    level=6,
                    wbits=31,
                )


def _serialize_record(
    page: dict, copy_index: int, original: dict | None, date: str
) -> bytes:
    payload = page["payload"]
    block = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, copy_index),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, 0),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
            "WARC-Truncated": "length",
        }
    else:
        block += payload
    fields |= {
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _record_id(page: dict, copy_index: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([*(page[name] for name in _SORT_KEY), copy_index])).urn}>"


def _target_uri(page: dict) -> str:
    return re.sub(
        r"[\s\x00-\x1f\x7f]",
        lambda match: quote(match[0]),
        page["url"] or _PLACEHOLDER_URL,
    )


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _serialize_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in header.splitlines()[1:])


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while header := b"".join(itertools.takewhile(bytes.strip, stream)):
        fields = _parse_header_fields(header)
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or _digest(block) != fields["WARC-Block-Digest"]
        ):
            raise OSError(f"Record {fields['WARC-Record-ID']} is damaged")
        yield fields, block


def _record_to_row(fields: dict[str, str], block: bytes, with_payload: bool) -> dict:
    http_header, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != fields["WARC-Payload-Digest"]:
        raise OSError(f"The payload of record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = map(fields.get, ("WARC-Page-ID", "WARC-Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "payload_bytes": int(_parse_header_fields(http_header)["Content-Length"]),
        "payload_digest": base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload if is_response and with_payload else None,
    }
