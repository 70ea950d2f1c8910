"""Write and read deduplicated WARC 1.1 (ISO 28500) web archives, and resolve their revisit records.

When pages share a payload, one is stored in full as a ``response``. The duplicates become header-only ``revisit``
records that reference that response. Duplicate detection shuffles only headers, never payloads.
"""

import gzip
import io
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vitalspark.functions.sql import (
    to_columns,
    identifier,
    listed,
    eval_once,
    string_literal,
)
from vitalspark.llm.staging import stage
from vitalspark.llm.words import CHUNK_BYTES

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps each string column to its WARC header. Page-ID is a custom header defined by this library.
_HEADERS_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        **dict.fromkeys(_HEADERS_BY_COLUMN, pa.string()),
        "payload": pa.binary(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    records_per_file: int = 5_000,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to archives in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, every row with the smallest ``page_id`` (nulls last) is written as a response.
    A missing URL is written as ``about:blank``, and extra columns are ignored. Headers are generated for each record
    and dated ``captured_at`` (default: now). Spark's writer commits the files, so task retries add no duplicates.
    Records are gzipped individually, as the standard recommends, to allow random access through an index.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _prepare_captures(pages, warc_date)
    original_sql = "min(named_struct('last', page_id IS NULL, 'page_id', page_id, 'record_id', record_id, 'url', url))"
    originals = (
        captures.where(f"octet_length(payload) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(*to_columns(f"{original_sql} AS original", "count(*) AS copies"))
        .where("copies > 1")
    )
    # Staging gives Spark size statistics, so it can broadcast the originals if small or else split skewed partitions.
    records = captures.join(stage(originals, "warc-originals"), "digest", "left")
    gzip_member = F.arrow_udf(_build_truncated_gzip_members, "binary")(
        F.expr(_warc_record_sql(warc_date)).cast("binary")
    )
    lines = records.select(gzip_member.cast("string").alias("value"))
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )


def _build_truncated_gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the trailing zero byte, which the text writer restores as its line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is nonzero, an empty
    member is appended first.
    """
    empty_member = zlib.compress(b"", wbits=_GZIP_WBITS)
    members = (
        zlib.compress(record, wbits=_GZIP_WBITS) for record in records.to_pylist()
    )
    return pa.array(
        [(member + empty_member if member[-1] else member)[:-1] for member in members],
        pa.binary(),
    )


def _prepare_captures(pages: DataFrame, warc_date: str) -> DataFrame:
    """Return the pages with a payload digest, a header-safe URL and a record id that is stable across retries."""
    escaped_url = (
        "array_join(transform(split(url, ''), c -> IF(c <= ' ', '%' || hex(c), c)), '')"
    )
    url = rf"CASE WHEN url RLIKE '[\\x00-\\x20]' THEN {escaped_url} WHEN url <> '' THEN url ELSE 'about:blank' END"
    record_hash = f"md5(concat_ws(' ', '{warc_date}', page_id, url, digest))"
    uuid = f"regexp_replace({record_hash}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
    return (
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            f"{url} AS url",
            "coalesce(html, '') AS payload",
        )
        .selectExpr("*", eval_once("'sha256:' || sha2(payload, 256)") + " AS digest")
        .selectExpr("*", f"{uuid} AS record_id")
    )


def _warc_record_sql(warc_date: str) -> str:
    """Return SQL for a complete WARC record, including its two trailing CRLFs."""
    is_revisit = "original IS NOT NULL AND NOT page_id <=> original.page_id"
    http_header = _header_block_sql(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "'text/html; charset=utf-8'",
            "Content-Length": "octet_length(payload)",
        },
    )
    body = f"IF({is_revisit}, '', payload)"
    revisit_fields = {
        "WARC-Profile": string_literal(REVISIT_PROFILE),
        "WARC-Refers-To": "original.record_id",
        "WARC-Refers-To-Target-URI": "original.url",
        "WARC-Refers-To-Date": string_literal(warc_date),
    }
    fields = {
        "WARC-Type": f"IF({is_revisit}, 'revisit', 'response')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": string_literal(warc_date),
        "WARC-Target-URI": "url",
        "WARC-Payload-Digest": "digest",
        **{
            name: f"IF({is_revisit}, {value}, NULL)"
            for name, value in revisit_fields.items()
        },
        "Page-ID": "page_id",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": f"octet_length({http_header}) + octet_length({body})",
    }
    return rf"concat({_header_block_sql('WARC/1.1', fields)}, {http_header}, {body}, '\r\n\r\n')"


def _header_block_sql(start_line: str, fields: dict[str, str]) -> str:
    """Return SQL for a header block and its terminating blank line. Fields with null values are omitted."""
    lines = listed(f"'{name}: ' || ({value})" for name, value in fields.items())
    return rf"concat_ws('\r\n', '{start_line}', {lines}, '\r\n')"


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of WARC files (uncompressed, gzipped per file or gzipped per record) as one row per record.

    The columns are ``archive``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``,
    ``payload_digest``, ``refers_to`` (a record id) and ``payload`` (the content block without any HTTP header).
    Missing fields are null. A task holds one raw archive in memory and decompresses it record by record.
    A corrupt archive fails the job.
    """
    files = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    records = files.mapInArrow(_read_archive_batches, from_arrow_schema(_RECORD_SCHEMA))
    column_types = {"page_id": "bigint", "captured_at": "timestamp"}
    return records.withColumns(
        {
            name: records[name].try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def _read_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            raw_bytes = content.as_py()
            stream = (
                gzip.open(io.BytesIO(raw_bytes))
                if raw_bytes.startswith(_GZIP_MAGIC)
                else io.BytesIO(raw_bytes)
            )
            for headers, payload in parse_records(stream, path):
                fields = {
                    column: headers.get(name)
                    for column, name in _HEADERS_BY_COLUMN.items()
                }
                rows.append({"archive": path, **fields, "payload": payload})
                buffered_bytes += len(payload) + 1_000
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def parse_records(
    stream: BinaryIO, archive_path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers (keyed by lowercase name) and payload of each record in a decompressed archive."""
    for version_line in stream:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(
                f"{archive_path}: a record should start at {version_line[:40]!r}"
            )
        headers = _parse_headers(stream)
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"{archive_path}: record {headers.get('warc-record-id')} is cut off"
            )
        has_http_header = headers.get("content-type", "").startswith("application/http")
        yield headers, block.partition(b"\r\n\r\n")[2] if has_http_header else block


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            field, _, value = line.partition(":")
            name = field.lower()
            headers[name] = value.strip(" \t")
    return headers


def resolve_revisits(
    records: DataFrame, inherited: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited`` columns and ``original_page_id`` from the response with the same digest.

    ``original_page_id`` is null for other record types. A revisit with no matching response gets nulls in all of
    these columns. If several responses match, the one with the smallest ``page_id`` is used. To keep payloads out
    of the join, first replace them with the derived columns you need and pass those as ``inherited``.
    """
    records = stage(records.drop("original_page_id"), "warc-records")
    revisits = records.where("record_type = 'revisit'")
    inherited_sql = listed(map(identifier, inherited))
    originals = (
        records.where("record_type = 'response'")
        .join(revisits.select("payload_digest").distinct(), "payload_digest", "semi")
        .groupBy("payload_digest")
        .agg(
            *to_columns(
                f"min_by(struct(page_id AS original_page_id, {inherited_sql}), (page_id IS NULL, page_id)) AS first"
            )
        )
        .select("payload_digest", "first.*")
    )
    resolved = revisits.drop(*inherited).join(
        stage(originals, "warc-originals"), "payload_digest", "left"
    )
    return records.where("NOT record_type <=> 'revisit'").unionByName(
        resolved, allowMissingColumns=True
    )
