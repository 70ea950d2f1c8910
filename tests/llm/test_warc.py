"""Round-trip tests for writing and reading WARC files. All pages and corrupt archives are synthetic."""

import gzip
import io
import zlib
from datetime import UTC, datetime
from hashlib import sha256

import pytest

from tests.helpers import rows, values
from tests.llm.corpus import table, with_conflicting_columns
from vitalspark.llm.warc import (
    REVISIT_PROFILE,
    parse_records,
    read_archives,
    resolve_revisits,
    write_archives,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00😀" * 9


def record(
    record_type: str, digest: str, block: bytes, extra_headers: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Payload-Digest: {digest}\r\n{extra_headers}Content-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_round_trip(spark, tmp_path):
    bodies = [
        RECORD_LIKE_PAYLOAD,
        "é" * 50,
        "x" * 99,
        "",
        None,
        "y" * 3_000_000,
        RECORD_LIKE_PAYLOAD,
    ] * 3
    pages = [
        (50 - i, f"https://example.org/{i}", html) for i, html in enumerate(bodies)
    ]
    archive_dir = str(tmp_path / "archives")
    write_archives(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, pages)),
        archive_dir,
        records_per_file=2,
    )
    records_df = read_archives(spark, archive_dir)
    rows_by_id = {row["page_id"]: row for row in rows(resolve_revisits(records_df))}
    assert (
        len(rows_by_id)
        == len(pages)
        == len({row["record_id"] for row in rows_by_id.values()})
    )
    for page_id, url, html in pages:
        payload, row = (html or "").encode(), rows_by_id[page_id]
        original_id = (
            min(other_id for other_id, _, other_html in pages if other_html == html)
            if len(payload) >= 100
            else page_id
        )
        assert (row["url"], row["payload"]) == (url, payload)
        assert row["payload_digest"] == f"sha256:{sha256(payload).hexdigest()}"
        expected = (
            ("response", None, None)
            if original_id == page_id
            else ("revisit", original_id, rows_by_id[original_id]["record_id"])
        )
        assert (
            row["record_type"],
            row["original_page_id"],
            row["refers_to"],
        ) == expected
    assert set(values(records_df.filter("record_type = 'revisit'"), "payload")) == {b""}


def test_writes_valid_headers_for_edge_case_rows(spark, tmp_path):
    body = "z" * 100
    pages = [
        (None, None, body),
        (4, "http://a/b c\r\nWARC-Type: x", body),
        (4, "", body),
        (None, "u", "alone" * 30),
    ]
    write_archives(
        table(spark, PAGES_SCHEMA, pages),
        str(tmp_path / "out"),
        captured_at=datetime(2025, 1, 2, tzinfo=UTC),
    )
    raw = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("part-*")
    )
    headers = [header for header, _ in parse_records(io.BytesIO(raw), "all")]
    assert sorted(
        (header["warc-type"], header.get("page-id", ""), header["warc-target-uri"])
        for header in headers
    ) == [
        ("response", "", "u"),
        ("response", "4", "about:blank"),
        ("response", "4", "http://a/b%20c%0D%0AWARC-Type:%20x"),
        ("revisit", "", "about:blank"),
    ]
    assert {header["warc-date"] for header in headers} == {"2025-01-02T00:00:00Z"}
    assert {header.get("warc-profile") for header in headers} == {None, REVISIT_PROFILE}
    assert (
        raw.startswith(b"WARC/1.1\r\n")
        and raw.count(f"\r\n\r\n{body}\r\n\r\n".encode()) == 2
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    bodies = ["", RECORD_LIKE_PAYLOAD, "y" * (1 << 24), "last"]
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(page_id, "u", body) for page_id, body in enumerate(bodies)],
    )
    write_archives(pages_df.coalesce(1), str(tmp_path / "out"))
    members = []
    for path in (tmp_path / "out").glob("part-*"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(
                [
                    payload
                    for _, payload in parse_records(
                        io.BytesIO(decompressor.decompress(remaining)), path.name
                    )
                ]
            )
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert sorted(filter(None, members)) == sorted([body.encode()] for body in bodies)
    assert read_archives(spark, str(tmp_path / "out")).count() == len(bodies)


def test_reads_third_party_archives(spark, tmp_path):
    records = [
        record("warcinfo", "", b"software: none"),
        record(
            "response",
            "sha1:A",
            b"body",
            "WARC-Target-URI: http://long\r\n continued\r\n",
        ),
        record("revisit", "sha1:A", b""),
    ]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "plain.warc").write_bytes(record("revisit", "sha1:LOST", b""))
    assert values(
        resolve_revisits(read_archives(spark, str(tmp_path))),
        "record_type",
        "payload",
        "url",
    ) == [
        ("response", b"body", "http://long continued"),
        ("revisit", None, None),
        ("revisit", b"body", None),
        ("warcinfo", b"software: none", None),
    ]


@pytest.mark.parametrize(
    "damaged",
    [record("response", "d", b"0123456789")[:-9], b"not an archive", b"WARC/1.1\r\n"],
)
def test_corrupt_archive_raises(damaged):
    with pytest.raises(ValueError, match="broken.warc"):
        list(parse_records(io.BytesIO(damaged), "broken.warc"))


def test_empty_input(spark, tmp_path):
    write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).count() == 0
