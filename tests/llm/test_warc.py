"""Test that WARC records round-trip regardless of file split boundaries."""

import gzip
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from fleetsentry.llm.warc import read_archives, write_archives
from fleetsentry.llm.warc_records import ArchiveScanner, Record, compress_record
from tests.comparison import collect_rows, collect_sorted_values
from tests.llm.tables import pages, prose, with_clashing_columns

CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"


def make_gzip_member(block: bytes, stored: bool = False) -> bytes:
    compressed = compress_record({"WARC-Type": "resource"}, block)
    return (
        gzip.compress(gzip.decompress(compressed), compresslevel=0)
        if stored
        else compressed
    )


def read_blocks_by_range(archive: bytes, range_bytes: int) -> list[bytes | None]:
    """Scan each byte range and return all record blocks, with None for each corrupt region."""
    blocks = []
    for start in range(0, len(archive), range_bytes):
        scanner = ArchiveScanner(pa.BufferReader(archive), len(archive))
        for member in scanner.owned_members(
            start, min(start + range_bytes, len(archive))
        ):
            blocks += [record.block for record in member.records] or [None]
    return blocks


@pytest.mark.parametrize("range_bytes", [61, 1000, 70_000, 10**7])
def test_magic_bytes_and_archives_inside_payloads_are_not_records(range_bytes):
    rng = random.Random(12)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(900)) for _ in range(150))
    payloads = [
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"no record"),
        make_gzip_member(b"inner"),
        nested_archive,
    ]
    blocks = [
        block for payload in payloads for block in (rng.randbytes(30_000), payload, b"")
    ]
    archive = b"".join(make_gzip_member(block, stored=True) for block in blocks)
    assert read_blocks_by_range(archive, range_bytes) == blocks


@pytest.mark.parametrize("range_bytes", [1, 2, 50, 10**6])
def test_reports_corruption_once_and_resumes_reading(range_bytes):
    # Deliberately corrupt: leading garbage, a member with missing bytes, and a truncated last member.
    corrupt = make_gzip_member(b"lost")[:25] + make_gzip_member(b"lost")[30:]
    archive = (
        b"noise"
        + make_gzip_member(b"a")
        + corrupt
        + make_gzip_member(b"b")
        + make_gzip_member(b"c")
        + make_gzip_member(b"cut")[:-3]
    )
    assert read_blocks_by_range(archive, range_bytes) == [
        None,
        b"a",
        None,
        b"b",
        b"c",
        None,
    ]


def test_pages_round_trip_with_payload_deduplication(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    long_text = prose(random.Random(13), 300_000)
    warc_like_text = "WARC/1.1\r\n\r\n\x1f\x8b"
    rows = [
        (7, "u", large),
        (3, "u", large),
        (3, "u", large),
        (None, "u", large),
        (1, "u", small),
    ]
    rows += [
        (2, "u", small),
        (4, None, None),
        (5, "a b\r\nPage-ID: 9", warc_like_text),
        (6, "ü", long_text),
    ]
    output_dir = str(tmp_path / "with space")
    pages_df = with_clashing_columns(pages(spark, rows), "digest")
    files_df = write_archives(
        pages_df, output_dir, datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    )
    assert sum(collect_sorted_values(files_df, "n_records")) == len(rows)

    records_df = read_archives(spark, output_dir, range_bytes=20_000)
    assert collect_sorted_values(
        records_df, "page_id", "record_type", "refers_to", "url", "payload"
    ) == [
        (1, "response", None, "u", small.encode()),
        (2, "response", None, "u", small.encode()),
        (3, "response", None, "u", large.encode()),
        (3, "response", None, "u", large.encode()),
        (4, "response", None, "about:blank", b""),
        (5, "response", None, "a%20b%0D%0APage-ID:%209", warc_like_text.encode()),
        (6, "response", None, "ü", long_text.encode()),
        (7, "revisit", 3, "u", b""),
        (None, "revisit", 3, "u", b""),
    ]
    assert set(collect_sorted_values(records_df, "date")) == {"2024-05-06T07:08:09Z"}
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Record-ID: <urn:uuid:") == len(rows)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_reads_folded_headers_and_multi_record_gzip_members(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type:\r\n warcinfo\r\nCONTENT-LENGTH: 2\r\n\r\nhi\r\n\r\n"
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record * 2) + b"noise")
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    assert collect_sorted_values(
        read_archives(spark, str(tmp_path)), "record_type", "page_id", "payload"
    ) == [
        ("damaged", None, None),
        ("warcinfo", None, b"hi"),
        ("warcinfo", None, b"hi"),
    ]


def test_reads_archives_recursively(spark, tmp_path):
    segment_dir = tmp_path / "segments" / "1" / "warc"
    segment_dir.mkdir(parents=True)
    (segment_dir / "a.warc.gz").write_bytes(make_gzip_member(b"deep"))
    (tmp_path / "b.warc.gz").write_bytes(make_gzip_member(b"top"))
    assert collect_sorted_values(read_archives(spark, str(tmp_path)), "payload") == [
        b"deep",
        b"top",
    ]


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (b"HTTP/1.0 200 OK\nServer: old\n\nhi\r\n\r\nthere", b"hi\r\n\r\nthere"),
        (b"HTTP/1.1 304 Not Modified\r\n", b""),
        (
            CHUNKED_RESPONSE_HEADERS
            + b"2\r\nhi\r\nA;x=1\r\n \r\n0\r\nthem\r\n0\r\n\r\n",
            b"hi \r\n0\r\nthem",
        ),
        (CHUNKED_RESPONSE_HEADERS + b"2\r\nhi\r\nff\r\n cut", b"hi cut"),
        (CHUNKED_RESPONSE_HEADERS + b"<p>joined already", b"<p>joined already"),
        (
            b"HTTP/1.1 200 OK\r\n\r\n1\r\n" + CHUNKED_RESPONSE_HEADERS,
            b"1\r\n" + CHUNKED_RESPONSE_HEADERS,
        ),
    ],
)
def test_payload_is_http_message_body(message, payload):
    assert Record({"content-type": "application/http"}, message).payload == payload


def test_oversized_content_length_is_treated_as_corrupt():
    # Deliberately corrupt: a 5,000-digit Content-Length.
    record = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: "
        + b"9" * 5000
        + b"\r\n\r\n"
    )
    assert read_blocks_by_range(
        gzip.compress(record) + make_gzip_member(b"a"), 10**6
    ) == [None, b"a"]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert collect_rows(write_archives(pages(spark, []), str(tmp_path / "new"))) == []
    assert collect_rows(read_archives(spark, str(tmp_path / "new"))) == []
