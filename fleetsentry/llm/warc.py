"""Write pages to WARC archives and read archives of any size in parallel.

Gzip is not splittable, but WARC compresses each record separately. The reader splits files into
byte ranges; each task scans for the first valid record and reads all records starting in its range.
Tasks open the files with pyarrow, so the folder must be accessible to pyarrow from every
executor: a shared mount, HDFS, S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetsentry.llm.frames import estimate_partition_count
from fleetsentry.llm.warc_records import ArchiveScanner, GzipMember, compress_record
from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize, materialize_with_metrics
from fleetsentry.sources.storage import Storage

MIN_REVISIT_BYTES = 100
RANGE_BYTES = 8 * 2**20
DAMAGED = "damaged"

# WARC 1.1 profile URI for a revisit record whose payload is identical to the original's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BATCH_BYTES = 2 * 2**20
_MAX_BATCH_ROWS = 256

_TEXT_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "stated_digest": "warc-payload-digest",
}
# Extension fields, ignored by other readers and absent from third-party archives.
_NUMBER_FIELDS = {
    "page_id": "page-id",
    "refers_to": "refers-to-page-id",
    "stated_bytes": "payload-length",
}
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "stored_bytes": pa.int64()}
    | dict.fromkeys(_TEXT_FIELDS, pa.string())
    | dict.fromkeys(_NUMBER_FIELDS, pa.int64())
    | {"payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to a new folder and return its file list.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the minimum `page_id`
    becomes a response record and the others become revisit records that refer to it. Rows tied for
    that id, such as duplicate rows, are all responses, and a row with a null id is a revisit of a
    matching row that has an id.

    Payloads may be of any length. Null html is written as an empty payload and a null url as
    `about:blank`, and whitespace in a url is percent-encoded. Other columns are ignored, and empty
    input gives an empty folder.
    """
    storage = Storage(pages.sparkSession)
    if storage.names_in(folder):
        raise FileExistsError(folder)
    storage.make_folder(folder)

    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    by_digest = captures.where(octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(F.min("page_id").alias("original"), count("*").alias("n"))
    originals = materialize(originals.where("n > 1").drop("n"))
    records = lookup_join(captures, originals, ["digest"], ["page_id", "url"], "left")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_file, folder=storage.qualified(folder), date=date)
    return materialize(
        records.mapInArrow(write_partition, "path string, n_records long")
    )


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read one row per record from the `*.warc.gz` files under `path`, regardless of split size.

    Rows contain the file's `path`, the gzip member's `offset` and `stored_bytes`, `record_type`,
    `record_id`, `date`, `url`, `stated_digest` and the dechunked `payload`. `page_id`, `refers_to`
    and `stated_bytes` are null for third-party archives. A corrupt byte range produces one row of
    type `damaged`, and reading resumes after it. Empty files and folders produce no rows.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    starts = sequence(
        lit(0).cast("long"), col("length") - 1, lit(range_bytes).cast("long")
    )
    splits = files.where("length > 0").select(
        "path", "length", explode(starts).alias("start")
    )
    splits, metrics = materialize_with_metrics(splits, ranges=count("*"))
    n_partitions = estimate_partition_count(
        spark, metrics["ranges"] * range_bytes, max(range_bytes, RANGE_BYTES)
    )
    read_partition = partial(_read_ranges, range_bytes=range_bytes)
    schema = from_arrow_schema(_RECORD_SCHEMA)
    return splits.repartition(n_partitions, "path", "start").mapInArrow(
        read_partition, schema
    )


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a pyarrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _to_gzip_member(capture: dict, date: str) -> bytes:
    page_id = capture["page_id"]
    original_id = capture["original"]
    digest = capture["digest"]
    is_revisit = original_id not in (None, page_id)
    url = re.sub(
        r"[\s\x00-\x1f]", lambda match: quote(match[0]), capture["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
        "Payload-Length": len(capture["payload"]),
    }
    http_header = _HTTP_HEADER.format(len(capture["payload"])).encode()
    if not is_revisit:
        return compress_record(fields, http_header + capture["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, digest),
        "Refers-To-Page-ID": original_id,
    }
    return compress_record(fields | revisit_fields, http_header)


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temp file and rename it, so a retry replaces the whole file."""
    captures = (
        capture
        for batch in batches
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS)
        for capture in batch.slice(start, _MAX_BATCH_ROWS).to_pylist()
    )
    first_capture = next(captures, None)
    if first_capture is None:
        return
    fs, root = _locate(folder)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for capture in chain([first_capture], captures):
            stream.write(_to_gzip_member(capture, date))
            n_records += 1
    fs.move(temp_path, f"{root}/{file_name}")
    yield pa.record_batch({"path": [f"{folder}/{file_name}"], "n_records": [n_records]})


def _read_ranges(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, path = _locate(split["path"])
        with fs.open_input_file(path) as file:
            end = min(split["start"] + range_bytes, split["length"])
            for member in ArchiveScanner(file, split["length"]).owned_members(
                split["start"], end
            ):
                rows += _to_rows(split["path"], member)
                buffered_bytes += (
                    member.end
                    - member.start
                    + sum(len(r.block) for r in member.records)
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _to_rows(path: str, member: GzipMember) -> Iterator[dict]:
    location = {
        "path": path,
        "offset": member.start,
        "stored_bytes": member.end - member.start,
    }
    if not member.records:
        yield location | {"record_type": DAMAGED}
    for record in member.records:
        get_field = record.fields.get
        text_values = {column: get_field(name) for column, name in _TEXT_FIELDS.items()}
        numeric_values = {
            column: _parse_long(get_field(name))
            for column, name in _NUMBER_FIELDS.items()
        }
        yield location | text_values | numeric_values | {"payload": record.payload}


def _parse_long(text: str | None) -> int | None:
    is_long = (
        text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_long else None
