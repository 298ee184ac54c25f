"""Write web pages to WARC archives and read archives of any size in parallel.

Each record is a separate gzip member, so archives are splittable without an index: each task scans its byte range
for the gzip magic bytes, syncs to the first candidate that decodes to WARC records, and reads the records that
start in the range. Tasks access files through Arrow filesystems (local, HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    unhex,
    when,
)

from shopledger.files import create_directory
from shopledger.llm.steps import adaptive_join, run_and_materialize
from shopledger.llm.tasks import Columns, split_batch, map_chunks
from shopledger.llm.warc_records import (
    WarcReader,
    WarcRecord,
    base32_sha1,
    encode_gzip_member,
)
from shopledger.session import get_shuffle_partitions

_RECORD_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, url string, date string, "
    "payload binary, payload_bytes bigint, payload_digest string, page_id bigint, refers_to bigint"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_MIN_RANGE_BYTES = 256 << 10
_RANGES_PER_TASK = 4


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> int:
    """Write one record per row of ``pages`` (page_id, url, html) to a new ``output_dir`` and return the record count.

    The payload is the UTF-8 encoded html, with null treated as empty. Payloads of at least ``min_revisit_bytes``
    are deduplicated: every row with the lowest page_id becomes a response record, and the rest become revisit
    records with no payload. Null page ids sort last; if all duplicates have a null id, all are responses. A null
    url becomes ``about:blank``. Other columns are ignored. Long pages are not truncated, and empty input
    leaves the directory empty. ``date`` is the capture time of all records.

    Each task commits one archive by renaming a temporary file, so a retry overwrites the previous attempt's output.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    digest = when(octet_length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256)))
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        digest.alias("digest"),
    )
    digest_groups = hashed_pages.groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("digest").alias("n")
    )
    canonical_ids = run_and_materialize(
        spark, lambda: digest_groups.where(col("n") > 1).drop("n")
    )
    uri = create_directory(spark, output_dir)

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _member(page, date)
            for batch in batches
            for chunk in split_batch(batch)
            for page in chunk.to_pylist()
        )
        if (first_member := next(members, None)) is None:
            return
        fs, path = _resolve_arrow_path(uri)
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=_BATCH_BYTES) as stream:
            count = sum(
                stream.write(member) > 0 for member in chain([first_member], members)
            )
        fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.warc.gz")
        yield pa.record_batch([[count]], names=["records"])

    counts = (
        adaptive_join(hashed_pages, canonical_ids, "digest")
        .drop("digest")
        .mapInArrow(write_archive, "records bigint")
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def read_warc(
    spark: SparkSession, path: str, max_range_bytes: int = 64 << 20
) -> DataFrame:
    """Read all ``.warc.gz`` files under ``path``, split into enough byte ranges to keep every task busy.

    Each row has the record's archive, offset, type, id, url, date and payload. ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1) are computed from the payload. Revisit records have no payload, so their headers
    supply the values of the ``refers_to`` page. Page ids are null for third-party archives. A corrupt archive raises
    an error with the file name and offset. Each task holds one record and one output batch in memory at a time.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    target_range_bytes = (files.agg(F.sum("length")).first()[0] or 0) // (
        _RANGES_PER_TASK * get_shuffle_partitions(spark)
    )
    range_bytes = min(max_range_bytes, max(_MIN_RANGE_BYTES, target_range_bytes))

    def read_ranges(ranges: pa.RecordBatch) -> Iterator[Columns]:
        for uri, size, start in zip(*ranges.to_pydict().values()):
            fs, file_path = _resolve_arrow_path(uri)
            with fs.open_input_file(file_path) as stream:
                rows, buffered_bytes = [], 0
                for record in WarcReader(stream, size, uri).records(
                    start, start + range_bytes
                ):
                    rows.append(_record_to_row(uri, record))
                    buffered_bytes += len(record.block)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
                if rows:
                    yield list(zip(*rows))

    start_offsets = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = files.where(col("length") > 0).select(
        "_metadata.file_path", "length", explode(start_offsets).alias("start")
    )
    return map_chunks(
        ranges.repartition(get_shuffle_partitions(spark), "file_path", "start"),
        read_ranges,
        _RECORD_SCHEMA,
    )


def _resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, mapping the ``s3a`` scheme to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _member(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = base32_sha1(page["payload"])
    is_revisit = page["first"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_SAFE_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["first"], digest),
            "Refers-To-Page-ID": page["first"],
            "Payload-Length": len(payload),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return encode_gzip_member(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _record_to_row(uri: str, record: WarcRecord) -> tuple:
    def get_int_field(name: str) -> int | None:
        return int(record.fields[name]) if name in record.fields else None

    header_values = [
        record.fields.get(name)
        for name in ("warc-type", "warc-record-id", "warc-target-uri", "warc-date")
    ]
    if header_values[0] == "revisit":
        digest = (
            record.fields.get("warc-payload-digest", "").rpartition(":")[2].upper()
            or None
        )
        payload_values = None, get_int_field("payload-length"), digest
    else:
        payload = record.payload()
        payload_values = payload, len(payload), base32_sha1(payload)
    return (
        uri,
        record.offset,
        *header_values,
        *payload_values,
        get_int_field("page-id"),
        get_int_field("refers-to-page-id"),
    )
