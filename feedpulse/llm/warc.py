"""Write pages to WARC files and read WARC records into a DataFrame."""

from __future__ import annotations

import io
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedpulse.execution import materialize, materialize_and_maybe_broadcast
from feedpulse.llm import warc_format
from feedpulse.llm.files import create_empty_dir, open_file, publish
from feedpulse.llm.frames import salted_join
from feedpulse.llm.warc_format import (
    Record,
    WarcError,
    compress_record,
    format_fields,
    sha1_base32,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
PAGE_ID_FIELD = "page-id"

# Standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 2**23
_BATCH_RECORDS = 4096

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_line": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_warc(
    pages_df: DataFrame, path: str, captured_at: datetime = EPOCH
) -> DataFrame:
    """Write each ``page_id``, ``url`` and ``html`` to a new directory of ``.warc.gz`` files.

    Each page produces a response record, plus concurrent request and metadata records; the latter
    holds the page id. Payloads are deduplicated: the page with the smallest id gets the response
    and the others get revisit records that refer to it. Returns the list of files, which is also
    written, as the final step, to the ``manifest`` table.

    Null html becomes an empty payload, a missing URL defaults to ``urn:page:<id>``, and rows with a
    null id are dropped. Record ids are derived from the row, so duplicate rows produce duplicate
    records. Fails if the output directory is not empty.

    Long pages are not truncated, extra columns are ignored, and empty input gives an empty manifest.
    """
    spark = pages_df.sparkSession
    output_dir = create_empty_dir(spark, path)
    captured_at_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    fallback_url = concat(lit("urn:page:"), col("page_id").cast("string"))
    pages_df = pages_df.where(col("page_id").isNotNull()).select(
        col("page_id").cast("long"),
        make_valid_utf8(coalesce(nullif("url", lit("")), fallback_url)).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    pages_df = pages_df.withColumn("content", unhex(sha2("payload", 256)))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if first_row := next(rows, None):
            filename = f"part-{TaskContext.get().partitionId():07d}.warc.gz"
            with publish(f"{output_dir}/{filename}") as stream:
                stream.write(_build_warcinfo_record(output_dir, filename, date))
                for page_count, page in enumerate(chain([first_row], rows), 1):
                    stream.write(_build_page_records(page, date))
            yield pa.record_batch({"file": [filename], "pages": [page_count]})

    with_originals_df = pages_df.join(
        _find_revisits(pages_df), ["page_id", "content"], "left"
    )
    with_originals_df.mapInArrow(
        write_partition, "file string, pages long"
    ).write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read every ``.warc`` and ``.warc.gz`` file under ``path``, returning one row per record.

    Files are streamed, so they need not fit in memory. HTTP records are parsed into ``http_line``,
    ``headers`` (keyed by lowercase name) and ``payload``; a block of WARC fields is parsed into
    ``headers``. ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` are computed from the data
    read. Revisit records have no payload and report their declared digest. If ``payloads`` is
    false, ``payload`` is null, which keeps those bytes out of downstream shuffles.

    A corrupt file fails the job with an error that names it. A record without an id is assigned
    one based on its file path and position.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_path in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            for row in _read_file(file_path):
                rows.append(row if payloads else {**row, "payload": None})
                buffered_bytes += len(rows[-1]["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = (
        reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(path).select("path")
    )
    records_df = files_df.mapInArrow(parse_partition, from_arrow_schema(_RECORD_SCHEMA))
    return records_df.withColumn("date", col("date").try_cast("timestamp"))


def page_id(metadata: Column | str) -> Column:
    """Extract the page id that ``write_warc`` stored in a capture's metadata records."""
    ids = transform(
        metadata, lambda record: record["headers"][PAGE_ID_FIELD].try_cast("long")
    )
    return array_min(ids)


def _find_revisits(pages_df: DataFrame) -> DataFrame:
    """Return pages with duplicate content, each with the lowest-id page as its ``original``."""
    hashes_df = materialize(pages_df.drop("payload"))
    content_groups_df = hashes_df.groupBy("content").agg(
        F.min(struct("page_id", "url")).alias("original"), count("*").alias("copies")
    )
    duplicates_df = salted_join(
        hashes_df, content_groups_df.where(col("copies") > 1), ["content"], "page_id"
    )
    revisits_df = duplicates_df.where(col("page_id") > col("original.page_id"))
    return materialize_and_maybe_broadcast(
        revisits_df.select("page_id", "content", "original").distinct()
    )


def _build_warcinfo_record(output_dir: str, filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id("warcinfo", output_dir, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    info_fields = {"software": "feedpulse", "format": "WARC File Format 1.1"}
    return compress_record(fields, format_fields(info_fields))


def _build_page_records(page: dict, date: str) -> bytes:
    uri = _escape_uri(page["url"])
    payload = page["payload"]
    original = page["original"]

    def make_record_id(record_type: str, source_page: dict) -> str:
        return _record_id(
            record_type,
            date,
            source_page["page_id"],
            page["content"].hex(),
            source_page["url"],
        )

    def build_record(
        record_type: str, content_type: str, block: bytes, extra_fields: dict
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": make_record_id(record_type, page),
            "WARC-Date": date,
        }
        fields |= {"WARC-Target-URI": uri, **extra_fields, "Content-Type": content_type}
        return compress_record(fields, block)

    response_fields = {"WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
    if original:
        response_fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        response_fields["WARC-Refers-To"] = make_record_id("response", original)
        response_fields["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
        response_fields["WARC-Refers-To-Date"] = date
    record_type = "revisit" if original else "response"
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_response = b"HTTP/1.1 200 OK\r\n%b\r\n%b" % (
        format_fields(headers),
        b"" if original else payload,
    )
    host = uri.partition("//")[2].partition("/")[0]
    http_request = f"GET {uri} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    link_fields = {"WARC-Concurrent-To": make_record_id(record_type, page)}
    metadata = {PAGE_ID_FIELD: page["page_id"]}
    return (
        build_record(
            record_type,
            "application/http; msgtype=response",
            http_response,
            response_fields,
        )
        + build_record(
            "request", "application/http; msgtype=request", http_request, link_fields
        )
        + build_record(
            "metadata", "application/warc-fields", format_fields(metadata), link_fields
        )
    )


def _escape_uri(url: str) -> str:
    """Percent-encode whitespace, angle brackets, control and non-ASCII characters for a header."""
    return quote(url, string.punctuation.replace("<", "").replace(">", ""))


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def _read_file(file_path: str) -> Iterator[dict]:
    with open_file(file_path) as file:
        try:
            for index, record in enumerate(warc_format.read_records(file)):
                yield {
                    **_record_to_row(record, f"{file_path}#{index}"),
                    "file": file_path,
                }
        except (WarcError, OSError) as error:
            raise WarcError(f"{file_path}: {error}") from error


def _record_to_row(record: Record, fallback_id: str) -> dict:
    warc_headers = dict(record.fields)
    record_type = warc_headers.get("warc-type", "").lower()
    content_type = warc_headers.get("content-type", "").lower()
    http_line = None
    fields = []
    payload = record.block
    if content_type.startswith("application/http"):
        http_line, fields, payload = warc_format.split_http(record.block)
    elif content_type.startswith("application/warc-fields"):
        fields = warc_format.read_fields(io.BytesIO(record.block))
    headers: dict[str, str] = {}
    for name, value in fields:
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if record_type == "revisit":
        payload = None
        digest = warc_headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        digest = sha1_base32(payload)
    return {
        "record_id": _strip_angle_brackets(warc_headers.get("warc-record-id"))
        or fallback_id,
        "record_type": record_type,
        "target_uri": _strip_angle_brackets(warc_headers.get("warc-target-uri")),
        "date": warc_headers.get("warc-date"),
        "concurrent_to": [
            _strip_angle_brackets(uri)
            for name, uri in record.fields
            if name == "warc-concurrent-to"
        ],
        "refers_to": _strip_angle_brackets(warc_headers.get("warc-refers-to")),
        "http_line": http_line,
        "headers": headers,
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }


def _strip_angle_brackets(uri: str | None) -> str | None:
    return uri and uri.removeprefix("<").removesuffix(">")
