"""Write pages to WARC archives and read potentially corrupt archives."""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from scorekit.llm import files
from scorekit.llm.selection import with_group_aggregates
from scorekit.llm.tasks import SLICE_BYTES, Columns, map_batches, to_utf8_bytes
from scorekit.llm.warc_format import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    digest,
    encode_record,
    recover_records,
    parse_message,
)
from scorekit.operators.joins import salted_left_join
from scorekit.sources.tables import write_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"

_SCAN_COLUMN_TYPES = {
    "file": "string",
    "offset": "long",
    "length": "long",
    "problem": "string",
    "record_type": "string",
    "record_id": "string",
    "date": "string",
    "url": "string",
    "page_id": "long",
    "refers_to": "long",
    "refers_to_record": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
}


def write_archives(
    pages: DataFrame,
    path: str,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to a new directory.

    Payloads are deduplicated: among pages with identical HTML, the lowest id is written as a
    response and the rest as revisits that refer to it. Each task writes one file, with one gzip
    member per record if compressed. Returns the ``file, n_records`` manifest, which is written
    last, as ``_manifest``, and marks the directory as complete.

    Null HTML becomes an empty payload, and long HTML is not truncated. Null ids sort last, ties on
    id are broken by URL, and duplicate rows produce duplicate records. Spaces and control
    characters in URLs are percent-encoded. Other columns are ignored, and empty input produces no
    archive files.
    """
    folder = files.require_empty_dir(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page_struct = struct(
        isnull("page_id").alias("is_last"),
        col("page_id").cast("long").alias("page_id"),
        coalesce(col("url").cast("string"), lit(_PLACEHOLDER_URL)).alias("url"),
    )
    # Deduplicate on SHA-256. SHA-1 is only reported, since its collisions can be forged.
    records_df = pages.select(
        page_struct.alias("page"),
        to_utf8_bytes("html").alias("payload"),
        unhex(sha2(to_utf8_bytes("html"), 256)).alias("content"),
    )
    records_df = with_group_aggregates(
        records_df, "content", "page", original=(F.min, col("page"))
    )
    write_partition = partial(_write_archive, folder, date, compress)
    manifest_df = map_batches(
        records_df, write_partition, "file string, n_records long"
    )
    return write_table(manifest_df, f"{path}/_manifest")


def scan_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``path``, recovering the intact records.

    Every row has ``file, offset, length``, and together these byte ranges cover each file. Gap
    rows set only ``problem`` in addition. Record rows have ``record_type, record_id, date, url,
    page_id, payload_bytes, payload_digest`` and ``payload``. Revisit rows have the payload's size
    and digest but not its content, plus ``refers_to`` (a page id) and ``refers_to_record``.

    Files are streamed, so they can be of any size. An empty file or directory produces no rows.
    """
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SCAN_COLUMN_TYPES.items()
    )
    uris_df = files_df.select("_metadata.file_path")
    return map_batches(uris_df, partial(_scan_files, max_record_bytes), schema)


def recover_archives(
    spark: SparkSession, path: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Scan archives once into a new table at ``output_path`` and return its records and gaps."""
    scanned_df = scan_archives(spark, path).withColumn(
        "quarantined", isnotnull("problem")
    )
    scanned_df.write.partitionBy("quarantined").parquet(output_path)
    stored_df = spark.read.schema(scanned_df.schema).parquet(output_path)
    gaps_df = stored_df.filter("quarantined").select(
        "file", "offset", "length", "problem"
    )
    return stored_df.filter("NOT quarantined").drop("quarantined", "problem"), gaps_df


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its response, or leave it null if that is missing.

    The join is salted by file and offset to avoid skew when one response has many revisits.
    """
    responses_df = records.filter("record_type = 'response'").select(
        col("record_id").alias("refers_to_record"), "payload"
    )
    revisits_df = records.filter("record_type = 'revisit'").drop("payload")
    salted_df = revisits_df.withColumn("_place", xxhash64("file", "offset"))
    join_keys = ["refers_to_record"]
    resolved_df = salted_left_join(
        salted_df, responses_df.dropDuplicates(join_keys), join_keys, "_place"
    )
    return records.filter("record_type <> 'revisit'").unionByName(
        resolved_df.drop("_place")
    )


def _write_archive(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = files.task_file_name("warc.gz" if compress else "warc")
    n_records = 0
    rows = chain.from_iterable(
        batch.to_pylist() for batch in chain([first_batch], batches)
    )
    with files.published(f"{folder}/{file_name}") as file:
        for row in rows:
            record = _encode_page_record(row, date)
            file.write(
                gzip.compress(record, compresslevel=4, mtime=0) if compress else record
            )
            n_records += 1
    yield {"file": [file_name], "n_records": [n_records]}


def _make_record_id(page: dict, content_hash: bytes, date: str) -> str:
    """Build a deterministic record id that revisits and retried tasks can reproduce."""
    name = f"{page['url']} {page['page_id']} {date} {content_hash.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_page_record(row: dict, date: str) -> bytes:
    is_response = row["page"] == row["original"]
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": _make_record_id(row["page"], row["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(row["page"]["url"]),
        "WARC-Payload-Digest": f"sha1:{digest(row['payload'])}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": row["page"]["page_id"],
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(row["payload"])
    if is_response:
        return encode_record(fields, http_header + row["payload"])
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(row["original"], row["content"], date),
        "WARC-Refers-To-Target-URI": _escape_url(row["original"]["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": row["original"]["page_id"],
    }
    return encode_record(fields | revisit_fields, http_header)


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _scan_files(
    max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        with io.BufferedReader(files.open_file(uri), SLICE_BYTES) as file:
            for item in recover_records(file, max_record_bytes):
                row = item._asdict() if isinstance(item, Gap) else _record_to_row(item)
                rows.append(row | {"file": uri})
                buffered_bytes += 1024 + len(row.get("payload") or b"")
                if buffered_bytes >= 4 * SLICE_BYTES:
                    yield _rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
    yield _rows_to_columns(rows)


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row.get(name) for row in rows] for name in _SCAN_COLUMN_TYPES}


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        parse_message(record.block) if is_http else ({}, record.block)
    )
    url = fields.get("warc-target-uri")
    row = {
        "offset": record.offset,
        "length": record.length,
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": None if url == _PLACEHOLDER_URL else url,
        "page_id": _try_parse_long(fields.get("page-id", "")),
    }
    if fields["warc-type"] != "revisit":
        return row | {
            "payload_bytes": len(payload),
            "payload_digest": digest(payload),
            "payload": payload,
        }
    return row | {
        "refers_to": _try_parse_long(fields.get("refers-to-page-id", "")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": _try_parse_long(http_headers.get("content-length", "")),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
    }


def _try_parse_long(text: str) -> int | None:
    is_long = re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_long else None
