"""Read and write web pages as WARC 1.1 files, with a catalog of record locations.

By convention, each record is a separate gzip member, so it can be read directly from its offset. A *catalog* has one
row per record: ``file``, ``record_no`` (zero-based within the file), ``offset``, ``length``, ``record_id``, ``url`` and
``page_id``. It lets multiple tasks read one file in parallel, and identifies records even when they are corrupt.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickvault.functions.times import as_utc
from tickvault.llm.files import StagedFile, open_file
from tickvault.llm.tasks import iter_rows, prepare_workers
from tickvault.sources.versions import get_qualified_path

_CATALOG_FOLDER = "_catalog"
_IDENTITY_FIELDS = {"record_id": pa.string(), "url": pa.string(), "page_id": pa.int64()}
_CATALOG_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(["record_no", "offset", "length"], pa.int64()),
        **_IDENTITY_FIELDS,
    }
)
_PAGES_SCHEMA = pa.schema(_IDENTITY_FIELDS | {"html": pa.string()})

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 2**16
_OUTPUT_BYTES = 4 * 2**20
_MAX_FILE_RECORDS = 2**16
# A response record requires a target URI, so this placeholder is used for pages without a URL.
_UNKNOWN_URL = "urn:x-unknown"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f<>]")


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = 2**30,
    compression_level: int = 1,
) -> DataFrame:
    """Write each row of ``page_id``, ``url`` and ``html`` as a response record, and return the stored catalog.

    There is no shuffle: each task writes its rows to files of up to roughly ``file_bytes``. Null HTML is written as a
    204 response; null ids, null URLs and empty pages round-trip unchanged. Duplicate rows are all written, each with
    a unique record id. Fails if the folder already has a catalog.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    folder, date = (
        get_qualified_path(spark, folder),
        f"{as_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        file_no, row = 0, next(rows, None)
        while row:
            file, entries = StagedFile(folder), []
            while row and file.size < file_bytes and len(entries) < _MAX_FILE_RECORDS:
                record_id, record = _build_response_record(date=date, **row)
                member = zlib.compress(record, compression_level, _GZIP_WBITS)
                location = {
                    "record_no": len(entries),
                    "offset": file.size,
                    "length": len(member),
                }
                entries.append(
                    location
                    | {
                        "record_id": record_id,
                        "url": row["url"],
                        "page_id": row["page_id"],
                    }
                )
                file.write(member)
                row = next(rows, None)
            name = file.publish_part(file_no, ".warc.gz")
            yield pa.RecordBatch.from_pylist(entries, _CATALOG_SCHEMA).set_column(
                0, "file", pa.repeat(name, len(entries))
            )
            file_no += 1

    text_columns = (make_valid_utf8(col(name)).alias(name) for name in ("url", "html"))
    rows = pages.select(
        col("page_id").cast("long"),
        *text_columns,
        monotonically_increasing_id().alias("serial"),
    )
    rows.mapInArrow(write_partition, from_arrow_schema(_CATALOG_SCHEMA)).write.parquet(
        f"{folder}/{_CATALOG_FOLDER}"
    )
    return read_catalog(spark, folder)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the catalog that ``write_warc`` wrote to a folder."""
    return spark.read.schema(from_arrow_schema(_CATALOG_SCHEMA)).parquet(
        f"{folder}/{_CATALOG_FOLDER}/*.parquet"
    )


def index_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Build a catalog of the ``.warc.gz`` files in a folder, including third-party ones. Fails on a corrupt file."""
    prepare_workers(spark)
    folder = get_qualified_path(spark, folder)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            entries = []
            with open_file(f"{folder}/{name}") as file:
                for record_no, (offset, length, record) in enumerate(
                    _iter_gzip_members(file)
                ):
                    location = {
                        "file": name,
                        "record_no": record_no,
                        "offset": offset,
                        "length": length,
                    }
                    entries.append(
                        location | _extract_identifiers(_parse_record(record)[0])
                    )
                    if len(entries) == _MAX_FILE_RECORDS:
                        yield pa.RecordBatch.from_pylist(entries, _CATALOG_SCHEMA)
                        entries = []
            yield pa.RecordBatch.from_pylist(entries, _CATALOG_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    file_names = files.select(substring_index("path", "/", -1).alias("file"))
    return file_names.mapInArrow(index_partition, from_arrow_schema(_CATALOG_SCHEMA))


def read_warc(catalog: DataFrame, folder: str) -> DataFrame:
    """Read the response records listed in the catalog as ``record_id``, ``url``, ``page_id`` and ``html``.

    Pages are decoded as UTF-8, with invalid bytes replaced by U+FFFD. Fails on a corrupt record.
    """
    prepare_workers(catalog.sparkSession)
    folder = get_qualified_path(catalog.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, buffered_bytes = [], 0
        for record_group in iter_rows(batches):
            with open_file(f"{folder}/{record_group['file']}") as file:
                for location in record_group["records"]:
                    member = file.read_at(location["length"], location["offset"])
                    fields, block = _parse_record(zlib.decompress(member, _GZIP_WBITS))
                    if fields["warc-type"] == "response":
                        pages.append(
                            _extract_identifiers(fields)
                            | {"html": _extract_html(block)}
                        )
                    if (buffered_bytes := buffered_bytes + len(block)) > _OUTPUT_BYTES:
                        yield pa.RecordBatch.from_pylist(pages, _PAGES_SCHEMA)
                        pages, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, _PAGES_SCHEMA)

    return batch_catalog_records(catalog).mapInArrow(
        read_partition, from_arrow_schema(_PAGES_SCHEMA)
    )


def batch_catalog_records(catalog: DataFrame, batch_size: int = 256) -> DataFrame:
    """Group a catalog into ``(file, run, records)`` rows, each with up to ``batch_size`` adjacent records in order.

    Catalog rows are tiny compared with the records they point to, so the partition count is based on total record size.
    """
    total_bytes = catalog.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        2 * catalog.sparkSession.sparkContext.defaultParallelism, total_bytes // 2**27
    )
    location = struct("record_no", "offset", "length")
    batched = catalog.withColumn(
        "run", floor(col("record_no") / batch_size)
    ).repartition(num_partitions, "file", "run")
    return batched.groupBy("file", "run").agg(
        sort_array(collect_set(location)).alias("records")
    )


def _build_response_record(
    page_id: int | None, url: str | None, html: str | None, serial: int, date: str
) -> tuple[str, bytes]:
    payload = (html or "").encode()
    status = f"200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = (
        f"HTTP/1.1 {'204 No Content' if html is None else status}".encode()
        + _BLANK_LINE
        + payload
    )
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{date} {serial} {page_id} {digest} {url}"
    ).urn
    target = _UNSAFE_HEADER_CHARS.sub(
        lambda match: quote(match[0]), url or _UNKNOWN_URL
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        # Store the original URL when it cannot be recovered from the target URI.
        "Page-URL": (
            None if url is None or url == target != _UNKNOWN_URL else quote(url)
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return record_id, header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields, keyed by lowercase name, and its content block."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    fields = {
        name.lower(): value.strip(" \t\r\n")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields["content-length"])
    if body[length:].strip():
        raise ValueError("every WARC record must be a gzip member of its own")
    return fields, body[:length]


def _extract_identifiers(fields: dict[str, str]) -> dict[str, str | int | None]:
    target = fields.get("warc-target-uri", _UNKNOWN_URL).strip("<>")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "url": (
            unquote(fields["page-url"])
            if "page-url" in fields
            else None if target == _UNKNOWN_URL else target
        ),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
    }


def _extract_html(response: bytes) -> str | None:
    header, _, payload = response.partition(_BLANK_LINE)
    return (
        None
        if header.split(maxsplit=2)[1:2] == [b"204"]
        else payload.decode(errors="replace")
    )


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, chunk = 0, file.read(_READ_BYTES)
    while chunk:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = [decompressor.decompress(chunk)]
        while not decompressor.eof:
            if not (chunk := file.read(_READ_BYTES)):
                raise EOFError(f"the WARC record at offset {offset} is cut off")
            parts.append(decompressor.decompress(chunk))
        end = file.tell() - len(decompressor.unused_data)
        yield offset, end - offset, b"".join(parts)
        offset = end
        chunk = decompressor.unused_data or file.read(_READ_BYTES)
