"""Read and write WACZ web archives: ZIP files with WARC files under ``archive/`` and CDXJ indexes.

Packages are read without extraction, in three distributed steps: list member byte ranges from the
ZIP directories, parse index splits to get record byte ranges, and read those ranges directly from
the package. A single large package therefore parallelizes as well as many small ones, and records
filtered out of the index are never read.

Tasks open packages through ``pyarrow.fs``, so packages must be on a shared disk, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.llm import warc
from shelfline.llm.zip_directory import (
    DEFLATED,
    STORED,
    Member,
    read_members,
    read_range,
)
from shelfline.session import materialize, parallelism

SPLIT_BYTES = 16 << 20
BATCH_BYTES = 8 << 20
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# Custom WARC header that holds the ID of the record's source page.
PAGE_ID_HEADER = "Shelfline-Page-ID"

_WARC_MEMBER_PATTERN = r"(^|/)archive/.*\.warc(\.gz)?$"
_INDEX_MEMBER_PATTERN = r"(^|/)indexes/.*\.cdxj?(\.gz)?$"

_MEMBER_SCHEMA = (
    "package string, name string, method int, start bigint, size bigint, error string"
)
_INDEX_ENTRY_SCHEMA = "package string, url string, file string, offset bigint, length bigint, error string"
_RECORD_SCHEMA = (
    "package string, position bigint, record_id string, record_type string, url string,"
    " refers_to string, headers map<string, string>, http_status int, payload binary,"
    " payload_bytes bigint, payload_digest string, error string"
)

# Exceptions raised by corrupt data. Other I/O errors fail the task so that Spark retries it.
_CORRUPTION_ERRORS = (ValueError, EOFError, zlib.error, gzip.BadGzipFile)


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``package`` path of each ``.wacz`` file under ``folder``, recursively."""
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, pathGlobFilter="*.wacz", recursiveFileLookup=True)
    return files.selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS package"
    )


def list_members(packages: DataFrame) -> DataFrame:
    """List each distinct ``package``'s members and byte ranges, or an ``error`` row if corrupt."""

    def iter_members(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            with _open_package(row["package"]) as file:
                try:
                    yield from [row | member._asdict() for member in read_members(file)]
                except _CORRUPTION_ERRORS as error:
                    yield row | {"error": str(error)}

    return _map_partitions(
        _repartition_for_io(packages.select("package").dropna().distinct()),
        iter_members,
        _MEMBER_SCHEMA,
    )


def read_index(packages: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return the location of each indexed record as (package, url, position, length, error).

    An ``error`` row is returned for a corrupt package or index line, a WARC file that is missing,
    unindexed or ZIP-compressed, or a byte range that is out of bounds for its file.
    """
    members = materialize(list_members(packages))
    is_splittable = (F.col("method") == STORED) & ~F.col("name").endswith(".gz")
    step = F.when(is_splittable, split_bytes).otherwise(F.col("size") + 1)
    slices = members.where(F.col("name").rlike(_INDEX_MEMBER_PATTERN)).select(
        "*",
        step.alias("step"),
        F.explode(F.sequence(F.lit(0), "size", step)).alias("skip"),
    )
    entries = materialize(
        _map_partitions(
            _repartition_for_io(slices), _read_index_entries, _INDEX_ENTRY_SCHEMA
        )
    )
    warc_files = members.where(F.col("name").rlike(_WARC_MEMBER_PATTERN)).selectExpr(
        "package", "substring_index(name, '/', -1) AS file", "method", "start", "size"
    )
    location_error = (
        F.when(F.col("start").isNull(), "its WARC file is missing")
        .when(F.col("method") != STORED, "its WARC file is compressed by ZIP")
        .when(
            F.expr("least(offset, length) < 0 OR length > size - offset"),
            "outside its file",
        )
    )
    locations = entries.join(warc_files, ["package", "file"], "left").select(
        "package",
        "url",
        F.try_add("start", "offset").alias("position"),
        "length",
        F.coalesce("error", location_error).alias("error"),
    )
    indexed_files = entries.select("package", "file").distinct()
    unindexed_files = warc_files.where("size > 0").join(
        indexed_files, ["package", "file"], "left_anti"
    )
    errors = unindexed_files.selectExpr(
        "package", "concat(file, ' has no index') AS error"
    ).union(members.where("error IS NOT NULL").select("package", "error"))
    return locations.unionByName(errors, allowMissingColumns=True)


def read_records(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return the record and its payload, or an ``error``, for each row of ``read_index``.

    Tasks read splits of ``split_bytes`` in file order. ``payload_digest`` is the base32 SHA-1 of
    the payload as read; a mismatch with the declared digest sets ``error``. A revisit has no
    payload and reports its declared digest; its ``refers_to`` is the original's ``record_id``.
    """
    split_id = F.floor(F.col("position") / split_bytes)
    partitioned = index.repartition(
        parallelism(index.sparkSession), "package", split_id
    )
    return _map_partitions(
        partitioned.sortWithinPartitions("package", "position"),
        _iter_records,
        _RECORD_SCHEMA,
    )


def _read_index_entries(slices: Iterable[dict]) -> Iterator[dict]:
    for split in slices:
        with _open_package(split["package"]) as file:
            member = Member(*(split[field] for field in Member._fields))
            for line in _lines(file, member, split["skip"], split["step"]):
                if not line.strip() or line.startswith(b"!"):
                    continue
                try:
                    url, filename, offset, length = warc.parse_index_line(line)
                    entry = {"url": url, "file": posixpath.basename(filename)}
                    yield split | entry | {"offset": offset, "length": length}
                except _CORRUPTION_ERRORS as error:
                    yield split | {"error": str(error)}


def _lines(
    file: pa.NativeFile, member: Member, offset: int, size: int
) -> Iterator[bytes]:
    """Yield the member's lines that start in ``[offset, offset + size)``, or all if compressed."""
    read_offset = max(offset - 1, 0)
    raw_stream = file.get_stream(member.start + read_offset, member.size - read_offset)
    stream = io.BufferedReader(raw_stream, 1 << 20)
    layer_wbits = [-zlib.MAX_WBITS] * (member.method == DEFLATED)
    layer_wbits += [16 + zlib.MAX_WBITS] * member.name.endswith(".gz")
    if layer_wbits:
        yield from _decompress_lines(
            iter(lambda: stream.read(1 << 14), b""), layer_wbits
        )
        return
    position = read_offset + len(stream.readline()) if offset else 0
    while position < offset + size and (line := stream.readline()):
        position += len(line)
        yield line


def _decompress_lines(
    chunks: Iterator[bytes], layer_wbits: list[int]
) -> Iterator[bytes]:
    """Yield decompressed lines. On corrupt data, end with an error line that fails index parsing."""

    def decompress(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
        decoder = zlib.decompressobj(window_bits)
        for chunk in chunks:
            while chunk:
                decoder = zlib.decompressobj(window_bits) if decoder.eof else decoder
                yield decoder.decompress(chunk)
                chunk = decoder.unused_data
        if not decoder.eof:
            raise zlib.error("it is cut off")

    for window_bits in layer_wbits:
        chunks = decompress(chunks, window_bits)
    remainder = b""
    try:
        for chunk in chunks:
            *lines, remainder = (remainder + chunk).split(b"\n")
            yield from lines
    except zlib.error as error:
        remainder = f"damaged index: {error}".encode()
    yield remainder


def _iter_records(index: Iterable[dict]) -> Iterator[dict]:
    for package, entries in groupby(index, itemgetter("package")):
        with _open_package(package) as file:
            for entry in entries:
                try:
                    yield entry if entry["error"] else entry | _read_record(file, entry)
                except _CORRUPTION_ERRORS as error:
                    yield entry | {"error": str(error)}


def _read_record(file: pa.NativeFile, entry: dict) -> dict:
    data = read_range(file, entry["position"], entry["length"])
    headers, status, payload = warc.unpack_record(data)
    algorithm, _, declared = headers.get("warc-payload-digest", "").partition(":")
    declared = (
        declared.upper()
        if algorithm.lower() == "sha1" and len(declared) == 32
        else None
    )
    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "http_status": status,
        "payload_digest": declared,
    }
    if record["record_type"] == "revisit":
        return record
    digest = warc.payload_digest(payload)
    if declared not in (None, digest):
        record["error"] = f"the payload's digest is not {declared}"
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def write_packages(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = 0,
    package_bytes: int = 256 << 20,
) -> DataFrame:
    """Archive (page_id, url, html) ``pages`` in ``folder`` and return a row for each ``package``.

    Each row becomes a record whose payload is the UTF-8 html, or empty if null. Payloads of at
    least ``min_revisit_bytes`` are deduplicated: the row with the smallest ID is written as a
    response and the rest as revisits. Rows that tie on that ID are all responses; null IDs sort
    last. A null url becomes ``about:blank``. Payloads are never split, so each is held fully in
    memory and may push its package over the target size. Other columns are ignored.

    Each task writes its partition to packages of about ``package_bytes``. Every task attempt uses
    new file names and only successful attempts are returned, so use the result rather than listing
    the folder, which may contain orphaned files.
    """

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, path = _resolve_filesystem(folder)
        for first_row in rows:
            filename = f"{uuid.uuid4().hex}.wacz"
            filesystem.create_dir(path)
            with filesystem.open_output_stream(f"{path}/{filename}") as sink:
                record_count = _write_package(
                    sink, chain([first_row], rows), fetched_at, package_bytes
                )
            yield {"package": f"{folder}/{filename}", "records": record_count}

    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    original = F.expr(
        "min(struct(page_id IS NULL AS unnamed, page_id, url)) AS original"
    )
    by_digest = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = materialize(
        by_digest.agg(original, F.count("*").alias("copies")).where("copies > 1")
    )
    with_originals = payloads.join(duplicates, "digest", "left").drop("copies")
    return materialize(
        _map_partitions(
            with_originals, write_partition, "package string, records bigint"
        )
    )


def _write_package(
    sink: pa.NativeFile, rows: Iterator[dict], fetched_at: datetime, target_bytes: int
) -> int:
    """Write ``rows`` until the package reaches ``target_bytes`` and return the record count."""
    fetched_at = fetched_at.astimezone(UTC)
    date = f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{fetched_at:%Y%m%d%H%M%S}"
    index_lines = []
    page_lines = [b'{"format": "json-pages-1.0", "id": "pages"}\n']
    resources = []

    def generate_records() -> Iterator[bytes]:
        offset = 0
        while offset < target_bytes and (row := next(rows, None)):
            url = warc.escape_url(row["url"])
            record = _build_page_record(row, date)
            location = {
                "filename": "data.warc.gz",
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                warc.format_index_line(
                    url, timestamp, mime="text/html", status=200, **location
                )
            )
            page_lines.append(f"{json.dumps({'url': url, 'ts': date})}\n".encode())
            offset += len(record)
            yield record

    def write_member(path: str, chunks: Iterable[bytes]) -> None:
        digest = hashlib.sha256()
        with package.open(
            entry := zipfile.ZipInfo(path), "w", force_zip64=True
        ) as member:
            for chunk in chunks:
                member.write(chunk)
                digest.update(chunk)
        resource = {
            "name": posixpath.basename(path),
            "path": path,
            "bytes": entry.file_size,
        }
        resources.append(resource | {"hash": f"sha256:{digest.hexdigest()}"})

    with pa.BufferedOutputStream(sink, 1 << 20) as stream, zipfile.ZipFile(
        stream, "w"
    ) as package:
        write_member("archive/data.warc.gz", generate_records())
        write_member("indexes/index.cdx", sorted(index_lines))
        write_member("pages/pages.jsonl", page_lines)
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        write_member("datapackage.json", [json.dumps(manifest).encode()])
    return len(index_lines)


def _build_page_record(row: dict, date: str) -> bytes:
    def build_record_id(page: dict) -> str:
        name = f"{page['page_id']} {page['url']} {row['digest'].hex()} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = row["payload"]
    original = row["original"] or row
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(row),
        "WARC-Date": date,
        "WARC-Target-URI": warc.escape_url(row["url"]),
        "WARC-Payload-Digest": f"sha1:{warc.payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: row["page_id"],
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original["page_id"] == row["page_id"]:
        return warc.pack_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": warc.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": warc.escape_url(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return warc.pack_record(headers | revisit_headers, http_headers)


def resolve_archived_pages(records: DataFrame) -> DataFrame:
    """Return page metadata from ``records`` written by ``write_packages``, resolving revisits.

    The columns are ``page_id``, the full payload's ``payload_bytes`` and ``payload_digest``,
    ``record_type``, ``refers_to`` (the page ID of a revisit's original response) and ``error``.
    """
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id")
    page_info = F.struct(page_id, "payload_bytes", "payload_digest").alias("own")
    metadata = materialize(
        records.select(page_info, "record_type", "record_id", "refers_to", "error")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = metadata.where(~is_revisit).selectExpr(
        "record_id AS refers_to", "own AS original"
    )
    revisits = metadata.where(is_revisit).join(
        materialize(originals.distinct()), "refers_to", "left"
    )
    return revisits.unionByName(
        metadata.where(~is_revisit), allowMissingColumns=True
    ).selectExpr(
        "own.page_id",
        "coalesce(original, own).payload_bytes AS payload_bytes",
        "coalesce(original, own).payload_digest AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "error",
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return (filesystem, path) for a Hadoop-style path, which has a scheme but no URL encoding."""
    if path.startswith(("/", "file:")):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(warc.escape_url(path.replace("s3a://", "s3://", 1)))


def _open_package(package: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(package)
    return filesystem.open_input_file(path)


def _repartition_for_io(df: DataFrame) -> DataFrame:
    """Repartition small but I/O-heavy input explicitly, so Spark doesn't size the stage by bytes."""
    return df.repartition(parallelism(df.sparkSession), *df.columns)


def _map_partitions(df: DataFrame, function: Callable, ddl: str) -> DataFrame:
    """Stream each partition through ``function`` as dicts, emitting size-bounded Arrow batches."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        buffer, buffered_bytes = [], 0
        for row in function(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(row)
            buffered_bytes += 1024 + len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(process_partition, ddl)
