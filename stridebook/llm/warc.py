"""Write pages to WARC archives, make gzipped archives seekable, and read records through an offset index.

An archive gzipped as a single stream is not splittable: one task must read it from the start. `normalise_archives`
decompresses such a file once, rewrites each record as a separate gzip member, and writes a sidecar index of member
offsets. The result is still a standard `.warc.gz`, but any task can fetch any record with a single range read.

Tasks stream files directly through pyarrow filesystems (local, HDFS, S3, GCS), so folders must be accessible to all
executors. Files are renamed to their final path only when complete, and a retried task writes to the same path.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from stridebook.errors import InputError
from stridebook.llm import warc_records as records
from stridebook.llm.batches import iter_values, iter_weighted_slices
from stridebook.llm.staging import stage
from stridebook.operators.lookup import lookup_join
from stridebook.session import shuffle_partitions
from stridebook.sources import files

INDEX_SUFFIX = ".index.jsonl"
_INDEX_COLUMNS = "archive string, offset long, length long, inflated long, record_type string, record_id string, url string"
_RECORD_COLUMNS = (
    "archive string, offset long, record_type string, record_id string, url string, page_id string, refers_to string,"
    " payload_digest string, headers map<string, string>, payload binary"
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_MAX_BATCH_BYTES = 8_000_000


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    compression: int = 1,
) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) to a new `folder`: one record per row, one gzip stream per partition.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response record and the rest as revisit records that refer to it. All other pages are response records. Each file
    starts with a warcinfo record. A naive `captured_at` is treated as UTC. Returns the `archive` path and number of
    `pages` for each file.

    Null html becomes an empty payload and a null URL becomes `about:blank`. A null id is omitted from the header and
    sorts below all other ids. Duplicate rows are written as identical records. Extra columns are ignored. Empty input
    produces no files.
    """
    html = coalesce(col("html").cast("string"), lit(""))
    url = coalesce(make_valid_utf8(col("url").cast("string")), lit("about:blank"))
    records_df = pages.select(
        col("page_id").cast("long"),
        url.alias("url"),
        html.cast("binary").alias("payload"),
    )
    records_df = records_df.withColumn("content", sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )

    meets_min_size = F.length("payload") >= min_revisit_bytes
    original = F.max(struct("page_id", "record_id", "url")).alias("original")
    originals_df = (
        records_df.filter(meets_min_size)
        .groupBy("content")
        .agg(original, F.count("*").alias("copies"))
    )
    duplicates_df = stage(originals_df.filter(col("copies") > 1))
    # Short payloads were not counted but may also be hot keys. Null their join key to salt them across all tasks.
    keyed_df = records_df.withColumn("content", when(meets_min_size, col("content")))
    output_df = lookup_join(
        keyed_df, duplicates_df, "content", spread_by="record_id", counts="copies"
    ).drop("content", "copies")

    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    options = {
        "folder": _create_output_folder(pages.sparkSession, folder),
        "date": f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}",
    }
    return stage(
        output_df.mapInArrow(
            partial(_write, compression=compression, **options),
            "archive string, pages long",
        )
    )


def normalise_archives(
    spark: SparkSession, source: str, folder: str, compression: int = 6
) -> DataFrame:
    """Rewrite every `.warc.gz` and `.warc` file under `source` as a seekable, indexed archive in a new `folder`.

    Input files may be single-member gzip, multi-member gzip or uncompressed. Headers and blocks are copied byte for
    byte in chunks, so neither a file nor a record has to fit in memory. Returns one row per file with its `source`,
    the new `archive`, the number of `records` and any `error`. A corrupt file is reported in the result and produces
    no archive; the remaining files are still processed.
    """
    files_df = spark.read.load(
        source,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    paths_df = files_df.select("path").repartition(shuffle_partitions(spark))
    normalise = partial(
        _normalise_batches,
        folder=_create_output_folder(spark, folder),
        compression=compression,
    )
    return stage(
        paths_df.mapInArrow(
            normalise, "source string, archive string, records long, error string"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per normalised record: `archive`, `offset`, `length`, `inflated`, `record_type`, `record_id`, `url`."""
    index_df = spark.read.json(
        folder,
        schema=_INDEX_COLUMNS,
        mode="FAILFAST",
        pathGlobFilter=f"*{INDEX_SUFFIX}",
    )
    return index_df.withColumn(
        "archive", concat(lit(files.qualify_path(spark, folder) + "/"), "archive")
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records listed in a `read_index` result. Filter it to read less, or repartition it for parallelism.

    Returns `archive`, `offset`, `record_type`, `record_id`, `url`, `page_id`, `refers_to` (a record id),
    `payload_digest` (the declared SHA-1, in hex), all `headers` keyed by lower-case name, and the raw `payload`,
    which is null for revisit records.
    """
    records_df = index_df.select("archive", "offset", "length", "inflated").mapInArrow(
        _fetch_records, _RECORD_COLUMNS
    )
    return records_df.withColumn("page_id", col("page_id").try_cast("long"))


def to_arrow_uri(path: str) -> str:
    """Convert a qualified Hadoop path to a percent-encoded pyarrow URI, mapping `s3a` and `s3n` to `s3`."""
    return quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")


def _record_id() -> Column:
    """Build a name-based UUID, so a page's record id is stable across retries."""
    digest = md5(to_json(struct("page_id", "url", "content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, compression: int
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in iter_values(batch.to_struct_array()))
    first_page = next(pages, None)
    if first_page is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    with _open_atomic_writer(path) as file, gzip.GzipFile(
        "", "wb", compression, file, mtime=0
    ) as stream:
        stream.write(_build_warcinfo_record(path, date))
        for count, page in enumerate(chain([first_page], pages), start=1):
            stream.write(_build_page_record(page, date))
    yield pa.record_batch({"archive": [path], "pages": [count]})


def _build_warcinfo_record(path: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, path).urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return records.build_record(
        fields, b"software: stridebook\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": records.format_digest(hashlib.sha1(payload).digest()),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None or original["record_id"] == page["record_id"]:
        return records.build_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
    }
    return records.build_record(fields | revisit_fields, http_header)


def _normalise_batches(
    batches: Iterator[pa.RecordBatch], folder: str, compression: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "source": pa.string(),
            "archive": pa.string(),
            "records": pa.int64(),
            "error": pa.string(),
        }
    )
    for source in (path for batch in batches for path in iter_values(batch["path"])):
        # Append a hash of the source path, since files in different folders may share a name.
        stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
        archive = f"{folder}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
        try:
            result = {
                "archive": archive,
                "records": _rewrite_archive(source, archive, compression),
            }
        except (
            records.CorruptArchiveError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as error:
            result = {"error": str(error)}
        yield pa.RecordBatch.from_pylist([{"source": source} | result], schema)


def _rewrite_archive(source: str, archive: str, compression: int) -> int:
    count = offset = 0
    # The index is committed last: an archive is considered complete only once its index exists.
    with _open_decompressed(source) as stream, _open_atomic_writer(
        archive + INDEX_SUFFIX
    ) as index_file, _open_atomic_writer(archive) as archive_file:
        while header := records.read_header(stream):
            raw_header, fields = header
            compressor = zlib.compressobj(compression, wbits=_GZIP_WBITS)
            chunks = chain(
                [raw_header], records.read_block(stream, fields), [records.RECORD_END]
            )
            length = sum(
                archive_file.write(compressor.compress(chunk)) for chunk in chunks
            ) + archive_file.write(compressor.flush())
            entry = {
                "archive": posixpath.basename(archive),
                "offset": offset,
                "length": length,
                "inflated": len(raw_header)
                + int(fields["content-length"])
                + len(records.RECORD_END),
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            index_file.write(json.dumps(entry).encode() + b"\n")
            count, offset = count + 1, offset + length
    return count


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_fields = dict.fromkeys(
        ["record_type", "record_id", "url", "page_id", "refers_to", "payload_digest"],
        pa.string(),
    )
    content_fields = {
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
    schema = pa.schema(
        {"archive": pa.string(), "offset": pa.int64()} | string_fields | content_fields
    )
    for batch in batches:
        batch = batch.sort_by([("archive", "ascending"), ("offset", "ascending")])
        for entries in iter_weighted_slices(
            batch.to_struct_array(), batch["inflated"].to_numpy(), _MAX_BATCH_BYTES
        ):
            rows = []
            for archive, archive_entries in groupby(
                entries.to_pylist(), lambda entry: entry["archive"]
            ):
                rows += [
                    {"archive": archive, "offset": offset} | _parse_member(member)
                    for offset, member in _read_gzip_members(
                        archive, list(archive_entries)
                    )
                ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _read_gzip_members(
    archive: str, entries: list[dict]
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each entry's gzip member, coalescing contiguous members into one read."""
    contiguous_runs = [[entries[0]]]
    for previous, entry in zip(entries, entries[1:]):
        if entry["offset"] != previous["offset"] + previous["length"]:
            contiguous_runs.append([])
        contiguous_runs[-1].append(entry)
    fs, fs_path = _resolve_filesystem(archive)
    with fs.open_input_file(fs_path) as file:
        for run in contiguous_runs:
            buffer = io.BytesIO(
                file.read_at(sum(entry["length"] for entry in run), run[0]["offset"])
            )
            yield from (
                (entry["offset"], buffer.read(entry["length"])) for entry in run
            )


def _parse_member(member: bytes) -> dict[str, object]:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_WBITS))
    _, fields = records.read_header(stream)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "page_id": fields.get("warc-page-id"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": records.sha1_hex(fields.get("warc-payload-digest")),
        "headers": fields,
        "payload": records.extract_payload(
            fields, b"".join(records.read_block(stream, fields))
        ),
    }


@contextmanager
def _open_decompressed(path: str) -> Iterator[BinaryIO]:
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), _BUFFER_BYTES
    ) as file:
        yield (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file.peek(2).startswith(b"\x1f\x8b")
            else file
        )


@contextmanager
def _open_atomic_writer(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, then rename it to `path` on success."""
    fs, fs_path = _resolve_filesystem(path)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".{uuid.uuid4().hex}.draft")
    file = fs.open_output_stream(temp_path, compression=None, buffer_size=_BUFFER_BYTES)
    try:
        with file:
            yield file
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(to_arrow_uri(path))


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    if files.glob_paths(spark, f"{folder}/*"):
        raise InputError(
            f"folder '{folder}' is not empty; archives are written to a new folder"
        )
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)
