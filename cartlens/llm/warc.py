"""Write web pages to WARC archives, read them back, and index them by URL and capture time.

Tasks stream the archives through Arrow file systems, so the folder must be accessible from every
executor: HDFS, an object store or a shared mount.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    lpad,
    regexp_extract,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    timestamp_add,
    translate,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartlens.llm.external_sort import merge_sort
from cartlens.llm.frames import (
    lookup_join_by_group,
    get_shuffle_partitions,
    materialize_and_release_shuffles,
)
from cartlens.llm.texts import iter_chunk_slices
from cartlens.llm.warc_records import (
    CorruptArchiveError,
    message,
    pack_record,
    parse_message,
    unpack_records,
)
from cartlens.operators.layout import salted_join
from cartlens.sources import files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC records require a target URI and a date, so missing values get these placeholders.
_NO_URL = "urn:x-unknown:url"
_NO_DATE = "1970-01-01T00:00:00Z"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 23

_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def _records(
    pages: DataFrame, captured_at: Column | None, min_revisit_bytes: int
) -> DataFrame:
    """Return the pages with their payload `digest` and, for revisits, their `original` record."""
    timestamp = lit(None).cast("timestamp") if captured_at is None else captured_at
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast(
        "string"
    )
    warc_date = concat(translate(utc_timestamp, " ", "T"), lit("Z"))
    records = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit(_NO_URL)).alias("url"),
        coalesce(warc_date, lit(_NO_DATE)).alias("date"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    record_key = struct(
        col("page_id").isNull().alias("has_no_id"), "page_id", "date", "url"
    )
    originals = materialize_and_release_shuffles(
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(record_key).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    original = when(col("original") != record_key, col("original"))
    return lookup_join_by_group(records, "digest", originals, "original").withColumn(
        "original", original
    )


def _escape_header_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _pack_page(page: dict, level: int) -> bytes:
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To-Target-URI"] = _escape_header_url(original["url"])
        headers["WARC-Refers-To-Date"] = original["date"]
        headers["Refers-To-Page-ID"] = original["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = message("HTTP/1.1 200 OK", http_headers, b"" if original else payload)
    return pack_record(headers, block, level)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the file system and path. Unlike Spark, Arrow expects URIs to be percent-encoded."""
    return FileSystem.from_uri(
        location if location[0] == "/" else quote(location, safe=":/@")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 28,
    level: int = 3,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return a manifest of the archives.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    ID (nulls last) is written as a response and the others as revisits of it. Exact duplicates of
    the response row are also written as responses. Null HTML becomes an empty payload, and spaces
    and control characters in URLs are percent-encoded. Without a `captured_at` timestamp, the date
    defaults to the Unix epoch.

    Each task attempt writes to new file names, so use the returned manifest rather than a folder
    listing to identify the output files.
    """
    folder = files.qualify_path(pages.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in iter_chunk_slices(batch["payload"])
        )
        packed_records = (
            _pack_page(page, level) for chunk in chunks for page in chunk.to_pylist()
        )
        for first_record in packed_records:
            (file_system, path), name = (
                _resolve_filesystem(folder),
                f"{uuid.uuid4().hex}.warc.gz",
            )
            file_system.create_dir(path)
            n_records = n_bytes = 0
            with file_system.open_output_stream(
                f"{path}/{name}", None, _BUFFER_BYTES
            ) as stream:
                for record in chain([first_record], packed_records):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                    if n_bytes >= archive_bytes:
                        break
            entry = {
                "archive": f"{folder}/{name}",
                "n_records": n_records,
                "n_bytes": n_bytes,
            }
            yield pa.RecordBatch.from_pylist([entry])

    records = _records(pages, captured_at, min_revisit_bytes)
    return materialize_and_release_shuffles(
        records.mapInArrow(
            write_partition, "archive string, n_records long, n_bytes long"
        )
    )


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]+", text) else None


def _read_captures(archive: str) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_stream(path, None, _BUFFER_BYTES) as stream:
        for offset, length, headers, block in unpack_records(stream):
            record_type, url = headers.get("warc-type"), headers.get("warc-target-uri")
            if record_type not in ("response", "revisit"):
                continue
            http_headers, payload = parse_message(block)
            digest_match = re.fullmatch(
                r"sha256:([0-9a-f]{64})", headers.get("warc-payload-digest", "")
            )
            size, digest = (
                _parse_int(http_headers.get("content-length")),
                digest_match and digest_match[1],
            )
            if record_type == "response":
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            if digest_match and digest_match[1] != digest:
                raise CorruptArchiveError(
                    f"{archive} has a wrong payload at offset {offset}"
                )
            yield {
                "page_id": _parse_int(headers.get("page-id")),
                "payload_bytes": size,
                "payload_digest": digest,
                "record_type": record_type,
                "refers_to": _parse_int(headers.get("refers-to-page-id")),
                "url": None if url == _NO_URL else url,
                "captured_at": headers.get("warc-date"),
                "archive": archive,
                "offset": offset,
                "length": length,
                "payload": payload if record_type == "response" else None,
            }


def read_archives(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Return one row per response or revisit in each `archive`, with its `offset` and `length`.

    `payload_bytes` and `payload_digest` (SHA-256) describe the full payload. They are computed from
    the payload for responses and read from the headers for revisits. A corrupt archive fails the
    job.
    """
    schema = (
        _CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payloads
        else _CAPTURE_SCHEMA
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        paths = (path for batch in batches for path in batch["archive"].to_pylist())
        for capture in chain.from_iterable(map(_read_captures, paths)):
            buffer.append(capture)
            buffered_bytes += capture["length"] + len(capture["payload"] or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    repartitioned = archives.select("archive").repartition(
        get_shuffle_partitions(archives.sparkSession)
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(schema))


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts URLs by site, such as `com,example,blog)/a?p=2&q=1`.

    Lowercases the URL, sorts its query parameters and strips the scheme, user info, `www.`, default
    ports and fragment. A null URL yields an empty key.
    """
    prefix_pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?"
    pattern = prefix_pattern + r"([^/?#:]*)(:[0-9]+)?/?([^?#]*)\??([^#]*)"
    host, port, path, query = (
        regexp_extract(lower(url), pattern, n) for n in (1, 2, 3, 4)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")/"),
        path,
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )
    return coalesce(key, lit(""))


def build_capture_index(captures: DataFrame) -> DataFrame:
    """Add each capture's `url_key` and global `position`, ordered by URL key and capture time.

    `capture_number` runs from 1 to `n_captures` within each URL key. Ties are broken by page ID
    (nulls first), then by archive and offset. This makes every sort key unique, so even the
    captures of a single URL can be merged across many tasks.
    """

    def to_sortable_string(number: Column) -> Column:
        return lpad(
            (number.cast("decimal(20, 0)") - lit(-(2**63))).cast("string"), 20, "0"
        )

    sort_columns = [
        "url_key",
        "captured_at",
        to_sortable_string(col("page_id")),
        "archive",
        to_sortable_string(col("offset")),
    ]
    sort_key = array_join(array(*sort_columns), "\0", null_replacement="")
    sorted_captures = merge_sort(
        captures.withColumn("url_key", url_key(col("url"))), sort_key
    )
    url_stats = (
        sorted_captures.groupBy("url_key")
        .agg(F.min("position").alias("first"), count("*").alias("n_captures"))
        .where("n_captures > 1")
    )
    return salted_join(
        sorted_captures, materialize_and_release_shuffles(url_stats), "url_key", "left"
    ).select(
        *sorted_captures.columns,
        (zeroifnull(col("position") - col("first")) + 1).alias("capture_number"),
        coalesce("n_captures", lit(1)).alias("n_captures"),
    )
