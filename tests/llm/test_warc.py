"""Test WARC write/read round trips and capture index ordering."""

import gzip
import hashlib
import io
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, timestamp_seconds

from cartlens.llm.external_sort import loser_tree_merge, merge_sort
from cartlens.llm.queries import archived_pages
from cartlens.llm.warc import build_capture_index, read_archives, write_archives
from cartlens.llm.warc_records import CorruptArchiveError, pack_record, unpack_records
from tests.support import collect_sorted_rows

# Synthetic pages, one of which imitates WARC record framing.
LARGE, SMALL = "é" * 50, "x" * 99
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\r\n\r\n"
PAGES = [
    *[(7, "http://a.test/", LARGE), (3, "http://b.test/", LARGE), (None, None, LARGE)],
    *[(7, "http://a.test/", LARGE), (1, "http://c.test/", SMALL), (2, "", SMALL)],
    *[
        (4, "http://d.test/ü\r\nWARC-Type: forged", FAKE_WARC_RECORD),
        (5, None, None),
        (-6, "nonsense", ""),
    ],
    (8, "http://e.test/", random.Random(0).randbytes(1_500_000).hex()),
]


def pages(rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return table.append_column("digest", table["url"]).append_column(
        "original", table["url"]
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits(scattered, location):
    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 3
        record_fields = ("revisit", 3) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    result = archived_pages(scattered, location(pages=pages(PAGES))).collect()
    assert Counter(row[:5] for row in result) == Counter(
        build_expected_row(*page) for page in PAGES
    )
    assert sorted(row.position for row in result) == list(range(len(PAGES)))


def test_empty_input_returns_no_records(spark, location):
    assert archived_pages(spark, location(pages=pages([]))).collect() == []


def test_payloads_round_trip_and_are_readable_by_offset(spark, tmp_path):
    pages_df = spark.createDataFrame(pages(PAGES)).coalesce(1)
    archives = write_archives(pages_df, str(tmp_path / "a folder"), archive_bytes=800)
    assert archives.count() > 2
    html_by_id = {page_id: (text or "").encode() for page_id, _, text in PAGES}
    for row in read_archives(archives, with_payloads=True).collect():
        archive = Path(row.archive.removeprefix("file:")).read_bytes()
        record = gzip.decompress(archive[row.offset : row.offset + row.length])
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )
        assert row.payload == (
            html_by_id[row.page_id] if row.record_type == "response" else None
        )
        assert record.endswith(b"\r\n\r\n" + (row.payload or b"") + b"\r\n\r\n")


def test_corrupt_archive_raises_error():
    record = pack_record({"WARC-Type": "response"}, b"content", level=1)
    # Deliberately corrupt inputs: a truncated record, a bad checksum and non-WARC content.
    for corrupt_record in (record[:-3], record[:-8] + bytes(8), gzip.compress(b"text")):
        with pytest.raises(CorruptArchiveError):
            list(unpack_records(io.BytesIO(record + corrupt_record)))


def test_capture_index_is_sorted_by_url_key_and_time_with_hot_key(spark, tmp_path):
    urls = ["https://WWW.hot.test/p?b=1&a=2#x", "http://hot.test:80/p?a=2&b=1"] * 150
    urls += [f"http://site{n}.test:8080" for n in range(100)]
    pages_df = spark.createDataFrame(
        pages([(n, url, "") for n, url in enumerate(urls)])
    )
    # Fetch times decrease with page_id and span a DST transition in the session time zone.
    fetched_at = timestamp_seconds(1541289600 + 60 * (200 - col("page_id")))
    archives = write_archives(pages_df, tmp_path.as_uri(), fetched_at)
    index = build_capture_index(read_archives(archives)).orderBy("position").collect()
    assert [
        (row.url_key, row.page_id, row.capture_number, row.n_captures) for row in index
    ] == [
        *[("test,hot)/p?a=2&b=1", 299 - n, n + 1, 300) for n in range(300)],
        *sorted((f"test,site{n}:8080)/", 300 + n, 1, 1) for n in range(100)),
    ]
    assert index[99].captured_at == "2018-11-04T00:00:00Z"


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merge_is_stable(count):
    rng = random.Random(count)
    runs = [
        sorted((rng.randrange(9), n) for _ in range(rng.randrange(12)))
        for n in range(count)
    ]
    merged = loser_tree_merge([iter(run) for run in runs], key=lambda entry: entry[0])
    assert list(merged) == sorted(sum(runs, []))


def test_merge_sort_produces_global_order_from_many_runs_with_small_blocks(spark):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    keys = ["".join(rng.choices("ab￿😀", k=rng.randrange(6))) for _ in range(3000)]
    df = session.createDataFrame(
        pa.table({"key": keys, "row": range(3000)})
    ).repartition(3)
    sorted_df = merge_sort(df, col("key"), run_rows=200, block_rows=3)
    merged = collect_sorted_rows(sorted_df, "position", "key", "row")
    assert [row[:2] for row in merged] == list(enumerate(sorted(keys)))
    assert sorted((row, key) for _, key, row in merged) == list(enumerate(keys))
