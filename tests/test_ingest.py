"""Tests for CSV parsing and ingestion. The malformed records are synthetic test data."""

import gzip
import random
from collections import Counter
from pathlib import Path

import pytest

from cartlens.plans.ingest import jobs
from cartlens.plans.ingest.audit import audit_landing_files
from cartlens.plans.ingest.queries import declared_customers, inferred_customers
from cartlens.sources.csv_files import HeaderError, read_csv_inferred, read_csv_typed
from cartlens.sources.landing import stage_landing_files
from cartlens.sources.schemas import EXPORT_SCHEMAS
from cartlens.sources.tables import read_raw_table
from tests.support import raw, collect_sorted_rows, write_raw_tables

SELLERS_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
CATEGORIES_HEADER = "product_category_name,product_category_name_english"


def write(path, text):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())
    return str(path)


def make_landing_files(table, *contents):
    return [
        {
            "file_id": file_id,
            "table_name": table,
            "file_name": "same.csv",
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reader_preserves_text_values(spark, tmp_path, line_end):
    long_text = "é" * 200_000
    records = [
        SELLERS_HEADER,
        '#1,01037," São, ""x""\r\n\ny\\", a\\b ',
        f'"",,{long_text},""',
        "",
        SELLERS_HEADER,
        "short,1,2",
        "long,1,2,3,",
        'last,1,5" disk,',
    ]
    path = write(tmp_path / "sellers.csv", line_end.join(records))
    assert collect_sorted_rows(
        read_csv_typed(spark, path, EXPORT_SCHEMAS["sellers"])
    ) == [
        (None, None, long_text, None),
        ("#1", "01037", ' São, "x"\r\n\ny\\', " a\\b "),
        ("last", "1", '5" disk', None),
        tuple(SELLERS_HEADER.split(",")),
    ]
    files_df = raw(
        spark,
        "landing_files",
        make_landing_files("sellers", line_end.join(records), SELLERS_HEADER),
    )
    assert collect_sorted_rows(audit_landing_files(files_df)) == [
        (0, "sellers", 6, 1, 1, 0, 4),
        (1, "sellers", 0, 0, 0, 0, 0),
    ]


def test_single_nonconforming_value_in_any_file_widens_inferred_type(spark, tmp_path):
    header = "whole,huge,mixed,time,almost,empty\n"
    write(
        tmp_path / "a.csv",
        f"{header}007,1,1,2018-01-01 00:00:00,2018-01-01 00:00:00,\nx,x\n",
    )
    write(tmp_path / "b.csv", f'{header}"-2",{2**63},1.5,,2018-02-30 00:00:00,""\n')
    types = [dtype for _, dtype in read_csv_inferred(spark, str(tmp_path)).dtypes]
    assert types == ["bigint", "double", "double", "timestamp_ntz", "string", "string"]


def test_only_declared_schema_preserves_leading_zeros(spark, tmp_path):
    content = ",".join(EXPORT_SCHEMAS["customers"].names) + "\nc,u,01037,town,AA"
    source = write_raw_tables(
        tmp_path, landing_files=make_landing_files("customers", content)
    )
    assert collect_sorted_rows(declared_customers(spark, source)) == [
        ("c", "u", "01037", "town", "AA")
    ]
    assert collect_sorted_rows(inferred_customers(spark, source)) == [
        ("c", "u", 1037, "town", "AA")
    ]


def test_bundles_preserve_records_and_prepend_file_id(spark, tmp_path):
    contents = [
        f'{SELLERS_HEADER}\r\ns,1,"a\nb",AA\r\n',
        SELLERS_HEADER,
        f"{SELLERS_HEADER}\n\nt,2,c,BB\nshort",
    ]
    files_df = raw(spark, "landing_files", make_landing_files("sellers", *contents))
    stage_landing_files(files_df, f"{tmp_path}/raw")
    (bundle,) = tmp_path.glob("raw/bundled=sellers/*/part-*")
    assert sorted(bundle.read_bytes().decode().split(f"file_id,{SELLERS_HEADER}")) == [
        "",
        "\n",
        "\n2,t,2,c,BB\n2,short\n",
        '\r\n0,s,1,"a\nb",AA\r\n',
    ]


def test_random_text_round_trips_through_bundle(spark, tmp_path):
    rng = random.Random(5)
    tokens = [*'""",,\n\n\\ \t#$\'a0é📦\u2028\x85\ufeff', "file_id", "null", "\\N"]

    def format_csv_field(text):
        needs_quoting = any(char in text for char in '",\n')
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if needs_quoting or rng.random() < 0.3 else text

    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(4))
        for _ in range(6000)
    ]
    contents = []
    for start in range(0, len(rows), 10):
        records = [
            SELLERS_HEADER,
            *[",".join(map(format_csv_field, row)) for row in rows[start : start + 10]],
        ]
        line_end = rng.choice(["\n", "\r\n"])
        contents.append(line_end.join(records) + rng.choice(["", line_end]))
    files_df = raw(spark, "landing_files", make_landing_files("sellers", *contents))
    stage_landing_files(files_df, f"{tmp_path}/raw")
    sellers_df = jobs.ingest_folder(spark, f"{tmp_path}/raw", str(tmp_path))["sellers"]
    assert Counter(collect_sorted_rows(sellers_df)) == Counter(
        tuple(text or None for text in row) for row in rows
    )
    assert set(
        collect_sorted_rows(
            audit_landing_files(files_df), "record_count", "good_records"
        )
    ) == {(10, 10)}


def test_truncated_file_does_not_corrupt_other_bundled_files(spark, tmp_path):
    valid_csv = f'{SELLERS_HEADER}\ns,1,"x",AA\n{SELLERS_HEADER}\n'
    truncated_csv = f'{SELLERS_HEADER}\ncut,1,"an open quote'
    files_df = raw(
        spark,
        "landing_files",
        make_landing_files(
            "sellers", *[valid_csv] * 5, truncated_csv, *[valid_csv] * 5
        ),
    )
    stage_landing_files(files_df, f"{tmp_path}/raw")
    loaded_tables = jobs.ingest_folder(spark, f"{tmp_path}/raw", str(tmp_path))
    assert (
        collect_sorted_rows(loaded_tables["sellers"], "seller_id")
        == [("s",)] * 10 + [("seller_id",)] * 10
    )
    rejected_df = spark.read.parquet(jobs.rejects_path(str(tmp_path), "sellers"))
    assert collect_sorted_rows(rejected_df, "file_id", "first_field") == [(5, "cut")]


def test_reload_overwrites_tables_and_stores_rejected_records(spark, tmp_path):
    raw_folder = f"{tmp_path}/raw"
    target = f"{tmp_path}/tables"
    write(
        f"{raw_folder}/sellers_1.csv",
        f'{SELLERS_HEADER}\ns1,01,x,AA\ns1,01,x,AA\nbroken,"a,b"\n',
    )
    write(f"{raw_folder}/sellers_2.csv", SELLERS_HEADER)
    write(f"{raw_folder}/category_names/all.csv", CATEGORIES_HEADER)
    for _ in range(2):
        loaded_tables = jobs.ingest_folder(spark, raw_folder, target)
    summary = {
        row[1]: row[2:]
        for row in collect_sorted_rows(
            jobs.summarize_load(spark, loaded_tables, target)
        )
    }
    assert summary["seller_id"] == (2, 1, 0, 1)
    assert summary["product_category_name"] == (0, 0, 0, 0)
    (rejected_row,) = spark.read.parquet(jobs.rejects_path(target, "sellers")).collect()
    assert rejected_row.rejected_record == 'broken,"a,b"'
    assert rejected_row.source_file.endswith("sellers_1.csv")


def test_manifest_maps_tables_to_custom_file_patterns(spark, tmp_path):
    write(tmp_path / "raw" / "shop_export_7.csv", f"{SELLERS_HEADER}\ns,1,x,AA\n")
    write(tmp_path / "raw" / "_manifest.json", '{"sellers": "shop_export_*.csv"}')
    loaded_tables = jobs.ingest_folder(spark, f"{tmp_path}/raw", str(tmp_path))
    assert collect_sorted_rows(loaded_tables["sellers"]) == [("s", "1", "x", "AA")]
    for invalid_manifest in ('{"shops": "shop_export_*.csv"}', '{"sellers": '):
        write(tmp_path / "raw" / "_manifest.json", invalid_manifest)
        with pytest.raises(ValueError, match="must map"):
            jobs.build_manifest(spark, f"{tmp_path}/raw")


def test_inferred_types_are_cast_to_raw_schema_on_read(spark, tmp_path):
    write(tmp_path / "raw" / "sellers.csv", f"{SELLERS_HEADER}\n7,01037,x,AA\n")
    jobs.ingest_folder(spark, f"{tmp_path}/raw", str(tmp_path), infer=True)
    assert collect_sorted_rows(read_raw_table(spark, str(tmp_path), "sellers")) == [
        ("7", "1037", "x", "AA")
    ]


def test_failed_table_is_retried_without_reloading_others(spark, tmp_path):
    raw_folder = f"{tmp_path}/raw"
    target = tmp_path / "tables"
    write(f"{raw_folder}/category_names.csv", f"{CATEGORIES_HEADER}\na,b\n")
    corrupt_file = Path(
        write(f"{raw_folder}/sellers/export.csv.gz", "not compressed at all")
    )
    with pytest.raises(jobs.LoadError) as exc_info:
        jobs.ingest_folder(spark, raw_folder, str(target))
    assert list(exc_info.value.failures) == ["sellers"]
    loaded_files = set(target.glob("category_names.parquet/part-*"))

    corrupt_file.write_bytes(gzip.compress(f"{SELLERS_HEADER}\ns,1,x,AA\n".encode()))
    jobs.ingest_folder(spark, raw_folder, str(target), tables=["sellers"])
    assert read_raw_table(spark, str(target), "sellers").count() == 1
    assert set(target.glob("category_names.parquet/part-*")) == loaded_files != set()


@pytest.mark.parametrize("is_bundled", [True, False])
def test_swapped_columns_fail_only_the_affected_table(spark, tmp_path, is_bundled):
    def run_ingest(name, *seller_files):
        rows = make_landing_files("sellers", *seller_files)
        rows += make_landing_files("category_names", f"{CATEGORIES_HEADER}\n{name},x")
        if is_bundled:
            stage_landing_files(raw(spark, "landing_files", rows), f"{tmp_path}/{name}")
        for row in [] if is_bundled else rows:
            write(
                tmp_path / name / f"{row['table_name']}_{row['file_id']}.csv",
                row["content"],
            )
        jobs.ingest_folder(spark, f"{tmp_path}/{name}", str(tmp_path))

    run_ingest("first", f"\ufeff{SELLERS_HEADER.upper()}\r\nold,1,x,AA\r\n", "")
    swapped_csv = (
        "seller_id,seller_zip_code_prefix,seller_state,seller_city\nnew,1,AA,x"
    )
    with pytest.raises(jobs.LoadError) as exc_info:
        run_ingest("second", f"{SELLERS_HEADER}\nnew,1,x,AA", swapped_csv)
    assert list(exc_info.value.failures) == ["sellers"]
    assert "The header is not" in str(exc_info.value.failures["sellers"])
    assert collect_sorted_rows(read_raw_table(spark, str(tmp_path), "sellers")) == [
        ("old", "1", "x", "AA")
    ]
    assert collect_sorted_rows(
        read_raw_table(spark, str(tmp_path), "category_names")
    ) == [("second", "x")]


def test_missing_header_raises_header_error(spark, tmp_path):
    with pytest.raises(HeaderError, match="bare.csv"):
        read_csv_typed(
            spark, write(tmp_path / "bare.csv", "s,1,x,AA\n"), EXPORT_SCHEMAS["sellers"]
        )


def test_csv_is_split_across_tasks_when_multiline_is_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    records = [SELLERS_HEADER, *[f's{n:04},1,"x, y",AA' for n in range(3000)], "broken"]
    write(tmp_path / "raw" / "sellers.csv", "\r\n".join(records))
    write(tmp_path / "raw" / "_manifest.json", '{"sellers": {"line_breaks": false}}')
    sellers_df = jobs.ingest_folder(session, f"{tmp_path}/raw", str(tmp_path))[
        "sellers"
    ]
    assert collect_sorted_rows(sellers_df) == [
        (f"s{n:04}", "1", "x, y", "AA") for n in range(3000)
    ]
    assert len(sellers_df.inputFiles()) > 4
