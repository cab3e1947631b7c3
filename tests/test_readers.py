"""Tests for the CSV and Parquet readers. The malformed cells and lines are synthetic."""

import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    MALFORMED_CSV_FILES,
    CSV_HEADER,
    INF,
    CSV_LINES_ARROW_SCHEMA,
    NAN,
    timestamp_at,
    make_df,
    make_line_rows,
    purchase,
    write_files,
    write_parquet,
)
from tests.compare import assert_rows, run_sql, tuples
from tillwatch.operators import csv_audit
from tillwatch.operators.quality import conform_layouts
from tillwatch.queries.sql_parts import CSV_PURCHASES
from tillwatch.schema import PURCHASE_SCHEMA
from tillwatch.sources.csv_lines import read_csv_lines
from tillwatch.sources.layouts import check_layouts
from tillwatch.sources.readers import (
    read_csv,
    read_layouts,
    read_purchases,
    stream_csv,
    stream_feed,
)

ID_CASES = {"7": 7, "+007": 7, "-9223372036854775808": -(2**63)} | dict.fromkeys(
    ["9223372036854775808", "7301.0", "1e3", "NULL", "-", "", "7\n", "\u0667"]
)
AMOUNT_CASES = {
    "18.40": 18.4,
    "-.5": -0.5,
    "5.": 5.0,
    "+1.5E-2": 0.015,
    " 3 ": 3.0,
    "NaN": NAN,
    "-Inf": -INF,
}
AMOUNT_CASES |= dict.fromkeys(
    ["$18.40", "18,40", "12.5.0", "18f", "0x1p3", "nan", "1e", ".", ""]
)
TIMESTAMP_CASES = {
    "2024-03-09 00:10:00": timestamp_at(10),
    "2024-03-09T00:10:00.000001": timestamp_at(10, microseconds=1),
    "2024-03-09 00:10:00.5Z": timestamp_at(10, seconds=0.5),
    "2024-03-08T19:10:00-05:00": timestamp_at(10),
    "2024-03-09T05:40:00+0530": timestamp_at(10),
    "2024-03-09T00:10": timestamp_at(10),
    "2024-03-09": timestamp_at(0),
} | dict.fromkeys(
    [
        "2023-02-29 00:00:00",
        "2024-03-09 24:00:00",
        "28/03/2024 14:05",
        "2024-3-9 0:1:0",
        "7301",
        "14:05",
        "now",
    ]
)


def with_file_basename(df):
    return df.withColumn("file_name", F.substring_index("file_name", "/", -1))


def test_malformed_cell_does_not_affect_other_cells(spark, tmp_path):
    lines = [
        CSV_HEADER,
        "x,1,Books,2024-03-09 00:00:00,10,N,A,Success,surplus",
        '1,1," a,b",soon,,N',
    ]
    assert_rows(
        read_purchases(spark, write_files(tmp_path, {"a.csv": lines}), "csv"),
        [purchase(user=None).values(), (1, 1, " a,b", None, None, "N", None, None)],
    )


@pytest.mark.parametrize("category", ["Books", '"Books"'])
def test_csv_with_missing_line_breaks_is_read_and_reported_as_malformed(
    spark, tmp_path, category
):
    files = {
        "a.csv": [
            CSV_HEADER,
            f"1,1,{category},2024-03-09 00:00:00,10,N,A,Success," * 250_000,
        ]
    }
    assert_rows(
        read_purchases(spark, write_files(tmp_path, files), "csv"),
        [purchase().values()],
    )
    malformed_df = csv_audit.malformed_lines(read_csv_lines(spark, str(tmp_path)))
    assert tuples(malformed_df.select("cell_count")) == [(2_000_001,)]


def test_skips_blank_lines_and_preserves_embedded_quotes(spark, tmp_path):
    lines = [
        "\t",
        CSV_HEADER,
        " \t\x01",
        '"1",,"5"" disk, blue",,,3" disk,"""A""","cut, off',
    ]
    assert_rows(
        read_purchases(spark, write_files(tmp_path, {"a.csv": lines}), "csv"),
        [(1, None, '5" disk, blue', None, None, '3" disk', '"A"', "cut, off")],
    )


def test_csv_files_and_stored_lines_parse_identically(spark, tmp_path, awkward_data):
    expected = tuples(run_sql(f"SELECT * FROM {CSV_PURCHASES}", awkward_data))
    assert_rows(
        with_file_basename(read_csv(spark, write_files(tmp_path, MALFORMED_CSV_FILES))),
        expected,
    )
    assert_rows(
        csv_audit.parse_lines(
            make_df(spark, make_line_rows(MALFORMED_CSV_FILES), CSV_LINES_ARROW_SCHEMA)
        ),
        expected,
    )


def test_reads_gzipped_csv_with_crlf_and_bom(spark, tmp_path):
    text = (
        f"\ufeff{CSV_HEADER}\r\n"
        + "1,1,Books,2024-03-09 00:00:00,10,N,A,Success\r\n" * 8
    )
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(text.encode()))
    purchases_df = read_purchases(spark, str(tmp_path), "csv", partitions=4)
    assert_rows(purchases_df, [purchase().values()] * 8)
    assert purchases_df.select(F.spark_partition_id()).distinct().count() == 4
    assert tuples(
        csv_audit.audit_headers(read_csv_lines(spark, str(tmp_path))).select(
            "header_state"
        )
    ) == [("ok",)]


def test_reordered_header_swaps_values_unless_enforced(spark, tmp_path):
    path = write_files(tmp_path, {"swapped.csv": MALFORMED_CSV_FILES["swapped.csv"]})
    assert tuples(read_csv(spark, path).select("region", "city")) == [("A", "N")]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, path, enforce_header=True).collect()
    valid_path = write_files(tmp_path / "sound", {"a.csv": [CSV_HEADER, "1,10"]})
    assert tuples(
        read_csv(spark, valid_path, enforce_header=True).select("product_id")
    ) == [(10,)]


def test_header_states(spark):
    audit_df = csv_audit.audit_headers(
        make_df(spark, make_line_rows(MALFORMED_CSV_FILES), CSV_LINES_ARROW_SCHEMA)
    ).drop("header_text")
    assert {
        name: (state, line_count) for name, state, line_count in tuples(audit_df)
    } == {
        "mixed.csv": ("ok", 17),
        "upper.csv": ("ok", 1),
        "header only.csv": ("ok", 0),
        "swapped.csv": ("reordered", 1),
        "wide.csv": ("missing", 1),
        "headless.csv": ("missing", 1),
        "blank.csv": ("missing", 0),
    }


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = MALFORMED_CSV_FILES | {
        "a+b 100%.csv": [f"line {i}" * (i % 7) for i in range(200)]
    }
    lines_df = read_csv_lines(spark, write_files(tmp_path, files))
    assert_rows(
        with_file_basename(lines_df), [line.values() for line in make_line_rows(files)]
    )


def test_parquet_int32_ids_and_naive_timestamps_are_cast_to_schema(spark, tmp_path):
    naive_timestamp = timestamp_at(5).replace(tzinfo=None)
    columns = {
        "transaction_datetime": [naive_timestamp],
        "user_id": pa.array([7], pa.int32()),
        "extra": ["x"],
    }
    pq.write_table(pa.table(columns), tmp_path / "narrow.parquet")
    purchases_df = read_purchases(spark, str(tmp_path))
    assert purchases_df.schema == PURCHASE_SCHEMA
    assert tuples(purchases_df) == [
        (7, None, None, timestamp_at(5), None, None, None, None)
    ]


def test_partition_discovery_does_not_add_or_reorder_columns(spark, tmp_path):
    input_df = make_df(spark, [purchase()]).withColumn("load", F.lit(1))
    input_df.write.parquet(str(tmp_path / "in"), partitionBy=["region", "load"])
    assert_rows(read_purchases(spark, str(tmp_path / "in")), [purchase().values()])


def test_incompatible_parquet_types_fail_fast(spark, awkward_data):
    with pytest.raises(
        ValueError, match="user_id is string, not bigint.*purchase_amount is decimal"
    ):
        read_purchases(spark, f"{awkward_data}/purchases_legacy.parquet")


def test_schema_drift_in_single_file_is_detected_and_rejected(spark, tmp_path):
    for i in range(12):
        write_parquet(tmp_path / f"{i}.parquet", [purchase()])
    pq.write_table(pa.table({"user_id": ["007"]}), tmp_path / "5 [old] 100%.parquet")
    layouts = read_layouts(spark, str(tmp_path))
    assert [len(layout.files) for layout in layouts] == [12, 1]
    assert check_layouts(layouts)[:2] == [
        ("user_id", "bigint", "string"),
        ("product_id", "bigint", None),
    ]
    assert_rows(conform_layouts(spark, layouts).select("user_id"), [(1,)] * 12 + [(7,)])
    with pytest.raises(ValueError, match="old.*user_id is string, not bigint"):
        read_purchases(spark, str(tmp_path))


def test_unknown_format_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown source format"):
        read_purchases(spark, write_parquet(tmp_path / "in.parquet", []), "json")


@pytest.mark.parametrize(
    "read", [read_purchases, read_csv, read_csv_lines, stream_feed, stream_csv]
)
def test_unset_or_missing_input_path_raises_file_not_found(spark, tmp_path, read):
    for path in (None, "", str(tmp_path / "nowhere")):
        with pytest.raises(FileNotFoundError):
            read(spark, path)


def test_directory_without_parquet_files_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no input at"):
        read_purchases(spark, str(tmp_path))
