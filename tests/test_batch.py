"""End-to-end tests for the batch job."""

import logging
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest

from tests.builders import (
    CSV_HEADER,
    timestamp_at,
    failed_purchase,
    purchase,
    write_files,
    write_parquet,
)
from tests.compare import assert_rows, tuples
from tests.stops import stop_after_write
from tillwatch.operators.reconcile import ReconciliationError
from tillwatch.plans import batch
from tillwatch.plans.batch import run_batch
from tillwatch.plans.published import read_output
from tillwatch.queries.inputs import legacy_conform
from tillwatch.settings import DEFAULT_DETECTION, Paths, Settings

VALID = [
    purchase(),
    failed_purchase(timestamp_at(5)),
    failed_purchase(timestamp_at(200), product=2),
    failed_purchase(timestamp_at(8), region="S", city=None),
]
REJECTED = [purchase("oops"), purchase(amount=None)]
INDETERMINATE = [purchase(None)]
EXPECTED_TABLES = {
    "curated": [row.values() for row in VALID],
    "rejected": [row.values() for row in REJECTED],
    "sales_by_region": [("N", 30.0), ("S", 10.0)],
    "top_products": [(1, "Books", 3, 30.0), (2, "Books", 1, 10.0)],
    "failed_ratio": [("N", 3, 2, 0.6667), ("S", 1, 1, 1.0)],
    "failed_by_interval": [
        ("N", 1, timestamp_at(0), None),
        ("N", 1, timestamp_at(180), 1),
        ("S", 1, timestamp_at(0), None),
    ],
}


@pytest.fixture
def paths(tmp_path) -> Paths:
    rows = [*VALID, *REJECTED, *INDETERMINATE]
    lines = [
        ",".join("" if value is None else str(value) for value in row.values())
        for row in rows
    ]
    return Paths.under(
        str(tmp_path / "out"),
        parquet_input=write_parquet(tmp_path / "parquet" / "in.parquet", rows),
        csv_input=write_files(tmp_path / "csv", {"in.csv": [CSV_HEADER, *lines]}),
    )


def assert_published(spark, paths):
    for name, output_dir in paths.outputs().items():
        output_df = spark.read.parquet(output_dir)
        assert output_df.dtypes == read_output(spark, paths, name).dtypes
        assert_rows(output_df, EXPECTED_TABLES[name])


@pytest.mark.parametrize(
    ("source_format", "partitions"), [("parquet", None), ("csv", None), ("csv", 3)]
)
def test_run_writes_six_tables_and_returns_report(
    spark, paths, caplog, source_format, partitions
):
    with caplog.at_level(logging.INFO, "tillwatch"):
        report = run_batch(
            spark, Settings(paths, DEFAULT_DETECTION, partitions), source_format
        )

    assert_published(spark, paths)
    assert report.profile.row_counts == {
        "input_rows": 7,
        "valid_rows": 4,
        "rejected_rows": 2,
        "indeterminate_rows": 1,
    }
    assert list(report.profile.null_counts.values()) == [0, 0, 0, 0, 1, 0, 1, 1]
    assert [check.matches for check in report.profile.type_checks] == [True] * 8
    assert report.profile.total_amount == 40.0
    assert report.profile.status_shares == {"Success": 0.25, "Failed": 0.75}
    spike_flags_df = report.spikes.select(
        "region", "by_threshold", "by_stddev", "by_percentile"
    )
    assert tuples(spike_flags_df) == [("S", True, False, True)]
    assert report.cross_check == {
        "sample_count": 4,
        "total_double": 40.0,
        "total_check": 40.0,
        "failed_ratio": 0.75,
        "matches": True,
    }
    assert (
        "spike in region 'S': failed_ratio 1.0 (by threshold, percentile)"
        in caplog.messages
    )


def test_optional_outputs(spark, paths, tmp_path):
    paths = replace(
        paths,
        analytics_output=None,
        indeterminate_output=str(tmp_path / "out" / "undecided"),
    )
    report = run_batch(spark, Settings(paths))
    assert report.profile.total_amount == 40.0 and len(report.tables) == 4
    for name, table in report.tables.items():
        assert_rows(table, EXPECTED_TABLES[name])
    assert {entry.name for entry in (tmp_path / "out").iterdir()} == {
        "curated",
        "rejected",
        "undecided",
    }
    assert_rows(
        read_output(spark, paths, "indeterminate"),
        [row.values() for row in INDETERMINATE],
    )


def test_interval_width_is_configurable(spark, paths):
    run_batch(spark, Settings(paths, replace(DEFAULT_DETECTION, interval_minutes=1440)))
    assert_rows(
        read_output(spark, paths, "failed_by_interval"),
        [("N", 2, timestamp_at(0), None), ("S", 1, timestamp_at(0), None)],
    )


def test_rejects_invalid_settings_before_any_write(
    spark, paths, tmp_path, awkward_data
):
    invalid_cases = [
        (paths, "orc", "Unknown source format"),
        (replace(paths, parquet_input=None), "parquet", "No input path"),
        (replace(paths, csv_input=str(tmp_path / "nowhere")), "csv", "no input at"),
        (
            replace(paths, parquet_input=f"{awkward_data}/purchases_legacy.parquet"),
            "parquet",
            "incompatible",
        ),
        (
            replace(paths, curated_output=None),
            "parquet",
            "No folder is set for curated",
        ),
        (replace(paths, rejected_output=""), "csv", "No folder is set for rejected"),
        (
            replace(paths, rejected_output=f"{paths.curated_output}/"),
            "parquet",
            "curated overlaps rejected",
        ),
        (
            replace(paths, analytics_output=paths.curated_output),
            "parquet",
            "curated overlaps sales_by_region",
        ),
        (
            replace(paths, rejected_output=f"file://{tmp_path}/out/../parquet"),
            "parquet",
            "rejected overlaps the input",
        ),
        (
            replace(paths, rejected_output=f"{paths.csv_input}/bad"),
            "csv",
            "rejected overlaps the input",
        ),
        (
            replace(
                paths, csv_input=f"{tmp_path}/c*/*.csv", rejected_output=paths.csv_input
            ),
            "csv",
            "overlaps the input",
        ),
    ]
    files_before = set(tmp_path.rglob("*"))
    for invalid_paths, source_format, expected_message in invalid_cases:
        with pytest.raises((ValueError, FileNotFoundError), match=expected_message):
            run_batch(spark, Settings(invalid_paths), source_format)
    assert set(tmp_path.rglob("*")) == files_before


def test_rerun_recovers_from_crash_after_any_write(spark, paths):
    input_bytes = Path(paths.parquet_input).read_bytes()
    for crash_point in count(1):
        for output_dir in paths.outputs().values():
            write_parquet(Path(output_dir, "older.parquet"), [purchase(region="Stale")])
        with stop_after_write(crash_point) as writes:
            run_batch(spark, Settings(paths))
        if len(writes) < crash_point:
            break
        run_batch(spark, Settings(paths))
        assert_published(spark, paths)
    assert len(writes) == len(EXPECTED_TABLES)
    assert Path(paths.parquet_input).read_bytes() == input_bytes


def test_accepts_conformed_legacy_data_as_input(spark, paths, awkward_data):
    conformed_dir = (
        legacy_conform(spark, awkward_data).inputFiles()[0].rpartition("/")[0]
    )
    report = run_batch(spark, Settings(replace(paths, parquet_input=conformed_dir)))
    assert report.profile.row_counts == {
        "input_rows": 6,
        "valid_rows": 3,
        "rejected_rows": 3,
        "indeterminate_rows": 0,
    }


def test_report_type_checks_use_source_file_schema(spark, paths, awkward_data):
    report = run_batch(
        spark,
        Settings(
            replace(paths, parquet_input=f"{awkward_data}/purchases_reseller.parquet")
        ),
    )
    assert [
        check.column_name for check in report.profile.type_checks if not check.matches
    ] == ["city"]
    assert any(
        line.startswith("column city: absent (expected string)")
        for line in report.lines()
    )


def test_read_failure_leaves_previous_outputs_intact(spark, paths, tmp_path):
    run_batch(spark, Settings(paths), "csv")
    # Add a deliberately invalid gzip file to make the read fail.
    Path(paths.csv_input, "broken.csv.gz").write_bytes(b"not compressed at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_batch(spark, Settings(paths), "csv")
    assert_published(spark, paths)
    assert {entry.name for entry in (tmp_path / "out").iterdir()} == {
        "curated",
        "rejected",
        "analytics",
    }


def test_reconciliation_mismatch_fails_run_before_writing_analytics(
    spark, paths, monkeypatch
):
    read_parquet = batch.read_parquet
    monkeypatch.setattr(
        batch, "read_parquet", lambda *args: read_parquet(*args).filter("region = 'N'")
    )
    with pytest.raises(ReconciliationError, match="has 3 rows"):
        run_batch(spark, Settings(paths))
    assert not Path(paths.analytics_output).exists()


def test_run_without_valid_rows_overwrites_previous_rows_and_findings(
    spark, paths, tmp_path
):
    paths = replace(paths, findings_output=str(tmp_path / "findings"))
    run_batch(spark, Settings(paths, DEFAULT_DETECTION))
    assert ("spike_threshold", "S", 1.0) in tuples(
        read_output(spark, paths, "findings")
    )

    write_parquet(Path(paths.parquet_input), REJECTED)
    run_batch(spark, Settings(paths, DEFAULT_DETECTION))
    findings_df = read_output(spark, paths, "findings").filter(
        "finding NOT IN ('null_count', 'type_matches')"
    )
    assert tuples(findings_df) == [("grand_total", None, None)]
    assert tuples(spark.read.parquet(paths.curated_output)) == []
