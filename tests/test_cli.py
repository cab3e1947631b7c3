"""Tests for settings files and the command-line interface."""

import json
from pathlib import Path

import pytest

from tests.builders import MALFORMED_CSV_FILES, NAN, write_files
from tests.compare import assert_matches_sql
from tillwatch.cli import main
from tillwatch.queries.catalog import CATALOG
from tillwatch.settings import DEFAULT_DETECTION, DetectionSettings, Paths, Settings
from tillwatch.sources.versioned import VersionedTables


def test_example_settings_match_defaults():
    settings = Settings.from_file(
        str(Path(__file__).parents[1] / "config" / "batch.yaml")
    )
    assert settings.detection == DEFAULT_DETECTION and all(
        settings.paths.outputs().values()
    )


def test_unset_values_use_defaults():
    sections = {
        "spark": {
            "shuffle_partitions": 8,
            "input_partitions": 16,
            "spark.speculation": True,
        },
        "paths": None,
        "detection": {"percentile": 0, "spike_threshold": None},
        "window": {"failed_tx_interval_minutes": 15},
        "environment": {"belongs_to": "another tool"},
    }
    options = {"spark.sql.shuffle.partitions": "8", "spark.speculation": "True"}
    assert Settings.from_mapping(sections) == Settings(
        Paths(), DetectionSettings(0.9, 2.0, 0, 15), 16, options
    )


@pytest.mark.parametrize(
    "sections",
    [
        {"paths": {"curated": "out"}},
        {"window": {"minutes": 5}},
        {"spark": {"memory": "4g"}},
        {"spark": {"input_partitions": 0}},
        {"detection": {"percentile": 950}},
        {"detection": {"std_multiplier": NAN}},
        {"detection": {"spike_threshold": "high"}},
        {"window": {"failed_tx_interval_minutes": 0}},
    ],
)
def test_rejects_unknown_or_invalid_settings(sections):
    with pytest.raises(ValueError):
        Settings.from_mapping(sections)


def test_batch_reads_parquet_by_default(spark, awkward_data, tmp_path, capsys):
    paths = Paths.under(
        str(tmp_path), parquet_input=f"{awkward_data}/purchases.parquet"
    )
    config = tmp_path / "settings.json"
    config.write_text(json.dumps({"paths": vars(paths)}))
    main(["batch", "--config", str(config)])
    assert_matches_sql(
        spark.read.parquet(paths.curated_output),
        CATALOG["curated_purchases"].sql,
        awkward_data,
    )
    assert "lagged_failed_count" in capsys.readouterr().out

    with pytest.raises(SystemExit, match="2"):
        main(["batch", "--config", str(config), "--format", "csv"])
    assert "No input path is set" in capsys.readouterr().err


def test_merge_processes_only_new_batches(spark, awkward_data, tmp_path, capsys):
    command = ["merge", "product-totals", "--table", str(tmp_path / "totals")]
    command += [
        "--history",
        f"{awkward_data}/purchases.parquet",
        "--feed",
        f"{awkward_data}/purchase_feed.parquet",
    ]
    main(command)
    main([*command, "--export", str(tmp_path / "plain")])
    assert capsys.readouterr().out.splitlines() == [
        "merged loads: [1, 2, 3]",
        "merged loads: []",
    ]
    exported_df = spark.read.parquet(str(tmp_path / "plain"))
    assert_matches_sql(
        exported_df, CATALOG["incremental_product_merge"].sql, awkward_data
    )

    small_files = {str(file) for file in (tmp_path / "totals").rglob("*.parquet")}
    main(["compact", "--table", str(tmp_path / "totals")])
    main(["obsolete-files", "--table", str(tmp_path / "totals")])
    assert set(capsys.readouterr().out.splitlines()) == small_files


def test_consolidate_tags_rows_with_source_name(spark, awkward_data, tmp_path):
    main(
        [
            "consolidate",
            "--source",
            f"archive={awkward_data}/purchases_legacy.parquet",
            "--table",
            str(tmp_path),
        ]
    )
    curated = VersionedTables.open(spark, str(tmp_path)).read("curated")
    assert [row.source_table for row in curated.collect()] == ["archive"] * 3


def test_local_temp_dir_expands_home_directory():
    settings = Settings.from_mapping({"spark": {"local_temp_dir": "~/spill"}})
    assert settings.spark_options == {"spark.local.dir": str(Path.home() / "spill")}


def test_stream_processes_all_available_input(spark, awkward_data, tmp_path):
    output_args = [
        "--output",
        str(tmp_path / "job"),
        "--export",
        str(tmp_path / "alerts"),
    ]
    main(
        [
            "stream",
            "spike-alerts",
            "--input",
            f"{awkward_data}/purchase_feed.parquet",
            *output_args,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "alerts")),
        CATALOG["stream_spike_alerts"].sql,
        awkward_data,
    )


def test_stream_accepts_only_supported_settings(spark, awkward_data, tmp_path, capsys):
    command = [
        "stream",
        "region-metrics",
        "--input",
        f"{awkward_data}/purchase_feed.parquet",
    ]
    command += ["--output", str(tmp_path)]
    with pytest.raises(SystemExit, match="2"):
        main([*command, "--limit", "3"])
    assert "region-metrics has no setting limit" in capsys.readouterr().err
    main([*command, "--threshold", "0"])
    assert {
        region.is_spike
        for region in spark.read.parquet(str(tmp_path / "regions")).collect()
    } == {True}


def test_audit_finds_malformed_lines_in_real_files(spark, tmp_path):
    main(
        [
            "audit-csv",
            "--input",
            write_files(tmp_path / "in", MALFORMED_CSV_FILES),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    malformed = spark.read.parquet(str(tmp_path / "out" / "malformed_lines")).filter(
        "file_name LIKE '%/mixed.csv'"
    )
    assert sorted(line.line_no for line in malformed.collect()) == [
        9,
        10,
        11,
        12,
        14,
        15,
        16,
        20,
        21,
    ]
    assert spark.read.parquet(str(tmp_path / "out" / "headers")).count() == len(
        MALFORMED_CSV_FILES
    )


def test_conform_converts_legacy_schema(spark, awkward_data, tmp_path):
    main(
        [
            "conform",
            "--input",
            f"{awkward_data}/purchases_legacy.parquet",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        CATALOG["legacy_conform"].sql,
        awkward_data,
    )


def test_score_risk_succeeds_only_after_training(spark, awkward_data, tmp_path):
    model_path = str(tmp_path / "model")
    scores_path = str(tmp_path / "scores")
    score_command = [
        "score-risk",
        "--model",
        model_path,
        "--feed",
        f"{awkward_data}/purchase_feed.parquet",
        "--output",
        scores_path,
    ]
    with pytest.raises(SystemExit, match="2"):
        main(score_command)
    main(
        [
            "train-risk",
            "--input",
            f"{awkward_data}/purchases.parquet",
            "--model",
            model_path,
        ]
    )
    main(score_command)
    risk_by_region = dict(
        spark.read.parquet(scores_path)
        .groupBy("region")
        .avg("failure_probability")
        .collect()
    )
    assert risk_by_region["N"] < 0.5 < risk_by_region["Down"]


def test_conf_overrides_only_specified_session_options(spark, configure, awkward_data):
    configure({"spark.sql.shuffle.partitions": "8"})
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    main(
        [
            "--conf",
            "spark.sql.shuffle.partitions=3",
            "query",
            "grand_total",
            "--data-dir",
            awkward_data,
        ]
    )
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("spark.sql.session.timeZone"),
    ) == ("3", time_zone)


def test_queries_are_listed_shown_and_written(spark, awkward_data, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        CATALOG
    )
    main(["query", "status_share", "--data-dir", awkward_data])
    assert "Pending" in capsys.readouterr().out
    main(
        [
            "query",
            "status_share",
            "--data-dir",
            awkward_data,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        CATALOG["status_share"].sql,
        awkward_data,
    )
