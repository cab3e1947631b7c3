"""Tests for the shared working directory and size-based broadcast joins."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tillwatch import workspace
from tillwatch.operators import joins
from tillwatch.queries.catalog import CATALOG


def make_mock_session(master: str, conf: dict) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_run_folders_are_unique_and_use_configured_checkpoint_dir():
    spark = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (workspace.new_run_folder(spark, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/job-") and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_mock_session(master, {}))


def test_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(workspace.shared_folder(make_mock_session("local[2]", {}))).parent
        == tmp_path
    )


@pytest.mark.parametrize(
    ("rows", "width", "is_broadcast"),
    [(0, 1, True), (10, 10, True), (1, 2000, False), (100, 0, False)],
)
def test_broadcast_depends_on_measured_size_in_bytes(
    spark, configure, monkeypatch, capsys, rows, width, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 1000)
    lookup_df = spark.range(rows).withColumn("text", F.lit("x" * width))
    spark.range(5).join(workspace.broadcast_if_small(lookup_df), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize(
    "name",
    [
        "amount_outliers",
        "peak_failure_window",
        "status_upsert",
        "csv_parquet_reconcile",
        "episode_causes",
        "missing_label_repair",
        "failed_retry_recovery",
        "settlement_outcomes",
        "daily_close_run",
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, configure, monkeypatch, awkward_data, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "CROWDED_ROWS", 2)
    assert_matches_sql(
        CATALOG[name].run(spark, awkward_data), CATALOG[name].sql, awkward_data
    )
