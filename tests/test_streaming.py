"""Tests that streaming jobs produce the same outputs regardless of micro-batch boundaries and restarts."""

import os
import shutil
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    FEED_ARROW_SCHEMA,
    timestamp_at,
    failed_purchase,
    feed_message,
    purchase,
    write_parquet,
)
from tests.compare import assert_rows, tuples
from tillwatch.sources import versioned
from tillwatch.sources.readers import stream_feed
from tillwatch.streaming.metrics import (
    HourlyFailuresStream,
    SpikeAlertStream,
    TopProductsStream,
)
from tillwatch.streaming.timeouts import PendingTimeoutStream


class FileStreamSource:
    """A test source that writes feed messages to Parquet files and streams them in order, one per micro-batch."""

    def __init__(self, spark, directory):
        self._spark = spark
        self._folder = directory
        self._arrivals = count(1)

    def deliver(self, messages):
        seq_num = next(self._arrivals)
        os.utime(
            write_parquet(
                self._folder / f"{seq_num}.parquet", messages, FEED_ARROW_SCHEMA
            ),
            (seq_num, seq_num),
        )

    def stream(self):
        return stream_feed(self._spark, str(self._folder), max_files=1)


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture(scope="module")
def messages(awkward_data) -> list[dict]:
    return pq.read_table(f"{awkward_data}/purchase_feed.parquet").to_pylist()


def test_hourly_window_closes_exactly_two_hours_after_window_end(
    spark, inbox, tmp_path
):
    arrivals = [timestamp_at(-5), timestamp_at(180, microseconds=-1), timestamp_at(180)]
    inbox.deliver(
        [
            feed_message(i, arrival, failed_purchase(timestamp_at(59)))
            for i, arrival in enumerate(arrivals)
        ]
    )
    assert tuples(
        HourlyFailuresStream(spark, str(tmp_path / "job")).catch_up(inbox.stream())
    ) == [("N", timestamp_at(0), 2, 1)]


def test_alert_is_retracted_when_late_successes_lower_failure_ratio(
    spark, inbox, tmp_path
):
    job = SpikeAlertStream(spark, str(tmp_path / "job"))
    inbox.deliver(
        [
            feed_message(i, timestamp_at(21), failed_purchase(timestamp_at(20)))
            for i in range(5)
        ]
    )
    assert_rows(
        job.catch_up(inbox.stream()),
        [("N", timestamp_at(start), 5, 5, 1.0) for start in (-30, -15, 0, 15)],
    )
    inbox.deliver(
        [feed_message(5, timestamp_at(days=20), purchase(time=timestamp_at(15)))]
    )
    assert tuples(job.catch_up(inbox.stream())) == []


def test_product_reenters_ranking_with_cumulative_total(spark, inbox, tmp_path):
    job = TopProductsStream(spark, str(tmp_path / "job"), limit=1)
    ids = count()
    for products, expected_top in [
        ([1], (1, 1)),
        ([2, 2], (2, 2)),
        ([3], (2, 2)),
        ([1, 1], (1, 3)),
    ]:
        inbox.deliver(
            [
                feed_message(next(ids), timestamp_at(1), purchase(product=product))
                for product in products
            ]
        )
        assert tuples(
            job.catch_up(inbox.stream()).select("product_id", "units_sold")
        ) == [expected_top]


@pytest.mark.parametrize(
    ("job", "result_rows"), [(PendingTimeoutStream, 95), (TopProductsStream, 5)]
)
def test_rows_read_and_file_count_stay_bounded_with_late_data_in_every_batch(
    spark, inbox, tmp_path, monkeypatch, job, result_rows
):
    for batch_id in range(20):
        late_rows = [
            purchase("Pending", user=batch_id, product=product) for product in range(5)
        ]
        inbox.deliver(
            [
                feed_message(5 * batch_id + i, timestamp_at(days=batch_id), row)
                for i, row in enumerate(late_rows)
            ]
        )
    stream = job(spark, str(tmp_path / "job"))
    rows_read = []
    original_read = stream.tables.read
    original_write_change = stream.write_change

    def spy_read(*args):
        df = original_read(*args)
        rows_read[-1] += sum(
            pq.read_metadata(file).num_rows for file in df.inputFiles()
        )
        return df

    def spy_write_change(batch):
        rows_read.append(0)
        with patch.object(stream.tables, "read", spy_read):
            return original_write_change(batch)

    monkeypatch.setattr(stream, "write_change", spy_write_change)
    assert stream.catch_up(inbox.stream()).count() == result_rows
    assert len(rows_read) == 20 and max(rows_read[10:]) <= max(rows_read[:10])
    assert all(
        len(stream.tables.files(table)) <= 1 + versioned.SPARE_PIECES
        for table in job.schemas
    )
    assert stream.tables.obsolete_files() == []


def test_pending_timeouts_across_micro_batches(spark, inbox, tmp_path):
    job = PendingTimeoutStream(spark, str(tmp_path / "job"))
    ids = count()

    def ingest_and_get_timeouts(received_at, status_by_user):
        rows = [purchase(status, user=user) for user, status in status_by_user.items()]
        inbox.deliver([feed_message(next(ids), received_at, row) for row in rows])
        return sorted(
            tuples(job.catch_up(inbox.stream()).select("user_id", "pending_since"))
        )

    assert (
        ingest_and_get_timeouts(
            timestamp_at(0), {1: "Pending", 2: "Pending", 3: "Success"}
        )
        == []
    )
    assert ingest_and_get_timeouts(timestamp_at(60), {1: "Pending", 3: "Pending"}) == []
    assert ingest_and_get_timeouts(timestamp_at(60), {2: "Failed"}) == []
    assert tuples(job.read_open().select("user_id", "deadline")) == [
        (1, timestamp_at(60))
    ]
    assert ingest_and_get_timeouts(
        timestamp_at(60, microseconds=1), {4: "not a status"}
    ) == [(1, timestamp_at(0))]
    assert ingest_and_get_timeouts(
        timestamp_at(days=30), {1: "Pending", 2: "Pending"}
    ) == [(1, timestamp_at(0))]
    assert ingest_and_get_timeouts(timestamp_at(days=31), {1: "Success"}) == [
        (1, timestamp_at(0))
    ]
    assert tuples(job.read_open()) == []
