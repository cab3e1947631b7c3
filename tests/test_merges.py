"""Tests that merge jobs produce the same table regardless of batching, interruptions or replays."""

from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    FEED_ARROW_SCHEMA,
    INF,
    NAN,
    timestamp_at,
    failed_purchase,
    make_df,
    feed_message,
    purchase,
)
from tests.compare import assert_matches_sql, assert_rows, run_sql, tuples
from tests.stops import stop_after_write
from tillwatch import workspace
from tillwatch.operators import joins
from tillwatch.plans import status_upsert
from tillwatch.plans.daily_close import DailyClose
from tillwatch.plans.hourly_failures import HourlyFailures
from tillwatch.plans.product_totals import ProductTotals
from tillwatch.plans.status_upsert import CuratedPurchases
from tillwatch.queries import runs
from tillwatch.queries.sql_parts import VALID_PURCHASES, VALID_FEED, finite_sum
from tillwatch.sources import versioned
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.storage import Location
from tillwatch.workspace import shared_folder

FINAL_TABLE_SQL = {
    ProductTotals: runs.INCREMENTAL_PRODUCT_MERGE_SQL,
    HourlyFailures: runs.LATE_FAILURES_BACKFILL_SQL,
    CuratedPurchases: runs.STATUS_UPSERT_SQL,
}


@pytest.mark.parametrize("job", FINAL_TABLE_SQL)
def test_restart_recovers_from_interruption_after_any_write(
    spark, awkward_data, tmp_path, job
):
    dataset = Dataset(spark, awkward_data)

    def run_job(path):
        table = job(spark, path)
        table.start_from(dataset.purchases())
        table.merge("feed", dataset.feed())
        return table.read()

    for write_limit in count(1):
        path = str(tmp_path / f"stopped-{write_limit}")
        with stop_after_write(write_limit) as writes:
            run_job(path)
        assert_matches_sql(run_job(path), FINAL_TABLE_SQL[job], awkward_data)
        if len(writes) < write_limit:
            break
    assert writes.count("write_text") == 2 <= writes.count("parquet")


def test_catch_up_resumes_from_first_uncommitted_batch(spark, awkward_data, tmp_path):
    dataset = Dataset(spark, awkward_data)
    totals = ProductTotals(spark, str(tmp_path / "totals"))
    totals.start_from(dataset.purchases())
    assert totals.catch_up(dataset.feed().filter("batch_no = 1")) == [1]
    with stop_after_write(1):
        totals.catch_up(dataset.feed())
    assert totals.catch_up(dataset.feed()) == [2, 3]
    assert totals.catch_up(dataset.feed()) == []
    assert_matches_sql(totals.read(), FINAL_TABLE_SQL[ProductTotals], awkward_data)


def test_upsert_is_independent_of_batching_order_and_replays(
    spark, awkward_data, tmp_path
):
    dataset = Dataset(spark, awkward_data)
    curated = CuratedPurchases(spark, str(tmp_path / "curated"))
    curated.start_from(dataset.purchases())
    batch_filters = [
        "batch_no = 3",
        "false",
        "message_id % 2 = 0",
        "batch_no = 1",
        "batch_no = 2",
    ]
    for condition in batch_filters:
        curated.merge(condition, dataset.feed().filter(condition))
    assert_matches_sql(curated.read(), FINAL_TABLE_SQL[CuratedPurchases], awkward_data)


def test_upsert_rules(spark, tmp_path):
    history_rows = [purchase("Pending", user=1)] * 2 + [
        purchase("Pending", user=2),
        purchase("Failed", user=2),
    ]
    history_rows += [purchase(user=None), purchase(user=9, time=timestamp_at(days=1))]
    messages = [
        feed_message(10, timestamp_at(1), purchase("Success", user=1)),
        feed_message(11, timestamp_at(1), purchase("Failed", user=1)),
        feed_message(12, timestamp_at(2), purchase("Pending", user=1)),
        feed_message(13, timestamp_at(1), purchase("Pending", user=2)),
        feed_message(14, timestamp_at(1), purchase("Pending", user=3)),
        feed_message(15, timestamp_at(1), purchase("Failed", user=None)),
        feed_message(16, timestamp_at(9), purchase("Success", -1.0, user=3)),
        feed_message(17, timestamp_at(9), purchase(None, user=3)),
    ]
    curated = CuratedPurchases(spark, str(tmp_path / "curated"))
    curated.start_from(make_df(spark, history_rows))
    unaffected_files = curated.tables.files("curated", ["2024-03-10"])
    curated.merge("feed", make_df(spark, messages, FEED_ARROW_SCHEMA))

    assert_rows(
        curated.read().select("user_id", "transaction_status", "message_id"),
        [
            (1, "Failed", 11),
            (2, "Pending", None),
            (2, "Failed", None),
            (3, "Pending", 14),
            (None, "Success", None),
            (9, "Success", None),
        ],
    )
    assert_rows(curated.read_set_aside().select("message_id"), [(15,), (16,), (17,)])
    assert unaffected_files and unaffected_files == curated.tables.files(
        "curated", ["2024-03-10"]
    )


def test_backfill_records_change_type(spark, tmp_path):
    hourly = HourlyFailures(spark, str(tmp_path / "hourly"))
    hourly.start_from(
        make_df(
            spark, [failed_purchase(timestamp_at(hours=hour)) for hour in (1, 3, 5, 7)]
        )
    )
    late_df = make_df(
        spark,
        [
            failed_purchase(timestamp_at(hours=0)),
            failed_purchase(timestamp_at(hours=3)),
        ],
    )
    assert hourly.merge("late", late_df) and not hourly.merge("late", late_df)
    assert tuples(
        hourly.read().orderBy("bucket_start").drop("region", "bucket_start")
    ) == [
        (1, None, "inserted"),
        (1, 1, "relinked"),
        (2, 1, "recounted"),
        (1, 2, "relinked"),
        (1, 1, "unchanged"),
    ]


def test_rejects_initial_history_load_after_merge(spark, tmp_path):
    curated = CuratedPurchases(spark, str(tmp_path / "curated"))
    curated.merge(
        "feed",
        make_df(
            spark, [feed_message(1, timestamp_at(1), purchase())], FEED_ARROW_SCHEMA
        ),
    )
    with pytest.raises(ValueError, match="cannot start from history"):
        curated.start_from(make_df(spark, [purchase()]))
    assert curated.read().filter(F.col("message_id") == 1).count() == 1


def load(spark, *rows):
    return make_df(
        spark,
        [
            feed_message(message_id, timestamp_at(90), row)
            for message_id, row in enumerate(rows)
        ],
        FEED_ARROW_SCHEMA,
    )


def test_rejects_batch_modified_after_merge(spark, tmp_path):
    totals = ProductTotals(spark, str(tmp_path / "totals"))
    totals.catch_up(load(spark, purchase()))
    with pytest.raises(ValueError, match="merged with 1 rows and now has 2"):
        totals.catch_up(load(spark, purchase(), purchase()))


def test_upsert_rewrites_only_affected_files_and_cleans_up(spark, tmp_path):
    curated = CuratedPurchases(spark, str(tmp_path / "curated"))
    curated.start_from(make_df(spark, [purchase(user=user) for user in range(50)]))
    history_files = set(curated.tables.files("curated"))

    curated.merge(
        "inserts", load(spark, purchase("Pending", user=70), purchase(user=71))
    )
    inserted_files = set(curated.tables.files("curated")) - history_files
    assert curated.tables.read("curated", list(inserted_files)).count() == 2
    curated.merge("settlement", load(spark, failed_purchase(user=70)))

    current_files = set(curated.tables.files("curated"))
    assert (
        history_files < current_files
        and not inserted_files & current_files
        and curated.read().count() == 52
    )
    assert (
        curated.tables.obsolete_files()
        == Location(spark, f"{shared_folder(spark)}/upsert-*").matches()
        == []
    )


def test_small_late_batches_replace_rows_once_without_rewriting_large_files(
    spark, tmp_path, monkeypatch
):
    daily_close = DailyClose(spark, str(tmp_path / "close"))
    num_users = 40_000
    daily_close.start_from(
        make_df(
            spark,
            [
                purchase("Pending", 1.0, user=user, city=None)
                for user in [0, *range(num_users)]
            ],
        )
    )
    history_files = set(daily_close.tables.files("curated"))
    daily_close.merge("first", load(spark, failed_purchase(user=0, amount=NAN)))
    daily_close.merge(
        "second",
        load(spark, failed_purchase(user=1, amount=3.0), purchase(user=0, amount=5.0)),
    )

    def assert_settled():
        df = versioned.VersionedTables.open(spark, daily_close.tables.path).read(
            "curated"
        )
        assert df.count() == num_users
        assert_rows(
            df.filter("user_id < 2").select("user_id", "purchase_amount"),
            [(0, 5.0), (1, 3.0)],
        )

    assert history_files < set(daily_close.tables.files("curated"))
    assert_settled()
    assert_rows(
        daily_close.tables.read("top_products"),
        [(1, "Books", num_users, num_users + 6.0)],
    )

    monkeypatch.setattr(versioned, "WITHDRAWN_SHARE", 0)
    daily_close.tidy()
    assert (
        daily_close.tables.read("curated", daily_close.tables.files("curated")).count()
        == num_users
    )
    assert (
        daily_close.tables.files(versioned.tombstone_table_name("curated"))
        == daily_close.tables.obsolete_files()
        == []
    )
    assert_settled()


def test_batch_too_large_to_broadcast_shuffles_only_existing_rows_of_high_volume_date(
    spark, tmp_path, monkeypatch
):
    curated = CuratedPurchases(spark, str(tmp_path / "curated"))
    today = timestamp_at(days=1)
    history_rows = [purchase("Pending", user=user) for user in range(50)]
    curated.start_from(make_df(spark, [*history_rows, purchase("Pending", time=today)]))
    shuffled_row_counts = []
    find_skewed_bins = joins._crowded_bins

    def spy_skewed_bins(df, keys):
        shuffled_row_counts.append(df.count())
        return find_skewed_bins(df, keys)

    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "_crowded_bins", spy_skewed_bins)
    curated.merge(
        "today",
        load(
            spark,
            failed_purchase(user=7),
            *(failed_purchase(today, user=user) for user in range(30)),
        ),
    )
    assert shuffled_row_counts == [1]
    assert_rows(
        curated.read().groupBy("transaction_status").count(),
        [("Pending", 49), ("Failed", 31)],
    )


def test_product_totals_append_batch_deltas_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "SPARE_PIECES", 2)
    totals = ProductTotals(spark, str(tmp_path / "totals"))
    totals.start_from(
        make_df(spark, [purchase(product=product) for product in range(50)])
    )
    row_counts = []
    for batch_name in "abcd":
        totals.merge(batch_name, load(spark, purchase(), purchase()))
        row_counts.append(totals.tables.read("totals").count())
    assert row_counts == [51, 52, 50, 51]
    assert tuples(totals.read().filter("product_id = 1")) == [(1, "Books", 9, 90.0, 1)]


def test_daily_close_retracts_non_finite_and_huge_amounts_and_drops_empty_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "SPARE_PIECES", 0)
    daily_close = DailyClose(spark, str(tmp_path / "close"))
    history_rows = [
        purchase("Pending", amount, user=user)
        for user, amount in enumerate([NAN, INF, 1e300])
    ]
    history_rows += [
        failed_purchase(user=3, region="Gone", category="Gone"),
        purchase(amount=0.25, user=9),
    ]
    daily_close.start_from(make_df(spark, history_rows))
    settlements = load(spark, *(purchase(amount=1.0, user=user) for user in range(4)))
    analytics_before = tuples(daily_close.read_analytics())

    with stop_after_write(8):
        daily_close.merge("settlements", settlements)
    assert_rows(daily_close.read_analytics(), analytics_before)
    assert daily_close.merge("settlements", settlements) and not daily_close.merge(
        "settlements", settlements
    )
    assert_rows(
        daily_close.read_analytics(),
        [
            ("sales_by_region", "N", None, None, None, None, 4.25),
            ("failed_ratio", "N", None, None, None, 5, 0.0),
            ("top_products", None, 1, "Books", None, 5, 4.25),
        ],
    )


@pytest.fixture
def curated_rows_read(spark, monkeypatch):
    """Return an accumulator that counts the rows jobs read from curated files."""
    rows_read = spark.sparkContext.accumulator(0)
    original_read = versioned.VersionedTables.read
    count_row = F.udf(lambda: rows_read.add(1) is None, "boolean").asNondeterministic()

    def spy_read(tables, table, files=None):
        df = original_read(tables, table, files)
        return df.filter(count_row()) if table == "curated" and files else df

    monkeypatch.setattr(versioned.VersionedTables, "read", spy_read)
    return rows_read


def test_region_totals_and_hourly_failures_share_scan_and_preserve_nulls_and_duplicates(
    spark, tmp_path, curated_rows_read
):
    history_rows = [failed_purchase(timestamp_at(5))] * 2 + [
        failed_purchase(timestamp_at(125), amount=1000.0),
        failed_purchase(None),
        purchase(time=timestamp_at(65)),
    ]
    history_rows += [
        failed_purchase(region=None),
        purchase(time=None, region=None, product=None, category=None),
    ]
    daily_close = DailyClose(spark, str(tmp_path / "close"))
    daily_close.start_from(make_df(spark, history_rows))

    assert_rows(
        daily_close.read_analytics(),
        [
            ("sales_by_region", "N", None, None, None, None, 1040.0),
            ("sales_by_region", None, None, None, None, None, 20.0),
            ("failed_ratio", "N", None, None, None, 5, 0.8),
            ("failed_ratio", None, None, None, None, 2, 0.0),
            ("top_products", None, 1, "Books", None, 6, 1050.0),
            ("top_products", None, None, None, None, 1, 10.0),
            ("failed_by_interval", "N", None, None, timestamp_at(0), 2, None),
            ("failed_by_interval", "N", None, None, timestamp_at(120), 1, 2.0),
            ("failed_by_interval", None, None, None, timestamp_at(0), 1, None),
        ],
    )
    assert curated_rows_read.value == 2 * len(history_rows)


def make_late_settlement_feed(spark, users_by_batch):
    """Build a feed in which each batch marks its users' purchases on two days as failed."""
    rows = [
        (batch_no, failed_purchase(timestamp_at(days=day), user=user))
        for batch_no in users_by_batch
        for user in users_by_batch[batch_no]
        for day in (0, 1)
    ]
    return make_df(
        spark,
        [
            feed_message(batch_no, timestamp_at(days=2), row, batch_no)
            for batch_no, row in rows
        ],
        FEED_ARROW_SCHEMA,
    )


@pytest.mark.parametrize("few_keys", [0, 100])
def test_catch_up_scans_existing_partitions_once_for_all_batches(
    spark, tmp_path, monkeypatch, curated_rows_read, few_keys
):
    monkeypatch.setattr(status_upsert, "FEW_KEYS", few_keys)
    users = [None, 0, *range(20_000)]
    history_rows = [
        purchase("Pending", time=time, user=user, city=None)
        for time in (timestamp_at(), timestamp_at(days=1), None)
        for user in users
    ]
    curated = CuratedPurchases(spark, str(tmp_path / "curated"))
    curated.start_from(make_df(spark, history_rows))

    assert curated.catch_up(
        make_late_settlement_feed(spark, {1: [0, 1, 1, None], 2: [0, 2]})
    ) == [1, 2]
    assert 2 * len(users) <= curated_rows_read.value < 2 * len(users) + 100
    assert_rows(
        curated.read().filter("message_id IS NOT NULL").select("user_id", "message_id"),
        [(0, 2), (1, 1), (2, 2)] * 2,
    )
    assert curated.read().count() == len(history_rows) - 2


def test_candidate_rows_and_newer_files_are_joined_before_union(
    spark, tmp_path, monkeypatch, capsys
):
    curated = CuratedPurchases(spark, str(tmp_path / "curated"))
    store_spy = Mock(wraps=status_upsert.store)
    curated.start_from(make_df(spark, [purchase(user=9)]))
    monkeypatch.setattr(status_upsert, "store", store_spy)
    curated.catch_up(make_late_settlement_feed(spark, {1: [0], 2: [1]}))

    matched_dfs = [
        df for (df, path), _ in store_spy.call_args_list if path.endswith("/challenged")
    ]
    matched_dfs[-1].explain()
    plan = capsys.readouterr().out
    assert plan.index("Union") < plan.index("BroadcastHashJoin")


def test_interrupted_catch_up_keeps_rows_visible_to_later_batches(spark, tmp_path):
    curated = CuratedPurchases(spark, str(tmp_path / "curated"))
    curated.start_from(
        make_df(spark, [purchase("Pending", user=user) for user in range(4)])
    )
    feed = make_late_settlement_feed(spark, {1: [0], 2: [1]})
    with stop_after_write(3):
        curated.catch_up(feed)
    assert Location(spark, f"{shared_folder(spark)}/shortlist-*").matches() == []

    curated.merge("unexpected", load(spark, purchase(user=2)))
    assert curated.catch_up(feed) == [1, 2]
    assert_rows(
        curated.read().select("user_id", "transaction_status"),
        [(0, "Failed"), (1, "Failed")] * 2 + [(2, "Success"), (3, "Pending")],
    )


@pytest.mark.parametrize(("copies", "measurements"), [(2, 0), (30, 1)])
def test_checks_broadcast_size_only_when_replaced_keys_have_many_rows(
    spark, tmp_path, monkeypatch, copies, measurements
):
    curated = CuratedPurchases(spark, str(tmp_path / "curated"))
    curated.start_from(
        make_df(
            spark, [purchase("Pending")] * copies + [purchase("Pending", user=None)]
        )
    )
    fits_broadcast_spy = Mock(wraps=workspace.fits_broadcast)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(status_upsert, "fits_broadcast", fits_broadcast_spy)

    curated.merge("settlement", load(spark, failed_purchase()))
    assert fits_broadcast_spy.call_count == measurements
    assert_rows(
        curated.read().select("user_id", "transaction_status"),
        [(1, "Failed"), (None, "Pending")],
    )


def test_compaction_preserves_rows_and_leaves_one_file_per_small_partition(
    spark, data_dir
):
    expected_sql = f"""
        SELECT transaction_datetime::DATE, count(*), {finite_sum("purchase_amount")}, count(DISTINCT [batch_no]), 1
        FROM ({VALID_PURCHASES} UNION ALL BY NAME {VALID_FEED}) GROUP BY 1
    """
    assert_rows(
        runs.curated_compaction(spark, data_dir).drop("bytes_after"),
        tuples(run_sql(expected_sql, data_dir)),
    )
