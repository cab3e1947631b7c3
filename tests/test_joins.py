"""Tests for joins on null and skewed keys."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import make_edge_case_purchases, make_df, purchase
from tests.compare import assert_rows, tuples
from tillwatch.operators import joins


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 60,000 rows, a third of which have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


def test_group_aggregates_include_null_keys(spark):
    df = make_df(
        spark, [purchase(region=None), purchase(region=None), purchase()]
    ).select("region")
    assert_rows(
        joins.with_group_aggregates(df, ["region"], F.count("*")),
        [(None, 2), (None, 2), ("N", 1)],
    )


def test_group_aggregates_split_skewed_key_across_tasks(configure, skewed):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    joined = joins.with_group_aggregates(skewed, ["key"], F.count("*").alias("rows"))
    result = joined.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert len(result) == 60_000 and result.rows.max() == 20_000
    assert result.task.value_counts().max() < 5000


def test_skewed_keys_must_meet_absolute_and_relative_thresholds(skewed, monkeypatch):
    assert [df.count() for df in joins.split_skewed_keys(skewed, ["key"])] == [
        40_000,
        20_000,
    ]
    assert joins.split_skewed_keys(skewed.limit(9000), ["key"])[1].isEmpty()
    monkeypatch.setattr(joins, "HASH_BINS", 3)
    assert joins.split_skewed_keys(skewed, ["key"])[1].isEmpty()


def test_salted_join_distributes_duplicate_rows_without_aqe(spark, configure, skewed):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.sql.shuffle.partitions": "64"})
    duplicates_df = skewed.select("key").union(
        spark.range(80_000, numPartitions=32).select(F.lit(0))
    )
    joined = joins.salted_join(duplicates_df, spark.range(60_000).toDF("key"), ["key"])
    partition_sizes = [
        row_count
        for _, row_count in tuples(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 140_000 and max(partition_sizes) < 25_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_null_safe_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "CROWDED_ROWS", 5)
    df = make_df(spark, make_edge_case_purchases(300, seed=2)).repartition(7)
    lookup = spark.createDataFrame(
        pa.table(
            {
                "user_id": pa.array([7, 7, None, 3, 99], pa.int32()),
                "note": list("abcde"),
            }
        )
    )
    expected = tuples(joins.null_safe_join(df, lookup, ["user_id"], how))
    assert_rows(joins.salted_join(df, lookup, ["user_id"], how), expected)
