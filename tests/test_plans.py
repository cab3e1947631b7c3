"""Check that Spark's final physical plans scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import timestamp_at
from tillwatch.models.anomaly import rank_anomalous_hours
from tillwatch.models.forecast import forecast_hourly_load
from tillwatch.operators import joins
from tillwatch.operators.retries import retry_recovery
from tillwatch.plans import batch
from tillwatch.queries.catalog import CATALOG
from tillwatch.settings import Paths, Settings
from tillwatch.sources.dataset import Dataset

# Query name -> (expected input scans, maximum shuffles).
PLAN_BUDGETS = {
    "quality_report": (1, 1),
    "split_row_counts": (1, 1),
    "indeterminate_purchases": (1, 0),
    "sales_by_region": (1, 1),
    "grand_total": (1, 1),
    "status_share": (1, 2),
    "top_products": (1, 1),
    "failed_ratio_by_region": (1, 1),
    "failed_by_interval": (1, 3),
    "spikes_threshold": (1, 1),
    "spikes_stddev": (1, 2),
    "spikes_percentile": (1, 2),
    "sample_cross_check": (1, 0),
    "sales_rollup": (1, 2),
    "city_spike_comparison": (1, 2),
    "user_spikes_percentile": (1, 2),
    "product_failure_spikes": (1, 4),
    "interval_spikes_clipped": (1, 4),
    "top_products_by_region": (2, 5),
}


@pytest.fixture
def final_plan(spark, configure, capsys, sample_data):
    """Provide a function that runs a query and returns its final adaptive (AQE) plan, including subquery plans."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_final_plan(name: str) -> str:
        result_df = CATALOG[name].run(spark, sample_data)
        result_df.collect()
        result_df.explain()
        plan_lines, initial_plan_depth = [], None
        for line in capsys.readouterr().out.splitlines():
            depth = len(re.match(r"[ :+-]*", line)[0])
            if initial_plan_depth is None or depth < initial_plan_depth:
                initial_plan_depth = depth if "== Initial Plan ==" in line else None
                plan_lines.append(line)
        return "\n".join(plan_lines)

    return get_final_plan


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_scans_and_shuffles_stay_within_budget(final_plan, name):
    plan = final_plan(name)
    expected_scans, max_shuffles = PLAN_BUDGETS[name]
    assert plan.count("FileScan") == expected_scans
    assert plan.count("- Exchange ") <= max_shuffles
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(final_plan):
    plan = final_plan("sales_by_region")
    assert "PushedFilters: [In(transaction_status" in plan
    assert (
        "ReadSchema: struct<purchase_amount:double,region:string,transaction_status:string>"
        in plan
    )


def test_top_n_queries_apply_per_partition_limits_before_merging(final_plan):
    assert "TakeOrderedAndProject" in final_plan("top_products")
    assert re.search(
        "WindowGroupLimit .* Partial", final_plan("top_products_by_region")
    )


def test_duplicate_count_excludes_string_columns_from_shuffle_keys(final_plan):
    (shuffle_keys,) = re.findall(
        r"Exchange hashpartitioning\((.*user_id.*)\)", final_plan("repeated_purchases")
    )
    assert not re.search(
        "product_category|region|city|transaction_status", shuffle_keys
    )


class ScanCountingInput:
    """Wrap the purchases DataFrame to count input scans across both eager actions and final plans."""

    def __init__(self, spark, data_dir):
        purchases_df = Dataset(spark, data_dir).purchases()
        self._rows = purchases_df.count()
        self._read = spark.sparkContext.accumulator(0)
        rows_read = self._read
        count_row = F.udf(
            lambda: rows_read.add(1) is None, "boolean"
        ).asNondeterministic()
        self.purchases = purchases_df.filter(count_row())

    @property
    def scans(self) -> float:
        return self._read.value / self._rows


@pytest.mark.parametrize(
    ("operator", "scans"),
    [
        (retry_recovery, 2),
        (rank_anomalous_hours, 1),
        (lambda df: forecast_hourly_load(df, timestamp_at(days=3)), 1),
    ],
)
def test_eager_operators_stay_within_scan_budget_with_skewed_keys(
    spark, awkward_data, monkeypatch, operator, scans
):
    monkeypatch.setattr(joins, "CROWDED_ROWS", 5)
    source = ScanCountingInput(spark, awkward_data)
    assert operator(source.purchases).collect()
    assert 0 < source.scans <= scans


def test_batch_job_scans_input_once(spark, awkward_data, monkeypatch, tmp_path):
    source = ScanCountingInput(spark, awkward_data)
    monkeypatch.setattr(batch, "open_input", lambda *_: (source.purchases, []))
    output_dirs = (
        str(tmp_path / name)
        for name in ("curated", "rejected", "analytics", "indeterminate", "findings")
    )
    batch.run_batch(spark, Settings(Paths(awkward_data, None, *output_dirs)))
    assert source.scans == 1
