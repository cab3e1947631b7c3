"""Tests for consolidating sources with different schemas into one history table."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import ARROW_SCHEMAS, timestamp_at, purchase, write_parquet
from tests.compare import assert_rows
from tests.stops import stop_after_write
from tillwatch.operators.reconcile import ReconciliationError
from tillwatch.plans import consolidation
from tillwatch.plans.consolidation import ConsolidatedHistory

EXPECTED_PUBLISHED_ROWS = [("shop", timestamp_at().date(), 1, 1, 1, 10.0)]


@pytest.fixture
def history(spark, tmp_path) -> ConsolidatedHistory:
    history = ConsolidatedHistory(spark, str(tmp_path / "history"))
    history.build(
        {
            "shop": write_parquet(
                tmp_path / "shop.parquet",
                [purchase(), purchase("oops"), purchase(None)],
            )
        }
    )
    return history


def test_build_reports_and_conforms_mixed_schemas_and_replaces_history(
    history, tmp_path
):
    source_dir = tmp_path / "mixed"
    legacy_row = purchase(
        user="007", time="2024-03-08T23:30:00-05:00", amount=Decimal("0.25")
    )
    write_parquet(
        source_dir / "a.parquet", [legacy_row], ARROW_SCHEMAS["purchases_legacy"]
    )
    write_parquet(
        source_dir / "b.parquet", [purchase()], ARROW_SCHEMAS["purchases_reseller"]
    )
    ntz_data = {
        name: [value]
        for name, value in purchase(time=timestamp_at(5).replace(tzinfo=None)).items()
    }
    pq.write_table(pa.table(ntz_data), source_dir / "c.parquet")

    assert [report[2:] for report in history.build({"mixed": str(source_dir)})] == [
        (
            [],
            [],
            {
                "user_id": "string",
                "transaction_datetime": "string",
                "purchase_amount": "decimal(14,2)",
            },
        ),
        (["city"], ["sales_channel"], {}),
        ([], [], {"transaction_datetime": "timestamp_ntz"}),
    ]
    assert_rows(history.summary(), [("mixed", timestamp_at().date(), 3, 0, 0, 20.25)])


def test_rejects_incompatible_schema_before_writing(history, tmp_path):
    write_parquet(tmp_path / "new" / "a.parquet", [purchase()])
    pq.write_table(pa.table({"user_id": [1.5]}), tmp_path / "new" / "b.parquet")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="user_id is stored as double.*b.parquet"):
        history.build({"new": str(tmp_path / "new")})
    assert set(tmp_path.rglob("*")) == paths_before


def test_build_publishes_nothing_on_interruption_or_reconciliation_failure(
    history, tmp_path, monkeypatch
):
    sources = {"new": write_parquet(tmp_path / "new.parquet", [purchase()] * 2)}
    with stop_after_write(3):
        history.build(sources)
    monkeypatch.setattr(consolidation, "by_day", lambda df: df.distinct())
    with pytest.raises(ReconciliationError):
        history.build(sources)
    assert_rows(history.summary(), EXPECTED_PUBLISHED_ROWS)
