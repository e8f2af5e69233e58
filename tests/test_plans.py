"""Physical plan shape: dimension joins broadcast, no Python in the marts, pruned scans,
and copies of a delivery merged before they are shuffled."""

from __future__ import annotations

import contextlib
import io

import pytest

from aqmart.plans import compliance, marts, monitoring, staging
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_verdicts_broadcast_dimensions_and_stay_in_the_jvm(spark):
    plan = _plan(compliance.limit_exceedances(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_daily_stats_scan_reads_only_needed_columns(spark):
    df = marts.daily_stats(spark, data_dir("sf0.01"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "delivery_id" not in line]
    deliveries_scan = [line for line in scan if "result_index" in line][0]
    assert "source_url" not in deliveries_scan and "period_interval" not in deliveries_scan


@pytest.mark.parametrize(
    "query",
    [
        staging.raw_upsert,
        staging.load_summary,
        monitoring.revision_audit,
        monitoring.runs_without_new_data,
        monitoring.page_truncation,
    ],
)
def test_delivery_aggregations_combine_before_shuffling(spark, query):
    # Rows sharing a delivery id are copies, and one delivery may be copied
    # very often, so the shuffle nearest the delivery scan must be fed by a
    # map-side partial aggregate rather than by the raw rows.
    lines = _plan(query(spark, data_dir("sf0.01"))).splitlines()
    scan = max(i for i, line in enumerate(lines) if "FileScan" in line and "reading_deliveries" in line)
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and i < scan]
    nearest = max(exchanges)
    between = lines[nearest + 1 : scan]
    assert any("partial_" in line or "Aggregate(keys=" in line and "functions=[]" in line for line in between)
