"""A delivery copied very often (one group of copies holding most rows) changes no result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from aqmart.operators import monitoring, staging
from aqmart.schemas import READING_DELIVERIES
from tests.conftest import assert_same_rows

T0 = dt.datetime(2026, 3, 1, 0, 0, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)
COPIES = 5000


def _row(delivery_id, run_id, sensor, index, start, value, fetched, flags=False):
    return (
        delivery_id,
        run_id,
        sensor,
        index,
        start,
        start + HOUR,
        "01:00:00",
        None if value is None else Decimal(value),
        flags,
        Decimal("100"),
        fetched,
        f"https://example.invalid/sensors/{sensor}",  # made up for the test
    )


def _deliveries(spark, copies: int):
    hot = _row(1, "run-a", "s1", 0, T0, "12.5", T0 + 2 * HOUR)
    rows = [hot] * copies + [
        # the hot reading revised by a later run, and other readings with odd values
        _row(2, "run-b", "s1", 0, T0, "13.0", T0 + 5 * HOUR),
        _row(3, "run-a", "s1", 1, T0 + HOUR, None, T0 + 2 * HOUR),
        _row(4, "run-a", "s2", 0, T0, "-1.0", T0 + 2 * HOUR, flags=True),
        _row(4, "run-a", "s2", 0, T0, "-1.0", T0 + 2 * HOUR, flags=True),
        _row(5, "run-b", "s2", 0, T0, "-1.0", T0 + 5 * HOUR, flags=True),
    ]
    return spark.createDataFrame(rows, READING_DELIVERIES).repartition(6)


def test_merge_ignores_how_often_a_delivery_was_copied(spark):
    many = _deliveries(spark, COPIES)
    once = _deliveries(spark, 1)
    merged = staging.raw_upsert(many).collect()
    assert_same_rows(merged, staging.raw_upsert(once).collect())
    by_key = {(r["sensor_id"], r["period_from"].replace(tzinfo=dt.timezone.utc)): r for r in merged}
    assert len(by_key) == 3
    hot = by_key[("s1", T0)]
    assert hot["value"] == Decimal("13.0") and hot["run_id"] == "run-a"


def test_merge_with_all_columns_keeps_one_order(spark):
    many = _deliveries(spark, COPIES)
    merged = staging.raw_upsert(many, whole=True)
    assert_same_rows(merged.collect(), staging.raw_upsert(many).collect())
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("max_by(") == 1


def test_duplicates_with_equal_and_missing_ids(spark):
    found = monitoring.duplicate_deliveries(_deliveries(spark, 30)).collect()
    assert sorted((r["kind"], r["delivery_id"], r["occurrences"]) for r in found) == [("repeated_write", 1, 30), ("repeated_write", 4, 2)]
    twice = [_row(i, "run-a", "s1", 0, T0, "1", T0) for i in (6, 6, 7, None)] + [_row(8, "run-a", "s2", 0, T0, "1", T0)]
    given = spark.createDataFrame(twice, READING_DELIVERIES)
    found = monitoring.duplicate_deliveries(given)
    assert {tuple(r)[:4] + (r["occurrences"],) for r in found.collect()} == {
        ("repeated_write", 6, "run-a", "s1", 2),
        ("repeated_in_response", None, "run-a", "s1", 3),
    }
    # Only rows whose id or period occurs twice are compared in full.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") == 2


def test_copies_count_once_in_delivery_summaries(spark):
    many = _deliveries(spark, COPIES)
    once = _deliveries(spark, 1)
    assert_same_rows(staging.load_summary(many).collect(), staging.load_summary(once).collect())
    assert_same_rows(monitoring.revision_audit(many).collect(), monitoring.revision_audit(once).collect())
    summary = {(r["run_id"], r["sensor_id"]): r["rows_received"] for r in staging.load_summary(many).collect()}
    assert summary[("run-a", "s1")] == 2 and summary[("run-a", "s2")] == 1
