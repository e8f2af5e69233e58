"""Batch jobs: touched-partition ingest, idempotent reruns, reset."""

from __future__ import annotations

import os
import tempfile

from aqmart import jobs
from aqmart.plans.context import Context
from aqmart.warehouse import Warehouse
from tests.conftest import assert_same_rows, data_dir


def _files(path: str) -> dict[str, set[str]]:
    found = {}
    for folder, _, names in os.walk(path):
        parquet = {n for n in names if n.endswith(".parquet")}
        if parquet:
            found[os.path.basename(folder)] = parquet
    return found


def test_ingest_rewrites_only_touched_days(spark):
    c = Context(spark, data_dir("sf0.01"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    now = c.clock()

    existing = Warehouse(spark, os.path.join(work, "existing"))
    jobs.rebuild_raw(c.t, existing)
    before = _files(existing.path("raw_readings"))
    jobs.ingest_run(c.t, existing, now)
    after = _files(existing.path("raw_readings"))

    landed_days = {
        f"day={r['d']}"
        for r in existing.read("landing_log")
        .selectExpr("date_format(period_from, 'yyyy-MM-dd') AS d")
        .distinct()
        .collect()
    }
    assert landed_days and landed_days != set(before)
    for day, names in before.items():
        if day in landed_days:
            assert after[day] != names
        else:
            assert after[day] == names

    fresh = Warehouse(spark, os.path.join(work, "fresh"))
    jobs.ingest_run(c.t, fresh, now)
    assert_same_rows(existing.read("raw_readings").collect(), fresh.read("raw_readings").collect())


def test_rerunning_jobs_changes_nothing(spark):
    c = Context(spark, data_dir("sf0.01"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    now = c.clock()
    first_seed = sorted(jobs.seed_dimensions(c.t, wh).collect())
    assert sorted(jobs.seed_dimensions(c.t, wh).collect()) == first_seed
    jobs.ingest_run(c.t, wh, now)
    raw_once = wh.read("raw_readings").collect()
    landed_once = wh.read("landing_log").count()
    outcomes = sorted(jobs.ingest_run(c.t, wh, now).collect())
    assert wh.read("landing_log").count() == landed_once
    assert_same_rows(wh.read("raw_readings").collect(), raw_once)
    assert outcomes == []  # nothing arrived in between


def test_reset_keeps_only_dimensions(spark):
    c = Context(spark, data_dir("sf0.01"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    now = c.clock()
    jobs.run_all(c.t, wh, now, raise_on_failure=False)
    counts = {r.table_name: r.row_count for r in jobs.reset_layers(wh).collect()}
    for name in ("raw_readings", "landing_log", "run_ledger", "fact_measurement", "daily_stats", "test_results"):
        assert counts[name] == 0
    for name in ("sites", "sensors", "pollutants", "limit_rules"):
        assert counts[name] > 0


def test_touched_partition_without_rows_left_is_emptied(spark):
    import datetime as dt
    from decimal import Decimal

    from pyspark.sql import functions as F

    from aqmart.schemas import RAW_READINGS
    from aqmart.warehouse import utc_day

    def reading(sensor, day):
        start = dt.datetime(2026, 3, day, 5, tzinfo=dt.timezone.utc)
        return (sensor, start, start + dt.timedelta(hours=1), "01:00:00", Decimal("1.5"), False,
                Decimal("100"), "run-a", start + dt.timedelta(hours=2), None)

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = spark.createDataFrame([reading("s1", 1), reading("s1", 2), reading("s2", 3)], RAW_READINGS)
    wh.write(first.withColumn("day", utc_day("period_from")), "raw_readings")

    # Days 2 and 3 are rebuilt; day 2 has no reading left, day 3 keeps one.
    second = spark.createDataFrame([reading("s3", 3)], RAW_READINGS)
    touched = spark.createDataFrame([("2026-03-02",), ("2026-03-03",)], "day string")
    wh.write(second.withColumn("day", utc_day("period_from")), "raw_readings", only_touched=True, touched=touched)

    left = sorted((r["sensor_id"], r["period_from"].day) for r in wh.read("raw_readings").collect())
    assert left == [("s1", 1), ("s3", 3)]
    assert wh.read_stored("raw_readings").filter(F.col("sensor_id").isNull()).count() == 0


def test_second_ingest_loads_only_what_arrived_since(spark):
    from types import SimpleNamespace

    from aqmart import schemas
    from tests import fixtures as fx

    def response(number, run, day, status=200):
        # Made up: one reading per response.
        body = (
            f'{{"results":[{{"value":{number},"period":{{"interval":"01:00:00","datetimeFrom":{{"utc":"2026-02-{day:02d}T05:00:00Z"}},'
            f'"datetimeTo":{{"utc":"2026-02-{day:02d}T06:00:00Z"}}}}}}]}}'
        )
        at = fx.ts("2026-03-01 00:00")
        return (9 * 10**18 + number, run, "5013", at, at, at, "u", status, body)

    def tables(responses, deliveries):
        return SimpleNamespace(
            api_responses=spark.createDataFrame(responses, schemas.API_RESPONSES).coalesce(1).checkpoint(),
            reading_deliveries=deliveries.coalesce(1).checkpoint(),
            fetch_runs=spark.createDataFrame([], schemas.FETCH_RUNS),
        )

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    days = lambda: {str(r.period_from)[:10] for r in wh.read("raw_readings").collect()}
    old = fx.deliveries(spark, [("5021", "2026-01-05 08:00", None, None)])
    landed = [response(1, "a", 1), response(2, "b", 2)]
    assert jobs.ingest_run(tables(landed, old), wh, fx.ts("2026-03-02 00:00")).count() == 2
    assert days() == {"2026-01-05", "2026-02-01", "2026-02-02"}

    # Run b gets a failed response, run c is new, and a collector delivers another day.
    late = old.union(fx.deliveries(spark, [("5021", "2026-01-09 08:00", None, None)], "late", "2026-01-10 00:00"))
    landed += [response(3, "b", 3, status=500), response(4, "c", 4)]
    outcomes = jobs.ingest_run(tables(landed, late), wh, fx.ts("2026-03-03 00:00")).collect()
    assert {(r.run_id, r.status) for r in outcomes} == {("b", "error"), ("c", "success")}
    assert days() == {"2026-01-05", "2026-01-09", "2026-02-01", "2026-02-04"}


def test_failed_seeding_is_recorded_and_gate_raises_after_storing(spark):
    import pytest

    c = Context(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))

    class Changed:
        """The landed tables without pollutants, or without access to the station updates."""

        def __init__(self, broken):
            self.broken = broken

        def __getattr__(self, name):
            if name == "site_updates" and self.broken:
                raise OSError("storage is away")
            return c.t.pollutants.limit(0) if name == "pollutants" else getattr(c.t, name)

    with pytest.raises(jobs.QualityGateFailed):
        jobs.run_all(Changed(broken=False), wh, c.clock())
    assert wh.read("test_results").count() == 9

    with pytest.raises(OSError):
        jobs.run_all(Changed(broken=True), wh, c.clock())
    assert wh.read("run_ledger").filter("message = 'OSError: storage is away'").count() == 1
