"""The fact and daily tables are replaced together, and stay readable meanwhile. All rows are made up."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal as D

import pytest

from aqmart import jobs
from aqmart.operators import marts
from aqmart.warehouse import PUBLISHED, Warehouse, utc_day
from tests import fixtures as fx
from tests.conftest import assert_same_rows

NOW = fx.ts("2026-03-02 00:00")
MORE = [("5021", "2026-01-09 08:00", D("7"), False)]


def stage(spark, wh, *more):
    """Store the usual readings, and more if given, as staging has them."""
    log = fx.deliveries(spark)
    for rows in more:
        log = log.union(fx.deliveries(spark, rows, "late", "2026-01-10 00:00"))
    raw = jobs.staging.raw_upsert(log).withColumn("day", utc_day("period_from"))
    wh.write(raw, "raw_readings")


@pytest.fixture
def wh(spark):
    found = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for name in ("sites", "sensors", "pollutants", "limit_rules"):
        found.write(getattr(fx, name)(spark), name)
    stage(spark, found)
    return found


def stored(wh):
    return {name: wh.read(name).collect() for name in PUBLISHED}


def test_failed_refresh_keeps_both_tables(spark, wh, monkeypatch):
    jobs.transform_marts(wh, NOW, NOW.date())
    before = stored(wh)
    stage(spark, wh, MORE)

    def broken(fact, sites, now):
        # Fails on the workers, after the new fact table is complete.
        return whole(fact, sites, now).selectExpr("*", "raise_error('storage is away') AS x").drop("min_value").withColumnRenamed("x", "min_value")

    whole = marts.daily_stats
    monkeypatch.setattr(marts, "daily_stats", broken)
    for _ in range(2):
        with pytest.raises(Exception, match="storage is away"):
            jobs.transform_marts(wh, NOW, NOW.date())
        for name in PUBLISHED:
            assert_same_rows(wh.read(name).collect(), before[name])

    monkeypatch.undo()
    jobs.transform_marts(wh, NOW, NOW.date())
    assert {name: len(rows) for name, rows in stored(wh).items()} == {name: len(rows) + 1 for name, rows in before.items()}


def test_running_queries_keep_their_version_and_two_versions_are_stored(spark, wh):
    jobs.transform_marts(wh, NOW, NOW.date())
    running = wh.read("fact_measurement")
    rows = running.count()
    stage(spark, wh, MORE)
    jobs.transform_marts(wh, NOW, NOW.date())
    assert running.count() == rows and wh.read("fact_measurement").count() == rows + 1

    for _ in range(3):
        jobs.transform_marts(wh, NOW, NOW.date())
    assert wh.current_version() == 5 and wh.read("mart_versions").count() == 2
    holding = [folder for folder, below, _ in os.walk(wh.root) if "fact_measurement" in below]
    assert len(holding) == 2


def test_catalog_views_follow_the_version_in_use(spark, wh):
    spark.sql("CREATE DATABASE IF NOT EXISTS air LOCATION '%s'" % tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for more in ([], [MORE]):
        stage(spark, wh, *more)
        jobs.transform_marts(wh, NOW, NOW.date(), database="air")
        for name in PUBLISHED:
            assert_same_rows(spark.table(f"air.{name}").collect(), wh.read(name).collect())


def test_reset_empties_the_version_in_use(wh):
    jobs.transform_marts(wh, NOW, NOW.date())
    for name in PUBLISHED:
        wh.create_empty(name)
    assert stored(wh) == {name: [] for name in PUBLISHED}
