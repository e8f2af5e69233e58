"""Hourly reruns: load what arrived since the last run and refresh only what it touches.

The marts are those that the streaming jobs keep: facts per UTC day, daily statistics
per local day, and verdicts rolled up from per-day sums. A rerun replaces the partitions of the
days on which new or revised readings fall, so its cost follows the arrivals and not
the length of the record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqmart.functions.joins import sized_broadcast
from aqmart.functions.time import local_date
from aqmart.jobs import load_arrivals
from aqmart.operators import marts
from aqmart.sources.tables import Tables
from aqmart.streaming.incremental import IncrementalLoader
from aqmart.warehouse import Warehouse, day_ranges, utc_day

FIGURES = {"min": "min_value", "max": "max_value", "avg": "avg_value", "count": "measurement_count"}


def changed_statistics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily statistics that differ, each figure as ``old_`` and ``new_``; null where there was or is no row."""
    side = lambda df, name: df.select(*marts.DAILY_KEY, *(F.col(c).alias(f"{name}_{k}") for k, c in FIGURES.items()))
    same = [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in FIGURES]
    different = ~(same[0] & same[1] & same[2] & same[3])
    columns = [f"{name}_{k}" for k in FIGURES for name in ("old", "new")]
    return side(before, "old").join(side(after, "new"), marts.DAILY_KEY, "full").where(different).select(*marts.DAILY_KEY, *columns)


def local_days(wh: Warehouse, days: list[str]) -> list[dt.date]:
    """The local dates that the given UTC days reach into, in any station's zone."""
    ends = [F.lit(t - dt.timedelta(microseconds=k)) for a, b in day_ranges(days) for t, k in ((a, 0), (b, 1))]
    zones = wh.read("sites").select("timezone").distinct()
    spans = zones.select(*(local_date(t, F.col("timezone")).alias(f"d{i}") for i, t in enumerate(ends)))
    found = set()
    for row in spans.distinct().collect():  # at most one row per time zone
        for first, last in zip(row[::2], row[1::2]):
            found |= {first + dt.timedelta(days=k) for k in range((last - first).days + 1)}
    return sorted(found)


class MartRefresher(IncrementalLoader):
    """Builds the marts once, then replaces what a load touched."""

    def __init__(self, tables: Tables, wh: Warehouse, now: dt.datetime):
        super().__init__(tables, wh, now, keep_daily=True, keep_verdicts=True)

    def build(self) -> None:
        wh = self.wh
        fact = marts.fact_measurement(wh.read("raw_readings"), wh.read("sensors"))
        fact = wh.write(fact.withColumn("day", utc_day("period_from")), "fact_by_day")
        wh.write(marts.daily_stats(fact, wh.read("sites"), self.now), "daily_stats_by_day")
        self._write_day_partials(fact)
        wh.write(self._verdicts_from_partials(None), "limit_exceedances")

    def refresh(self, days: list[str]) -> DataFrame:
        """Replace the given UTC days in every mart; returns the daily statistics that changed."""
        wh = self.wh
        reached = local_days(wh, days)
        stored = lambda: wh.read("daily_stats_by_day").where(F.col("measure_date").isin(reached))
        before = stored().checkpoint()
        sums = lambda: wh.read("verdict_day_sums").where(F.col("day").isin([dt.date.fromisoformat(d) for d in days]))
        station_years = sums().select("location_id", "year").distinct().checkpoint()

        touched = wh.spark.createDataFrame([(d,) for d in days], "day string")
        fact = marts.fact_measurement(wh.read_readings(day_ranges(days)), wh.read("sensors"))
        wh.write(fact.withColumn("day", utc_day("period_from")), "fact_by_day", only_touched=True, touched=touched)

        # A local day takes its readings from its UTC day and the ones beside it.
        around = [(d + dt.timedelta(days=k)).isoformat() for d in reached for k in (-1, 0, 1)]
        near = marts.fact_measurement(wh.read_readings(day_ranges(around)), wh.read("sensors"))
        daily = marts.daily_stats(near, wh.read("sites"), self.now).where(F.col("measure_date").isin(reached))
        dates = wh.spark.createDataFrame([(d,) for d in reached], "measure_date date")
        wh.write(daily, "daily_stats_by_day", only_touched=True, touched=dates)

        self._write_day_partials(fact, days)
        station_years = station_years.union(sums().select("location_id", "year")).distinct().checkpoint()
        if not station_years.isEmpty():
            verdicts = self._verdicts_from_partials(station_years)
            wh.write(verdicts, "limit_exceedances", only_touched=True, touched=station_years)
        return changed_statistics(before, stored())


class ArrivedTables:
    """The landed tables as they were at ``until``. A run counts once all its responses are there."""

    def __init__(self, tables: Tables, until: dt.datetime):
        landed = tables.api_responses
        late = landed.where(F.col("fetched_at") > F.lit(until)).select("run_id").distinct()
        self.api_responses = landed.join(sized_broadcast(late), "run_id", "left_anti")
        self.reading_deliveries = tables.reading_deliveries.where(F.col("fetched_at") <= F.lit(until))
        self.fetch_runs = tables.fetch_runs


def rerun(tables: Tables, wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Load what arrived since the last run and bring the marts in line.

    The dimensions are those stored in the warehouse. Returns the daily statistics that
    changed; none after a first run, which builds everything.
    """
    _, days = load_arrivals(tables, wh, now)
    marts_kept = MartRefresher(tables, wh, now)
    if days is None or not wh.exists("limit_exceedances"):
        marts_kept.build()
        days = []
    if not days:
        none = wh.read("daily_stats_by_day").limit(0)
        return changed_statistics(none, none)
    return marts_kept.refresh(days)
