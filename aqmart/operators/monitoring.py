"""Feed monitoring: revisions, provider lag, late and missing data, truncated pages.

All of these read the delivery log directly. Per-reading questions group on
the reading key ``(sensor_id, period_from)``, which spreads even the busiest
sensor over many tasks; per-sensor summaries are aggregated map-side first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqmart.functions.joins import sized_broadcast
from aqmart.functions.quantiles import lower_median
from aqmart.functions.ranking import ranked
from aqmart.functions.time import hours_between, interval_seconds
from aqmart.operators.marts import is_valid_reading
from aqmart.operators.staging import RAW_KEY, first_arrivals

LATE_AFTER_HOURS = 36


def revision_audit(deliveries: DataFrame) -> DataFrame:
    """Readings whose value, flag or coverage changed between deliveries.

    Versions are the distinct (value, has_flags, percent_complete)
    combinations of a key; nulls group together, so null differs from any
    value. Two aggregations, no per-key collections: the first merges repeated
    copies map-side before its shuffle, the second sees one row per version.
    """
    order = F.struct("fetched_at", "result_index", "run_id")
    versions = deliveries.groupBy(*RAW_KEY, "value", "has_flags", "percent_complete").agg(
        F.min(order).alias("_first"), F.max(order).alias("_last")
    )
    payload = F.struct("value", "has_flags")
    per_key = versions.groupBy(*RAW_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct(F.col("_first").alias("o"), payload.alias("p"))).alias("_a"),
        F.max(F.struct(F.col("_last").alias("o"), payload.alias("p"))).alias("_z"),
    )
    return per_key.filter(F.col("versions") > 1).select(
        *RAW_KEY,
        F.col("_a.p.value").alias("first_value"),
        F.col("_z.p.value").alias("final_value"),
        F.col("_a.p.has_flags").alias("first_flags"),
        F.col("_z.p.has_flags").alias("final_flags"),
        F.col("versions").cast("bigint"),
        F.col("_a.o.run_id").alias("first_run_id"),
        F.col("_z.o.run_id").alias("last_run_id"),
    )


def provider_lag_profile(deliveries: DataFrame) -> DataFrame:
    """Per sensor: readings, lower-median and maximum first-arrival lag, share later than 9 h.

    The median is exact and found by radix selection, so a sensor with a
    third of all readings is still spread over many tasks.
    """
    lags = first_arrivals(deliveries).select(
        "sensor_id",
        (F.unix_micros("first_fetched_at") - F.unix_micros("first_period_to")).alias("lag_us"),
    )
    summary = lags.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("lag_us").alias("_max"),
        F.count_if(F.col("lag_us") > F.lit(9 * 3_600_000_000)).alias("_late"),
    )
    medians = lower_median(lags, ["sensor_id"], "lag_us")
    hour = F.lit(3_600_000_000.0)
    return summary.join(medians, "sensor_id").select(
        "sensor_id",
        F.col("readings").cast("bigint"),
        (F.col("median").cast("double") / hour).alias("median_lag_h"),
        (F.col("_max").cast("double") / hour).alias("max_lag_h"),
        (F.col("_late") / F.col("readings")).cast("double").alias("late_share"),
    )


def late_readings(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Readings that first arrived through a backfill-length window or more than 36 h late."""
    first = first_arrivals(deliveries)
    # One row per run: shipped to the tasks instead of shuffling every reading by run.
    windows = sized_broadcast(
        ledger.select(
            F.col("run_id").alias("first_run_id"),
            hours_between(F.col("datetime_to"), F.col("datetime_from")).alias("_window_h"),
        )
    )
    lag = hours_between(F.col("first_fetched_at"), F.col("first_period_to"))
    return (
        first.join(windows, "first_run_id", "left")
        .withColumn("lag_h", lag)
        .filter((F.col("_window_h") > LATE_AFTER_HOURS) | (F.col("lag_h") > LATE_AFTER_HOURS))
        .select(*RAW_KEY, "first_fetched_at", "first_run_id", "lag_h")
    )


def stale_sensors(raw: DataFrame, sensors: DataFrame, now: dt.datetime, hours: float = 24) -> DataFrame:
    """Sensors whose newest reading ended before ``now - hours``, or that have none."""
    latest = raw.groupBy("sensor_id").agg(F.max("period_to").alias("last_period_to"))
    now_col = F.lit(now).cast("timestamp")
    cutoff_us = F.unix_micros(now_col) - F.lit(int(hours * 3_600_000_000))
    return (
        sensors.select("sensor_id", "location_id", "parameter_name")
        .join(latest, "sensor_id", "left")
        .filter(F.col("last_period_to").isNull() | (F.unix_micros("last_period_to") < cutoff_us))
        .select(
            "sensor_id",
            "location_id",
            "parameter_name",
            "last_period_to",
            hours_between(now_col, F.col("last_period_to")).alias("hours_since"),
        )
    )


def runs_without_new_data(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Successful runs that hold no reading's first arrival, with their delivery count."""
    bringing = first_arrivals(deliveries).select(F.col("first_run_id").alias("run_id")).distinct()
    row_counts = (
        deliveries.select("run_id", "delivery_id")
        .distinct()
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return (
        ledger.filter(F.col("status") == "success")
        .select("run_id", "fetched_at")
        .join(bringing, "run_id", "left_anti")
        .join(row_counts, "run_id", "left")
        .select(
            "run_id", "fetched_at", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
        )
    )


def no_new_data_alerts(deliveries: DataFrame, ledger: DataFrame, min_runs: int = 2) -> DataFrame:
    """Longest series of at least ``min_runs`` successive runs that brought no new reading.

    Runs of any status count, ordered by fetch time, then id. Runs without news are numbered
    among all runs and among themselves; the difference stays the same within a series.
    """
    bringing = first_arrivals(deliveries).select(F.col("first_run_id").alias("run_id")).distinct()
    order = [F.col("fetched_at"), F.col("run_id")]
    runs = ranked(ledger.select("run_id", "fetched_at", "status"), order, rank_col="nth")
    idle = ranked(runs.join(bringing, "run_id", "left_anti"), order, rank_col="nth_idle")
    newest = runs.agg(F.max("nth").alias("newest"))
    run = F.struct("fetched_at", "run_id")
    series = idle.groupBy((F.col("nth") - F.col("nth_idle")).alias("series")).agg(
        F.min(run).alias("first"),
        F.max(run).alias("last"),
        F.count(F.lit(1)).alias("run_count"),
        F.count_if(F.col("status") == "error").alias("error_count"),
        F.max("nth").alias("last_nth"),
    )
    # ``newest`` is a single row.
    return (
        series.filter(F.col("run_count") >= min_runs)
        .join(F.broadcast(newest), F.col("last_nth") <= F.col("newest"))
        .select(
            F.col("first.run_id").alias("first_run_id"),
            F.col("last.run_id").alias("last_run_id"),
            F.col("first.fetched_at").alias("first_fetched_at"),
            F.col("last.fetched_at").alias("last_fetched_at"),
            "run_count",
            "error_count",
            (F.col("last_nth") == F.col("newest")).alias("ongoing"),
        )
    )


def uncovered_stretches(raw: DataFrame, sensors: DataFrame) -> DataFrame:
    """Each longest stretch within a listed sensor's record that none of its readings covers.

    A reading covers the time from ``period_from`` up to ``period_to``. Readings are compared
    within their UTC day; how far earlier days reach comes from one row per sensor and day,
    so a sensor with a long record is spread over many tasks.
    """
    spans = raw.join(sized_broadcast(sensors.select("sensor_id")), "sensor_id", "left_semi").select(
        "sensor_id", "period_from", "period_to"
    )
    # Both ends of the record, in case the readings there cover no time.
    record = spans.groupBy("sensor_id").agg(F.min("period_from").alias("lo"), F.max("period_to").alias("hi"))
    ends = record.filter("lo < hi").select("sensor_id", F.explode(F.array("lo", "hi")).alias("period_from"))
    covers = (
        spans.filter("period_from < period_to")
        .unionByName(ends.withColumn("period_to", F.col("period_from")))
        .withColumn("day", F.to_date("period_from"))
    )
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    reach = (
        covers.groupBy("sensor_id", "day")
        .agg(F.max("period_to").alias("_to"))
        .select("sensor_id", "day", F.max("_to").over(before("day").partitionBy("sensor_id")).alias("_earlier"))
    )
    same_day = F.max("period_to").over(before("period_from", "period_to").partitionBy("sensor_id", "day"))
    return (
        covers.join(reach, ["sensor_id", "day"])
        .withColumn("covered_to", F.greatest("_earlier", same_day))
        .filter(F.col("covered_to") < F.col("period_from"))
        .select("sensor_id", F.col("covered_to").alias("datetime_from"), F.col("period_from").alias("datetime_to"))
    )


def sensor_intervals(raw: DataFrame) -> DataFrame:
    """Each sensor's most frequent period interval (ties: the greatest text)."""
    counts = raw.filter(F.col("period_interval").isNotNull()).groupBy(
        "sensor_id", "period_interval"
    ).agg(F.count(F.lit(1)).alias("_c"))
    return counts.groupBy("sensor_id").agg(
        F.max(F.struct(F.col("_c"), F.col("period_interval"))).alias("_m")
    ).select("sensor_id", F.col("_m.period_interval").alias("period_interval"))


def sensor_completeness(raw: DataFrame) -> DataFrame:
    """Share of a UTC day's expected periods that have a valid reading, per sensor."""
    interval = sensor_intervals(raw).select(
        "sensor_id", (F.lit(86_400) / interval_seconds(F.col("period_interval"))).alias("_expected")
    )
    daily = raw.groupBy("sensor_id", F.to_date("period_from").alias("day")).agg(
        F.count(F.lit(1)).alias("received"), F.count_if(is_valid_reading()).alias("valid")
    )
    return daily.join(interval, "sensor_id", "left").select(
        "sensor_id",
        "day",
        F.col("received").cast("bigint"),
        F.col("valid").cast("bigint"),
        (F.col("valid") / F.coalesce(F.col("_expected"), F.lit(24.0))).cast("double").alias(
            "completeness"
        ),
    )


PAGE_LIMIT = 1000


def page_truncation(deliveries: DataFrame, page_limit: int = PAGE_LIMIT) -> DataFrame:
    """Responses that returned a full page, so part of their window was never fetched."""
    # Copies of a delivery are merged map-side before the first shuffle.
    per_delivery = deliveries.groupBy("run_id", "sensor_id", "delivery_id").agg(
        F.max("period_to").alias("period_to"), F.max("fetched_at").alias("fetched_at")
    )
    return (
        per_delivery.groupBy("run_id", "sensor_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.max("period_to").alias("last_period"),
            F.max("fetched_at").alias("fetched_at"),
        )
        .filter(F.col("row_count") >= page_limit)
        .select("run_id", "sensor_id", F.col("row_count").cast("bigint"), "last_period", "fetched_at")
    )


def duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Delivery rows written twice by retried writes, and periods sent twice in one response.

    Most deliveries are neither. Two small counts, of ids and of hashed periods, tell which
    may be; only those rows are compared in full.
    """
    period = ["run_id", "sensor_id", "period_from"]
    repeated = deliveries.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
    repeated = repeated.select(F.col("delivery_id").alias("_id")).checkpoint(eager=True)
    written = deliveries.join(sized_broadcast(repeated), F.col("delivery_id").eqNullSafe(F.col("_id")), "left_semi")
    repeated_writes = (
        written.groupBy("delivery_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), *(F.first(c).alias(c) for c in period))
        .select(F.lit("repeated_write").alias("kind"), "delivery_id", *period, F.col("occurrences").cast("bigint"))
    )
    hashed = deliveries.select("*", F.xxhash64(*period).alias("_hash"))
    shared = (
        hashed.groupBy("_hash")
        .agg(F.min("delivery_id").alias("_lo"), F.max("delivery_id").alias("_hi"), F.max(F.col("delivery_id").isNull()).alias("_no_id"))
        .filter((F.col("_lo") < F.col("_hi")) | (F.col("_no_id") & F.col("_lo").isNotNull()))
        .select("_hash")
        .checkpoint(eager=True)
    )
    repeated_periods = (
        hashed.join(sized_broadcast(shared), "_hash", "left_semi")
        .select(*period, "delivery_id")
        .distinct()
        .groupBy(*period)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit("repeated_in_response").alias("kind"),
            F.lit(None).cast("bigint").alias("delivery_id"),
            *period,
            F.col("occurrences").cast("bigint"),
        )
    )
    return repeated_writes.unionByName(repeated_periods)
