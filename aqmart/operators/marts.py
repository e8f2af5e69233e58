"""The star schema: the measurement fact and daily statistics in local time.

Dimensions are joined with a size-checked broadcast, so the fact is never
shuffled for a join; the only shuffles are the aggregations themselves, each
with a partial aggregate before the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqmart.functions.decimals import exact_mean
from aqmart.functions.joins import sized_broadcast
from aqmart.functions.time import local_date, utc_day, utc_year

FACT_COLUMNS = [
    "sensor_id",
    "parameter_name",
    "location_id",
    "period_from",
    "period_to",
    "value",
    "has_flags",
    "percent_complete",
    "run_id",
]
DAILY_KEY = ["location_id", "parameter_name", "measure_date"]
DAILY_COLUMNS = DAILY_KEY + [
    "min_value",
    "max_value",
    "avg_value",
    "measurement_count",
]


def fact_measurement(raw: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every raw reading with its sensor's pollutant and station; unknown sensors drop out."""
    dim = sized_broadcast(sensors.select("sensor_id", "parameter_name", "location_id"))
    return raw.join(dim, "sensor_id").select(*FACT_COLUMNS)


def is_valid_reading() -> F.Column:
    """A value is present and the provider did not flag it (a null flag passes)."""
    return F.col("value").isNotNull() & ~F.col("has_flags").eqNullSafe(True)


def valid_readings(fact: DataFrame) -> DataFrame:
    """Fact rows usable for daily statistics; negative values and any coverage stay."""
    return fact.filter(is_valid_reading())


def with_local_date(fact: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the station's zone and the reading's local calendar date.

    Readings of stations missing from ``sites`` drop out.
    """
    zones = sized_broadcast(sites.select("location_id", "timezone"))
    return fact.join(zones, "location_id").withColumn(
        "measure_date", local_date(F.col("period_from"), F.col("timezone"))
    )


def reading_local_dates(fact: DataFrame, sites: DataFrame) -> DataFrame:
    """Each fact reading's calendar date in its station's IANA zone."""
    return with_local_date(fact, sites).select("sensor_id", "period_from", "timezone", "measure_date")


def calendar_buckets(fact: DataFrame) -> DataFrame:
    """Every fact row with its UTC year and UTC day, nulls and flagged rows included."""
    return fact.select(
        "location_id",
        "parameter_name",
        "sensor_id",
        "period_from",
        "value",
        utc_year(F.col("period_from")).alias("year"),
        utc_day(F.col("period_from")).alias("day"),
    )


def _daily_aggregate(readings: DataFrame) -> DataFrame:
    return (
        readings.groupBy(*DAILY_KEY)
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("_sum"),
            F.count("value").alias("measurement_count"),
        )
        .withColumn("avg_value", exact_mean("_sum", "measurement_count"))
        .select(*DAILY_COLUMNS)
    )


def daily_stats(fact: DataFrame, sites: DataFrame, now: dt.datetime) -> DataFrame:
    """Min, max, exact mean and count of valid readings per station, pollutant and local day."""
    daily = _daily_aggregate(with_local_date(valid_readings(fact), sites))
    return daily.withColumn("computed_at", F.lit(now).cast("timestamp"))


def daily_stats_labeled(daily: DataFrame, sites: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Daily statistics with station name, pollutant display name and unit."""
    names = sized_broadcast(sites.select("location_id", "location_name"))
    labels = sized_broadcast(
        pollutants.select(
            "parameter_name",
            F.col("display_name").alias("parameter_display_name"),
            F.col("default_unit").alias("unit"),
        )
    )
    return (
        daily.join(names, "location_id")
        .join(labels, "parameter_name")
        .select(
            "location_id",
            "location_name",
            "parameter_name",
            "parameter_display_name",
            "unit",
            "measure_date",
            "min_value",
            "max_value",
            "avg_value",
            "measurement_count",
        )
    )


def mart_summary(fact: DataFrame, daily: DataFrame, today: dt.date) -> DataFrame:
    """Fact row count and the summed measurement count of today's daily rows (null if none).

    Both totals come from one global aggregation over the two inputs stacked,
    each contributing only to its own total.
    """
    fact_side = fact.select(F.lit(1).alias("_fact"), F.lit(None).cast("bigint").alias("_today"))
    daily_side = daily.filter(F.col("measure_date") == F.lit(today)).select(
        F.lit(0).alias("_fact"), F.col("measurement_count").cast("bigint").alias("_today")
    )
    return fact_side.unionByName(daily_side).agg(
        F.sum("_fact").cast("bigint").alias("fact_rows"),
        F.sum("_today").cast("bigint").alias("today_measurements"),
    ).select(F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"), "today_measurements")


def daily_extreme_times(fact: DataFrame, sites: DataFrame) -> DataFrame:
    """When each daily minimum and maximum first occurred, per station, pollutant and local day."""
    readings = with_local_date(valid_readings(fact), sites).withColumn(
        "_t", F.unix_micros("period_from")
    )
    lowest = F.min(F.struct(F.col("value"), F.col("_t")))
    # Earliest time among the maxima: the greatest value, then the smallest time.
    highest = F.max(F.struct(F.col("value"), (-F.col("_t")).alias("_neg_t")))
    return readings.groupBy(*DAILY_KEY).agg(lowest.alias("_lo"), highest.alias("_hi")).select(
        *DAILY_KEY,
        F.col("_lo.value").alias("min_value"),
        F.timestamp_micros(F.col("_lo._t")).alias("min_at"),
        F.col("_hi.value").alias("max_value"),
        F.timestamp_micros(-F.col("_hi._neg_t")).alias("max_at"),
    )


def coverage_filtered_daily_stats(
    fact: DataFrame, sites: DataFrame, min_coverage: float = 75, min_readings: int = 18
) -> DataFrame:
    """Daily statistics over valid readings with enough coverage, flagging thin days."""
    covered = valid_readings(fact).filter(F.col("percent_complete") >= F.lit(min_coverage))
    daily = _daily_aggregate(with_local_date(covered, sites))
    return daily.withColumn("sufficient", F.col("measurement_count") >= F.lit(min_readings))


def date_dimension(local_dates: DataFrame) -> DataFrame:
    """One row per calendar date from the first to the last local measurement date.

    The span is a count of days (thousands at most), so generating it from a
    single range row is bounded whatever the number of readings.
    """
    bounds = local_dates.agg(F.min("measure_date").alias("lo"), F.max("measure_date").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("calendar_date")
    )
    d = F.col("calendar_date")
    iso_dow = ((F.dayofweek(d) + 5) % 7) + 1
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("iso_week"),
        iso_dow.alias("day_of_week"),
        (iso_dow >= 6).alias("is_weekend"),
    )
