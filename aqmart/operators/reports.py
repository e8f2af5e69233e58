"""Listings and dashboard datasets.

Listings carry a consecutive ``rank_no`` over a total order (binary text
order), so the same rows come back under any partitioning. Dashboard
figures are plain aggregations of the fact and the verdicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqmart.functions.joins import sized_broadcast
from aqmart.functions.ranking import ranked
from aqmart.functions.time import local_hour


def recent_runs(ledger: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest runs of any status, newest first."""
    top = ranked(ledger, [F.desc("fetched_at"), F.desc("run_id")], n=n)
    return top.select(
        "rank_no", "run_id", "fetched_at", "datetime_from", "datetime_to", "status", "message"
    )


def recent_daily_stats(labeled: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent labelled daily rows."""
    order = [F.desc("measure_date"), F.asc("location_name"), F.asc("parameter_name"), F.asc("location_id")]
    return ranked(labeled, order, n=n).select(
        "rank_no",
        "location_id",
        "location_name",
        "parameter_name",
        "parameter_display_name",
        "measure_date",
        "min_value",
        "max_value",
        "avg_value",
        "measurement_count",
    )


def exceedance_report(verdicts: DataFrame, n: int | None = None) -> DataFrame:
    """Verdicts newest year first, then station, pollutant, period, threshold; optionally top ``n``."""
    order = [
        F.desc("year"),
        F.asc("location_name"),
        F.asc("parameter_display_name"),
        F.asc("averaging_period"),
        F.asc("limit_value"),
        F.asc("location_id"),
        F.asc("parameter_name"),
        F.asc_nulls_first("allowed_exceedances_per_year"),
    ]
    return ranked(verdicts, order, n=n).select(
        "rank_no",
        "location_id",
        "location_name",
        "parameter_name",
        "parameter_display_name",
        "unit",
        "limit_value",
        "averaging_period",
        "year",
        "no_of_exceedances",
        "allowed_exceedances_per_year",
        "result",
    )


def sensor_listing(sensors: DataFrame) -> DataFrame:
    """All sensors by id in binary text order ('10' before '9')."""
    order = [F.asc("sensor_id"), F.asc("parameter_name"), F.asc("location_id"), F.asc("unit")]
    return ranked(sensors, order).select("rank_no", "sensor_id", "parameter_name", "location_id", "unit")


def location_listing(sites: DataFrame) -> DataFrame:
    """All stations by name as stored, then id."""
    order = [F.asc("location_name"), F.asc("location_id")]
    return ranked(sites, order).select(
        "rank_no", "location_id", "location_name", "latitude", "longitude", "country_code", "timezone"
    )


def quality_listing(report: DataFrame) -> DataFrame:
    """Check results by check name."""
    return ranked(report, [F.asc("test_name"), F.asc("test_run_at")]).select(
        "rank_no", "test_name", "status", "failed_rows", "message"
    )


def dashboard_kpis(fact: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Readings with a value, their mean, total exceedances, first and last reading time.

    The fact and the verdicts are stacked and reduced by one global
    aggregation, each side feeding only its own figures.
    """
    null = F.lit(None)
    fact_side = fact.select(
        F.col("value"),
        F.col("period_from"),
        null.cast("bigint").alias("_exceedances"),
    )
    verdict_side = verdicts.select(
        null.cast(fact.schema["value"].dataType).alias("value"),
        null.cast("timestamp").alias("period_from"),
        F.col("no_of_exceedances").cast("bigint").alias("_exceedances"),
    )
    totals = fact_side.unionByName(verdict_side).agg(
        F.count("value").alias("readings"),
        F.sum("value").alias("_sum"),
        F.sum("_exceedances").alias("total_exceedances"),
        F.min("period_from").alias("first_reading"),
        F.max("period_from").alias("last_reading"),
    )
    return totals.select(
        F.col("readings").cast("bigint"),
        F.when(F.col("readings") > 0, F.col("_sum").cast("double") / F.col("readings")).alias(
            "mean_value"
        ),
        F.col("total_exceedances").cast("bigint"),
        "first_reading",
        "last_reading",
    )


def pollutant_trend(fact: DataFrame, grain: str = "day") -> DataFrame:
    """Mean level of each pollutant per UTC day, ISO week (Monday) or month."""
    day = F.to_date("period_from")
    bucket = {
        "day": day,
        "week": F.date_trunc("week", "period_from").cast("date"),
        "month": F.trunc(day, "month"),
    }[grain]
    return (
        fact.filter(F.col("value").isNotNull())
        .groupBy("parameter_name", bucket.alias("day"))
        .agg(F.sum("value").alias("_sum"), F.count("value").alias("readings"))
        .select(
            "parameter_name",
            "day",
            (F.col("_sum").cast("double") / F.col("readings")).alias("mean_value"),
            F.col("readings").cast("bigint"),
        )
    )


def city_pollutant_means(fact: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean level per station and pollutant over the whole record."""
    means = (
        fact.filter(F.col("value").isNotNull())
        .groupBy("location_id", "parameter_name")
        .agg(F.sum("value").alias("_sum"), F.count("value").alias("readings"))
    )
    names = sized_broadcast(sites.select("location_id", "location_name"))
    return means.join(names, "location_id").select(
        "location_id",
        "location_name",
        "parameter_name",
        (F.col("_sum").cast("double") / F.col("readings")).alias("mean_value"),
        F.col("readings").cast("bigint"),
    )


def diurnal_profile(fact: DataFrame, sites: DataFrame, parameter: str = "no2") -> DataFrame:
    """Mean level of one pollutant per station and local hour of day."""
    zones = sized_broadcast(sites.select("location_id", "timezone"))
    return (
        fact.filter((F.col("parameter_name") == parameter) & F.col("value").isNotNull())
        .join(zones, "location_id")
        .groupBy("location_id", local_hour(F.col("period_from"), F.col("timezone")).alias("local_hour"))
        .agg(F.sum("value").alias("_sum"), F.count("value").alias("readings"))
        .select(
            "location_id",
            F.col("local_hour").cast("int"),
            (F.col("_sum").cast("double") / F.col("readings")).alias("mean_value"),
            F.col("readings").cast("bigint"),
        )
    )
