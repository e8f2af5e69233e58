"""Query plans for the star schema and daily statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqmart.operators import marts
from aqmart.plans.context import Context


def fact_measurement(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).fact()


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    return marts.valid_readings(Context(spark, folder).fact())


def reading_local_dates(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return marts.reading_local_dates(c.fact(), c.t.sites)


def calendar_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return marts.calendar_buckets(Context(spark, folder).fact())


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return marts.daily_stats(c.fact(), c.t.sites, c.clock())


def daily_stats_labeled(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    daily = marts.daily_stats(c.fact(), c.t.sites, c.clock())
    return marts.daily_stats_labeled(daily, c.t.sites, c.t.pollutants)


def mart_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    fact = c.fact()
    daily = marts.daily_stats(fact, c.t.sites, c.clock())
    return marts.mart_summary(fact, daily, c.today())


def daily_extreme_times(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return marts.daily_extreme_times(c.fact(), c.t.sites)


def coverage_filtered_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return marts.coverage_filtered_daily_stats(c.fact(), c.t.sites)


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return marts.date_dimension(marts.reading_local_dates(c.fact(), c.t.sites))
