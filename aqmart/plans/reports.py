"""Query plans for listings and dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqmart.operators import compliance, marts, reports
from aqmart.plans.context import Context
from aqmart.plans.jobs import quality_run


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recent_runs(Context(spark, folder).ledger())


def recent_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    daily = marts.daily_stats(c.fact(), c.t.sites, c.clock())
    return reports.recent_daily_stats(marts.daily_stats_labeled(daily, c.t.sites, c.t.pollutants))


def _verdicts(c: Context) -> DataFrame:
    return compliance.limit_exceedances(c.fact(), c.t.limit_rules, c.t.sites, c.t.pollutants)


def exceedance_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exceedance_report(_verdicts(Context(spark, folder)))


def sensor_listing(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sensor_listing(Context(spark, folder).t.sensors)


def location_listing(spark: SparkSession, folder: str) -> DataFrame:
    return reports.location_listing(Context(spark, folder).t.sites)


def quality_listing(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quality_listing(quality_run(spark, folder))


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return reports.dashboard_kpis(c.fact(), _verdicts(c))


def pollutant_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pollutant_trend(Context(spark, folder).fact())


def city_pollutant_means(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return reports.city_pollutant_means(c.fact(), c.t.sites)


def diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return reports.diurnal_profile(c.fact(), c.t.sites)
