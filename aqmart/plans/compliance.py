"""Query plans for legal-limit compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqmart.operators import compliance
from aqmart.plans.context import Context


def limit_lookup(spark: SparkSession, folder: str, period: str = compliance.HOURLY) -> DataFrame:
    c = Context(spark, folder)
    return compliance.limit_lookup(c.fact(), c.t.limit_rules, period)


def hourly_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return compliance.hourly_exceedances(c.fact(), c.t.limit_rules)


def daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    return compliance.daily_mean(Context(spark, folder).fact())


def daily_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return compliance.daily_exceedances(c.fact(), c.t.limit_rules)


def annual_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return compliance.annual_exceedances(c.fact(), c.t.limit_rules)


def limit_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return compliance.limit_exceedances(c.fact(), c.t.limit_rules, c.t.sites, c.t.pollutants)


def exceedance_details(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return compliance.exceedance_details(c.fact(), c.t.limit_rules)


def ozone_8h_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return compliance.ozone_8h_exceedances(c.fact(), c.t.limit_rules)


def air_quality_index(spark: SparkSession, folder: str) -> DataFrame:
    return compliance.air_quality_index(Context(spark, folder).fact())


def dominant_pollutants(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return compliance.dominant_pollutants(c.fact(), c.t.sites)


def unreliable_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return compliance.unreliable_verdicts(c.fact(), c.t.limit_rules, c.t.sites, c.t.pollutants)
