"""Query plans for the data-quality checks and constraint validations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqmart.operators import compliance, marts, quality, staging
from aqmart.plans.context import Context

KEYS = {
    "sites": ["location_id"],
    "pollutants": ["parameter_name"],
    "sensors": ["sensor_id"],
    "limit_rules": ["parameter_name", "limit_type", "averaging_period", "valid_from"],
    "reading_deliveries": ["delivery_id"],
    "api_responses": ["response_id"],
    "site_updates": ["location_id", "batch_at"],
}


def check_has_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Context(spark, folder).t
    return quality.check_has_rows_all(
        t.sites, t.pollutants, t.sensors, t.limit_rules, t.reading_deliveries
    )


def _latest_rows(c: Context) -> DataFrame:
    return staging.latest_run_rows(c.raw(), c.latest_run())


def check_for_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_for_duplicates(_latest_rows(Context(spark, folder)))


def concentrations_reasonable(spark: SparkSession, folder: str) -> DataFrame:
    return quality.concentrations_reasonable(_latest_rows(Context(spark, folder)))


def max_min_not_null(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return quality.max_min_not_null(marts.daily_stats(c.fact(), c.t.sites, c.clock()))


def no_of_exceedances_not_null(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    verdicts = compliance.limit_exceedances(c.fact(), c.t.limit_rules, c.t.sites, c.t.pollutants)
    return quality.no_of_exceedances_not_null(verdicts)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = Context(spark, folder).t
    return quality.key_violations({name: (getattr(t, name), key) for name, key in KEYS.items()})


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Context(spark, folder).t
    relations = [
        ("sensors.location_id", t.sensors, "location_id", t.sites, "location_id"),
        ("sensors.parameter_name", t.sensors, "parameter_name", t.pollutants, "parameter_name"),
        ("limit_rules.parameter_name", t.limit_rules, "parameter_name", t.pollutants, "parameter_name"),
        ("reading_deliveries.sensor_id", t.reading_deliveries, "sensor_id", t.sensors, "sensor_id"),
        ("reading_deliveries.run_id", t.reading_deliveries, "run_id", t.fetch_runs, "run_id"),
        ("api_responses.run_id", t.api_responses, "run_id", t.fetch_runs, "run_id"),
    ]
    return quality.orphan_rows(relations)


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = Context(spark, folder).t
    not_null = {
        "sites": (t.sites, t.sites.columns),
        "site_updates": (t.site_updates, t.site_updates.columns),
        "sensors": (t.sensors, t.sensors.columns),
        "reading_deliveries": (
            t.reading_deliveries,
            ["run_id", "sensor_id", "period_from", "period_to", "fetched_at", "source_url"],
        ),
    }
    limit_not_null = ["parameter_name", "limit_type", "limit_value", "unit", "averaging_period", "valid_from"]
    return quality.domain_violations(not_null, ["sites", "site_updates"], t.limit_rules, limit_not_null)
