"""Query plans for feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqmart.operators import monitoring
from aqmart.plans.context import Context


def revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.revision_audit(Context(spark, folder).t.reading_deliveries)


def provider_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.provider_lag_profile(Context(spark, folder).t.reading_deliveries)


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return monitoring.late_readings(c.t.reading_deliveries, c.ledger())


def stale_sensors(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return monitoring.stale_sensors(c.raw(), c.t.sensors, c.clock())


def runs_without_new_data(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return monitoring.runs_without_new_data(c.t.reading_deliveries, c.ledger())


def sensor_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.sensor_completeness(Context(spark, folder).raw())


def page_truncation(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.page_truncation(Context(spark, folder).t.reading_deliveries)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.duplicate_deliveries(Context(spark, folder).t.reading_deliveries)


def no_new_data_alerts(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return monitoring.no_new_data_alerts(c.t.reading_deliveries, c.ledger())
