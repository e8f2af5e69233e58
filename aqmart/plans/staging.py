"""Query plans for staging: merged readings, the run ledger, dimension upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqmart.operators import staging
from aqmart.plans.context import Context


def raw_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).raw()


def run_ledger_state(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).ledger()


def latest_successful_run(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).latest_run()


def latest_run_rows(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return staging.latest_run_rows(c.raw(), c.latest_run())


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return staging.load_summary(Context(spark, folder).t.reading_deliveries)


def site_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return staging.site_dimension_upsert(c.t.sites, c.t.site_updates)


def limit_rules_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return staging.limit_rules_dedup(Context(spark, folder).t.limit_rules)
