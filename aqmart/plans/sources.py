"""Query plans for request planning and response parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqmart.operators.monitoring import sensor_intervals, uncovered_stretches
from aqmart.plans.context import Context
from aqmart.sources import payload, requests


def fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return requests.fetch_plan(c.t.sensors, c.clock())


def backfill_fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return requests.backfill_fetch_plan(c.t.sensors, sensor_intervals(c.raw()), c.clock())


def gap_refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """One request window per stretch that a sensor's readings leave open."""
    c = Context(spark, folder)
    return uncovered_stretches(c.raw(), c.t.sensors)


def flatten_payload(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return payload.flatten_payload(payload.parse_responses(c.t.api_responses))
