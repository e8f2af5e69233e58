"""Shared building blocks of the query plans: tables, staging state, the clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqmart.operators import marts, staging
from aqmart.sources.tables import Tables


class Context:
    """The input tables of one folder and the states derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.t = Tables(spark, folder)

    def raw(self) -> DataFrame:
        """Staging readings: every delivery merged on (sensor_id, period_from)."""
        return staging.raw_upsert(self.t.reading_deliveries)

    def fact(self) -> DataFrame:
        return marts.fact_measurement(self.raw(), self.t.sensors)

    def ledger(self) -> DataFrame:
        return staging.run_ledger_state(self.t.fetch_runs)

    def latest_run(self) -> DataFrame:
        return staging.latest_successful_run(self.ledger())

    def clock(self) -> dt.datetime:
        """The run clock: the newest fetch time recorded in the run ledger.

        Using the data's own clock keeps every result reproducible.
        """
        row = self.t.fetch_runs.agg(F.unix_micros(F.max("fetched_at")).alias("us")).first()
        micros = row["us"] if row is not None and row["us"] is not None else 0
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)

    def today(self) -> dt.date:
        return self.clock().date()
