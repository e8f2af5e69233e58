"""Query plans for the writing jobs; each run writes to a fresh warehouse.

The warehouse lives below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a new subfolder per call, and every plan
returns what its job wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqmart import jobs, refresh
from aqmart.operators import marts
from aqmart.operators import quality as quality_ops
from aqmart.operators import staging
from aqmart.plans.context import Context
from aqmart.session import new_work_dir
from aqmart.warehouse import DIMENSIONS, Warehouse, utc_month


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


def store_given_dimensions(c: Context, wh: Warehouse) -> None:
    """Store the four dimensions exactly as landed."""
    for name in DIMENSIONS:
        wh.write(getattr(c.t, name), name)


def store_staging_and_marts(c: Context, wh: Warehouse) -> None:
    """Raw readings from the delivery log, then fact and daily statistics."""
    jobs.rebuild_raw(c.t, wh)
    now = c.clock()
    jobs.transform_marts(wh, now, now.date())


def seed_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return jobs.seed_dimensions(c.t, fresh_warehouse(spark, "seed"))


def ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return jobs.ingest_run(c.t, fresh_warehouse(spark, "ingest"), c.clock())


def transform_marts(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    wh = fresh_warehouse(spark, "transform")
    store_given_dimensions(c, wh)
    jobs.rebuild_raw(c.t, wh)
    now = c.clock()
    return jobs.transform_marts(wh, now, now.date())


def quality_run(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    wh = fresh_warehouse(spark, "quality")
    store_given_dimensions(c, wh)
    store_staging_and_marts(c, wh)
    return jobs.quality_run(c.t, wh, c.clock(), raise_on_failure=False)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nine checks straight from the landed tables; only the results are written."""
    c = Context(spark, folder)
    now, fact = c.clock(), c.fact()
    dimensions = {name: getattr(c.t, name) for name in DIMENSIONS}
    checks = jobs.nine_checks(dimensions, c.raw(), c.ledger(), fact, marts.daily_stats(fact, c.t.sites, now), now)
    return fresh_warehouse(spark, "quality").write(checks, "test_results")


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the nine checks failed."""
    return quality_ops.failed_check_count(quality_report(spark, folder))


def reset_layers(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    wh = fresh_warehouse(spark, "reset")
    store_given_dimensions(c, wh)
    store_staging_and_marts(c, wh)
    jobs.quality_run(c.t, wh, c.clock(), raise_on_failure=False)
    return jobs.reset_layers(wh)


def run_all(spark: SparkSession, folder: str) -> DataFrame:
    c = Context(spark, folder)
    return jobs.run_all(c.t, fresh_warehouse(spark, "run-all"), c.clock(), raise_on_failure=False)


def raw_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The merged raw table, written to staging and read back."""
    c = Context(spark, folder)
    return jobs.rebuild_raw(c.t, fresh_warehouse(spark, "raw"))


def fact_measurement(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table, written to the mart layer and read back."""
    c = Context(spark, folder)
    wh = fresh_warehouse(spark, "fact")
    return wh.write(c.fact().withColumn("month", utc_month("period_from")), "fact_measurement")


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The daily statistics table, written to the mart layer and read back."""
    c = Context(spark, folder)
    wh = fresh_warehouse(spark, "daily")
    daily = marts.daily_stats(c.fact(), c.t.sites, c.clock())
    return wh.write(daily.withColumn("month", utc_month("measure_date")), "daily_stats")


def site_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The upserted station dimension, written and read back."""
    c = Context(spark, folder)
    wh = fresh_warehouse(spark, "sites")
    return wh.write(staging.site_dimension_upsert(c.t.sites, c.t.site_updates), "sites")


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected responses, written to the quarantine table and read back."""
    from aqmart.sources import payload

    c = Context(spark, folder)
    wh = fresh_warehouse(spark, "rejects")
    rejects = payload.payload_rejects(payload.parse_responses(c.t.api_responses))
    return wh.write(rejects.withColumn("batch", F.col("run_id")), "rejects")


def hourly_rerun(spark: SparkSession, folder: str, since: dt.datetime | None = None) -> DataFrame:
    """Daily statistics that the arrivals after ``since`` changed; by default those of the last 24 hours.

    A first run loads everything that had arrived by then, a second one the rest.
    """
    c = Context(spark, folder)
    if since is None:
        newest = c.t.reading_deliveries.select("fetched_at").union(c.t.api_responses.select("fetched_at"))
        last = newest.agg(F.unix_micros(F.max("fetched_at"))).first()[0] or 0
        since = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=last, days=-1)
    wh = fresh_warehouse(spark, "rerun")
    store_given_dimensions(c, wh)
    refresh.rerun(refresh.ArrivedTables(c.t, since), wh, c.clock())
    return refresh.rerun(c.t, wh, c.clock())
