"""Staging: merging deliveries, the run ledger and dimension upserts.

Parquet tables cannot be updated in place, so staging keeps append-only logs
(deliveries, ledger events, station update batches) and derives the current
state from them with one aggregation each. Replaying any part of a log gives
the same state, which makes every load idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_KEY = ["sensor_id", "period_from"]
# Columns a later delivery of the same reading replaces, nulls included.
REVISED_COLUMNS = [
    "period_to",
    "period_interval",
    "value",
    "has_flags",
    "percent_complete",
    "fetched_at",
    "source_url",
]
RAW_COLUMNS = [
    "sensor_id",
    "period_from",
    "period_to",
    "period_interval",
    "value",
    "has_flags",
    "percent_complete",
    "run_id",
    "fetched_at",
    "source_url",
]
LIMIT_KEY = ["parameter_name", "limit_type", "averaging_period", "valid_from"]
LIMIT_COLUMNS = [
    "parameter_name",
    "limit_type",
    "limit_value",
    "unit",
    "averaging_period",
    "averaging_period_hours",
    "allowed_exceedances_per_year",
    "legal_basis",
    "valid_from",
    "valid_until",
    "notes",
]
SITE_COLUMNS = ["location_id", "location_name", "latitude", "longitude", "country_code", "timezone"]


def arrival_order() -> F.Column:
    """Order in which deliveries of one reading arrived: fetch time, position, run."""
    return F.struct("fetched_at", "result_index", "run_id")


def raw_upsert(deliveries: DataFrame, whole: bool = False) -> DataFrame:
    """One row per (sensor_id, period_from): the latest delivery's values, the first run's id.

    One aggregation on the reading key. Its map-side partial merge collapses
    repeated copies of a delivery before the shuffle, so a reading written
    many times by retries costs each reducer one row per input split rather
    than every copy. Each revised column is its own ``max_by`` over the
    arrival order, so a query that needs only some of them makes Catalyst
    drop the others and prune them from the scan. Where all are needed, ``whole``
    keeps them as one value with one arrival order, which takes less memory and
    shuffle than an order for each column. Exact repeated rows and replays of merged deliveries
    change nothing. Every sensor and run counts, whatever the sensor table
    or run status says.
    """
    order = arrival_order()
    first_run = F.min(order).getField("run_id").alias("run_id")
    if whole:
        latest = F.max_by(F.struct(*REVISED_COLUMNS), order).alias("_latest")
        merged = deliveries.groupBy(*RAW_KEY).agg(latest, first_run)
        return merged.select(*RAW_KEY, "_latest.*", "run_id").select(*RAW_COLUMNS)
    latest = [F.max_by(c, order).alias(c) for c in REVISED_COLUMNS]
    return deliveries.groupBy(*RAW_KEY).agg(*latest, first_run).select(*RAW_COLUMNS)


def first_arrivals(deliveries: DataFrame) -> DataFrame:
    """Per reading key, the delivery that brought it first (earliest in arrival order)."""
    first = F.min(
        F.struct(
            "fetched_at",
            "result_index",
            "run_id",
            "period_to",
        )
    )
    return deliveries.groupBy(*RAW_KEY).agg(first.alias("_f")).select(
        *RAW_KEY,
        F.col("_f.fetched_at").alias("first_fetched_at"),
        F.col("_f.run_id").alias("first_run_id"),
        F.col("_f.period_to").alias("first_period_to"),
    )


def _status_rank() -> F.Column:
    """Tie-break between events at the same instant: error, then success, then running."""
    status = F.col("status")
    return (
        F.when(status == "error", 3).when(status == "success", 2).when(status == "running", 1).otherwise(0)
    )


def run_ledger_state(events: DataFrame) -> DataFrame:
    """Current state of every run from its append-only status events.

    The event with the greatest ``event_at`` wins; on a tie error beats
    success beats running. Repeated events change nothing.
    """
    latest = F.max(
        F.struct(
            F.col("event_at"),
            _status_rank().alias("rank"),
            F.struct(
                "status", "fetched_at", "datetime_from", "datetime_to", "source_name", "message"
            ).alias("v"),
        )
    )
    return events.groupBy("run_id").agg(latest.alias("_e")).select(
        "run_id",
        F.col("_e.v.status").alias("status"),
        F.col("_e.v.fetched_at").alias("fetched_at"),
        F.col("_e.v.datetime_from").alias("datetime_from"),
        F.col("_e.v.datetime_to").alias("datetime_to"),
        F.col("_e.v.source_name").alias("source_name"),
        F.col("_e.v.message").alias("message"),
    )


def latest_successful_run(ledger: DataFrame) -> DataFrame:
    """The newest run whose current status is exactly 'success' (0 or 1 row)."""
    return (
        ledger.filter(F.col("status") == "success")
        .orderBy(F.desc("fetched_at"), F.desc("run_id"))
        .limit(1)
        .select("run_id", "fetched_at")
    )


def latest_run_rows(raw: DataFrame, latest_run: DataFrame) -> DataFrame:
    """Raw readings first inserted by the given run; empty if there is none.

    ``latest_run`` has at most one row, so shipping it to every task is safe.
    """
    return raw.join(F.broadcast(latest_run.select("run_id")), "run_id", "left_semi").select(
        *RAW_COLUMNS
    )


def load_summary(deliveries: DataFrame) -> DataFrame:
    """Rows received per run and sensor, and the number of sensors each run polled.

    Exact repeats from a retried write (same ``delivery_id``) count once; a
    period sent twice in one response counts twice.
    """
    # Copies of a delivery are merged map-side before the first shuffle, and
    # the per-response counts are combined map-side before the second.
    per_delivery = deliveries.groupBy("run_id", "sensor_id", "delivery_id").agg(
        F.min("period_from").alias("period_from")
    )
    per_response = per_delivery.groupBy("run_id", "sensor_id").agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.min("period_from").alias("first_period"),
        F.max("period_from").alias("last_period"),
    )
    sensors_in_run = per_response.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("sensors_in_run")
    )
    return per_response.join(sensors_in_run, "run_id").select(
        "run_id", "sensor_id", "rows_received", "first_period", "last_period", "sensors_in_run"
    )


def site_dimension_upsert(sites: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply station update batches: a listed key gets all attributes of its latest update.

    For each ``location_id`` the row with the latest ``batch_at`` wins (ties:
    greatest name, then zone). Unlisted stations stay as they are. Values are
    taken exactly as given; applying the same batches again changes nothing.
    """
    latest = F.max(
        F.struct(
            "batch_at",
            "location_name",
            "timezone",
            F.struct(*SITE_COLUMNS[1:]).alias("v"),
        )
    )
    winners = updates.groupBy("location_id").agg(latest.alias("_u")).select(
        "location_id", *[F.col(f"_u.v.{c}").alias(c) for c in SITE_COLUMNS[1:]]
    )
    kept = sites.join(winners.select("location_id"), "location_id", "left_anti")
    return kept.select(*SITE_COLUMNS).unionByName(winners.select(*SITE_COLUMNS))


def limit_rules_dedup(limit_rules: DataFrame) -> DataFrame:
    """One row per rule key (parameter, type, period, valid_from), however often seeded."""
    return limit_rules.dropDuplicates(LIMIT_KEY).select(*LIMIT_COLUMNS)
