"""The batch jobs: seed, ingest, transform, check, reset, and all of them in order.

Each job reads the landed inputs (a ``Tables`` folder) and the layered tables
of a ``Warehouse``, writes its results there and returns what it wrote, read
back from storage. Jobs can be rerun: the landing log, rejects and ledger
events are written per run with dynamic partition overwrite, and every
derived table is rebuilt from the logs, never updated in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqmart import schemas
from aqmart.functions.joins import sized_broadcast
from aqmart.operators import compliance, marts, quality, staging
from aqmart.sources import payload
from aqmart.sources.requests import HttpTransport, Transport, fetch_responses
from aqmart.sources.tables import Tables
from aqmart.warehouse import DIMENSIONS, EMPTIED_BY_RESET, EMPTIED_IF_THERE, TABLES, Warehouse, in_days, utc_day, utc_month


class QualityGateFailed(RuntimeError):
    """Raised after the check results are stored when any check failed."""


class FetchFailed(RuntimeError):
    """Raised after a fetch run is recorded as ``error``; none of its readings are loaded."""


class FetchedTables:
    """A warehouse's own fetched responses, together with the collectors' tables if there are any."""

    def __init__(self, wh: Warehouse, collected: Tables | None = None):
        self.api_responses = wh.read("api_responses")
        if collected is None:
            self.reading_deliveries = wh.spark.createDataFrame([], schemas.READING_DELIVERIES)
            self.fetch_runs = wh.spark.createDataFrame([], schemas.FETCH_RUNS)
        else:
            self.api_responses = self.api_responses.unionByName(collected.api_responses)
            self.reading_deliveries = collected.reading_deliveries
            self.fetch_runs = collected.fetch_runs


def _counts(wh: Warehouse, names: list[str]) -> DataFrame:
    rows = [(name, wh.read(name).count()) for name in names]
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")


def seed_dimensions(tables: Tables, wh: Warehouse, check_zones: bool = False) -> DataFrame:
    """Apply station update batches and register limit rules once each.

    Sensors and pollutants are stored as given. With ``check_zones`` updates with an
    unknown time zone are not applied but kept in ``rejected_updates``; local dates of
    their stations could not be computed. Returns the row counts of the two tables the
    seeding changes. Rerunning gives the same tables.
    """
    updates = tables.site_updates
    if check_zones:
        known = F.coalesce(F.col("timezone").isin(quality.region_zone_names()), F.lit(False))
        wh.write(updates.filter(~known), "rejected_updates")
        updates = updates.filter(known)
    wh.write(staging.site_dimension_upsert(tables.sites, updates), "sites")
    wh.write(staging.limit_rules_dedup(tables.limit_rules), "limit_rules")
    wh.write(tables.sensors, "sensors")
    wh.write(tables.pollutants, "pollutants")
    return _counts(wh, ["sites", "limit_rules"])


def load_dimensions(records: DataFrame, wh: Warehouse) -> DataFrame:
    """Take stations and their sensors from the provider's station records.

    ``records`` has one JSON text ``record`` per station: its attributes and a list of
    ``sensors``. The records are landed as received, then both dimensions are written: what
    a record lists gets all its attributes from there, nulls included; the rest stays. Text
    is kept exactly as given. A record that cannot be read, or has no ``location_id``, changes
    nothing. Returns both dimensions side by side: every sensor with its station's
    attributes, and stations without sensors.
    """
    landed = wh.write(records, "station_records")
    stations = landed.select(F.from_json("record", schemas.STATION_RECORD).alias("r")).select("r.*").filter("location_id IS NOT NULL")
    listed = stations.select("location_id", F.inline("sensors")).filter("sensor_id IS NOT NULL")
    for name, key, found in (("sites", "location_id", stations), ("sensors", "sensor_id", listed)):
        columns = TABLES[name][3]
        found = found.select(*columns).dropDuplicates([key])
        kept = wh.read(name).join(found.select(key), key, "left_anti")
        # Read whole before the table is replaced.
        wh.write(kept.select(*columns).unionByName(found).checkpoint(eager=True), name)
    both = wh.read("sites").join(wh.read("sensors"), "location_id", "full")
    return both.select(*schemas.SITES.fieldNames(), "sensor_id", "parameter_name", "unit")


def ledger_events(tables: Tables, wh: Warehouse) -> DataFrame:
    """All run status events: the collectors' ledger plus those this warehouse recorded."""
    events = tables.fetch_runs
    if wh.exists("run_ledger"):
        events = events.unionByName(wh.read("run_ledger"))
    return events


def delivery_log(tables: Tables, wh: Warehouse, days: list[str] | None = None) -> DataFrame:
    """The collectors' deliveries plus every row this warehouse landed.

    With ``days`` (``yyyy-MM-dd``, UTC) only readings on those days, and only
    their months of the landing log are read.
    """
    log = tables.reading_deliveries
    if days is not None:
        log = log.filter(in_days("period_from", days))
    if wh.exists("landing_log"):
        landed = wh.read_landed(days)
        if wh.exists("run_ledger"):
            # A run that failed after it had landed rows takes them back.
            failed = wh.read("run_ledger").filter("status = 'error'").select("run_id").distinct()
            landed = landed.join(failed, "run_id", "left_anti")
        log = log.unionByName(landed)
    return log


def rebuild_raw(tables: Tables, wh: Warehouse, days: list[str] | None = None) -> DataFrame:
    """Rewrite the raw staging table from the delivery log.

    With ``days`` (``yyyy-MM-dd``, UTC) only those day partitions are merged
    again and replaced; every other day is kept as stored. Without, the whole
    table is rebuilt.
    """
    if days is not None and not days:
        return wh.read("raw_readings")
    raw = staging.raw_upsert(delivery_log(tables, wh, days), whole=True).withColumn("day", utc_day("period_from"))
    if days is not None:
        touched = wh.spark.createDataFrame([(d,) for d in days], "day string")
        return wh.write(raw, "raw_readings", only_touched=True, touched=touched)
    until = newest_delivery(tables)
    raw = wh.write(raw, "raw_readings")
    wh.write(until, "merged_until")
    return raw


def newest_delivery(tables: Tables) -> DataFrame:
    """When the newest of the collectors' deliveries was fetched, fixed at the time of the call."""
    return tables.reading_deliveries.agg(F.max("fetched_at").alias("fetched_at")).checkpoint(eager=True)


def _status_events(outcomes: DataFrame, ledger: DataFrame, responses: DataFrame, now: dt.datetime) -> DataFrame:
    """A closing ledger event per ingested run, carrying the run's recorded window."""
    windows = responses.groupBy("run_id").agg(
        F.min("fetched_at").alias("r_fetched_at"),
        F.min("requested_from").alias("r_from"),
        F.max("requested_to").alias("r_to"),
    )
    known = ledger.select("run_id", "fetched_at", "datetime_from", "datetime_to", "source_name")
    return (
        outcomes.join(windows, "run_id", "left")
        .join(known, "run_id", "left")
        .select(
            "run_id",
            "status",
            F.lit(now).cast("timestamp").alias("event_at"),
            F.coalesce("fetched_at", "r_fetched_at").alias("fetched_at"),
            F.coalesce("source_name", F.lit("aq-feed")).alias("source_name"),
            F.coalesce("datetime_from", "r_from").alias("datetime_from"),
            F.coalesce("datetime_to", "r_to").alias("datetime_to"),
            "message",
            F.col("run_id").alias("batch"),
        )
    )


def pending_runs(tables: Tables, wh: Warehouse) -> DataFrame:
    """Landed runs that were never loaded, or got further responses since."""
    runs = tables.api_responses.groupBy("run_id").agg(
        F.count("*").alias("responses"), F.date_format(F.min("fetched_at"), "yyyy-MM").alias("month")
    )
    if wh.exists("ingested_runs"):
        runs = runs.join(wh.read("ingested_runs"), ["run_id", "responses"], "left_anti")
    return runs.checkpoint(eager=True)


def _remember_runs(wh: Warehouse, runs: DataFrame) -> None:
    """Note the runs as loaded, keeping the others of their months."""
    known = runs.select("run_id", "responses", "month")
    if wh.exists("ingested_runs"):
        others = wh.read_stored("ingested_runs").join(runs.select("month").distinct(), "month", "left_semi")
        known = known.unionByName(others.join(runs.select("run_id"), "run_id", "left_anti"))
    wh.write(known.checkpoint(eager=True), "ingested_runs", only_touched=True)


def _days(rows: DataFrame) -> set[str]:
    """The UTC days on which readings start."""
    days = rows.filter("period_from IS NOT NULL").select(utc_day("period_from").alias("d")).distinct()
    return {r["d"] for r in days.collect()}


def ingest_run(tables: Tables, wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Load what arrived since the last ingest into staging; see ``load_arrivals``.

    Returns one row per loaded run: status, rows landed, responses polled.
    """
    return load_arrivals(tables, wh, now)[0]


def load_arrivals(tables: Tables, wh: Warehouse, now: dt.datetime) -> tuple[DataFrame, list[str] | None]:
    """Load what arrived since the last ingest into staging.

    Only landed runs with responses not loaded before are parsed. A run with any
    rejected response is recorded as ``error`` and lands nothing; rows it landed earlier
    no longer count. Other runs land every element in the landing log (one partition
    per run, so a replay replaces it), the ledger gets a closing event per run, and
    rejected responses are quarantined. The raw table is merged again only for the UTC
    days that landed readings or new deliveries of the collectors fall on (all of it on
    a first load). Returns one row per loaded run, and the days merged again
    (``yyyy-MM-dd``; None for all).
    """
    pending = pending_runs(tables, wh)
    responses = tables.api_responses.join(sized_broadcast(pending.select("run_id")), "run_id", "left_semi")
    parsed = payload.parse_responses(responses)
    outcomes = payload.run_outcomes(parsed).checkpoint(eager=True)

    first, touched = not wh.exists("raw_readings"), None
    own_rows = lambda: wh.read("landing_log").join(sized_broadcast(pending.select("run_id")), "run_id", "left_semi")
    days = _days(own_rows()) if not first and wh.exists("landing_log") else set()

    rejects = payload.payload_rejects(parsed).withColumn("batch", F.col("run_id"))
    wh.write(rejects, "rejects", only_touched=True)

    landed = payload.landed_rows(parsed, outcomes).select(
        "*", utc_month("period_from").alias("month"), F.col("run_id").alias("batch")
    )
    wh.write(landed, "landing_log", only_touched=True)

    ledger = staging.run_ledger_state(ledger_events(tables, wh))
    events = _status_events(outcomes, ledger, responses, now).checkpoint(eager=True)
    wh.write(events, "run_ledger", only_touched=True)

    if first:
        rebuild_raw(tables, wh)
    else:
        until = newest_delivery(tables)
        deliveries = tables.reading_deliveries
        if wh.exists("merged_until") and (mark := wh.read("merged_until").first()) and mark[0]:
            deliveries = deliveries.filter(F.col("fetched_at") > F.lit(mark[0]))
        touched = sorted(days | _days(own_rows()) | _days(deliveries))
        rebuild_raw(tables, wh, touched)
        wh.write(until, "merged_until")
    _remember_runs(wh, pending)
    return outcomes.select("run_id", "status", "rows_received", "sensors_polled"), touched


def transform_marts(wh: Warehouse, now: dt.datetime, today: dt.date, database: str | None = None) -> DataFrame:
    """Rebuild the fact and daily tables from all of staging; return the two totals.

    Both are put in use together once they are complete. A refresh that fails leaves the
    earlier ones. With ``database`` the tables can also be queried there by name.
    """
    draft = wh.draft()
    fact = marts.fact_measurement(wh.read("raw_readings"), wh.read("sensors"))
    fact = draft.write(fact.withColumn("month", utc_month("period_from")), "fact_measurement")
    daily = marts.daily_stats(fact, wh.read("sites"), now)
    daily = draft.write(daily.withColumn("month", utc_month("measure_date")), "daily_stats")
    wh.publish(draft, database)
    return marts.mart_summary(fact, daily, today)


def quality_checks(tables: Tables, wh: Warehouse, now: dt.datetime) -> DataFrame:
    """The nine checks over the stored tables, stamped with ``now``."""
    stored = {name: wh.read(name) for name in DIMENSIONS}
    ledger = staging.run_ledger_state(ledger_events(tables, wh))
    return nine_checks(stored, wh.read("raw_readings"), ledger, wh.read("fact_measurement"), wh.read("daily_stats"), now)


def nine_checks(
    dimensions: dict[str, DataFrame], raw: DataFrame, ledger: DataFrame, fact: DataFrame, daily: DataFrame, now: dt.datetime
) -> DataFrame:
    """The nine checks over tables that may be stored or only planned, stamped with ``now``."""
    sites, sensors, pollutants, limit_rules = (dimensions[name] for name in DIMENSIONS)
    latest_rows = staging.latest_run_rows(raw, staging.latest_successful_run(ledger))
    verdicts = compliance.limit_exceedances(fact, limit_rules, sites, pollutants)
    checks = [
        quality.check_has_rows_all(sites, pollutants, sensors, limit_rules, raw),
        quality.check_for_duplicates(latest_rows),
        quality.concentrations_reasonable(latest_rows),
        quality.max_min_not_null(daily),
        quality.no_of_exceedances_not_null(verdicts),
    ]
    return quality.quality_report(checks, now)


def quality_run(
    tables: Tables, wh: Warehouse, now: dt.datetime, raise_on_failure: bool = True
) -> DataFrame:
    """Store the check results in place of earlier ones; fail afterwards if any failed."""
    stored = wh.write(quality_checks(tables, wh, now), "test_results")
    failed = stored.filter(F.col("status") == "failed").select("test_name").collect()
    if failed and raise_on_failure:
        names = ", ".join(sorted(r["test_name"] for r in failed))
        raise QualityGateFailed(f"data-quality checks failed: {names}")
    return stored


def _run_event(
    wh: Warehouse, run_id: str, status: str, now: dt.datetime, source: str, message: str, batch: str
) -> DataFrame:
    """A ledger event of a run that has no window of its own."""
    return wh.spark.createDataFrame(
        [(run_id, status, now, now, source, now, now, message, batch)],
        "run_id string, status string, event_at timestamp, fetched_at timestamp, source_name string, "
        "datetime_from timestamp, datetime_to timestamp, message string, batch string",
    )


def fetch_and_load(
    plan: DataFrame,
    wh: Warehouse,
    run_id: str,
    now: dt.datetime,
    connect: Callable[[], Transport] = HttpTransport,
    collected: Tables | None = None,
) -> DataFrame:
    """Fetch the planned requests, land the responses, then merge what was landed into staging.

    ``run_id`` must be new. The ledger shows the run as ``running``, then ``success`` or
    ``error``. If the provider cannot be reached (no API key, say) or any request fails for
    good, nothing is loaded and ``FetchFailed`` is raised. A warehouse that also loads the
    collectors' tables passes them as ``collected``. Returns the raw readings.
    """
    event = lambda status, message, batch: wh.write(
        _run_event(wh, run_id, status, now, "aq-feed", message, batch), "run_ledger", only_touched=True
    )
    event("running", "fetching", f"{run_id}-start")
    try:
        responses = fetch_responses(plan, run_id, now, connect(), follow_pages=True)
        wh.write(responses.withColumn("batch", F.lit(run_id)), "api_responses", only_touched=True, rebalance=False)
        outcomes = ingest_run(FetchedTables(wh, collected), wh, now)
        outcome = outcomes.filter(F.col("run_id") == run_id).first()
    except Exception as error:
        event("error", f"{type(error).__name__}: {error}", run_id)
        raise FetchFailed(f"run {run_id} failed") from error
    if outcome is None:
        event("success", "nothing to fetch", run_id)
    elif outcome["status"] == "error":
        raise FetchFailed(f"run {run_id} has responses that were rejected")
    return wh.read("raw_readings")


def _record_failure(tables: Tables, wh: Warehouse, now: dt.datetime, error: Exception) -> None:
    """Record the failed job in the ledger, and close the runs that it left waiting as ``error``."""
    text = f"{type(error).__name__}: {error}"
    job = f"job-{now:%Y%m%dT%H%M%S%f}"
    own = _run_event(wh, job, "error", now, "run_all", text, job)
    waiting = pending_runs(tables, wh).select("run_id", F.lit("error").alias("status"), F.lit(text).alias("message"))
    ledger = staging.run_ledger_state(ledger_events(tables, wh))
    events = _status_events(waiting, ledger, tables.api_responses, now).unionByName(own).checkpoint(eager=True)
    wh.write(events, "run_ledger", only_touched=True)


def run_all(
    tables: Tables, wh: Warehouse, now: dt.datetime, raise_on_failure: bool = True
) -> DataFrame:
    """Seed, ingest, transform and check in order, stopping at the first failing step.

    Station updates with an unknown time zone are set aside. A failing seeding, ingest or
    transform is recorded in the ledger and raised again. The check results are stored
    before a failed check ends the job; nothing is rolled back. Returns the stored check
    results.
    """
    try:
        seed_dimensions(tables, wh, check_zones=True)
        ingest_run(tables, wh, now)
        transform_marts(wh, now, now.date())
    except Exception as error:
        _record_failure(tables, wh, now, error)
        raise
    return quality_run(tables, wh, now, raise_on_failure=raise_on_failure)


def reset_layers(wh: Warehouse) -> DataFrame:
    """Empty staging, fact, daily and quality tables; keep dimensions and limit rules.

    Emptied tables keep existing with their schemas. Returns each table's row
    count afterwards.
    """
    for name in EMPTIED_BY_RESET:
        wh.create_empty(name)
    for name in EMPTIED_IF_THERE:
        if wh.exists(name):
            wh.create_empty(name)
    return _counts(wh, EMPTIED_BY_RESET + DIMENSIONS)
