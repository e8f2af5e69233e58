"""The layered tables a pipeline run writes: staging, mart and quality.

Every table is a Parquet dataset under one root folder. Staging readings
are partitioned by UTC day, so an incremental load rewrites only the days its
readings fall on (dynamic partition overwrite) and readers prune the rest;
the marts, rebuilt whole, are partitioned by month. Append-only logs are
partitioned by the batch that wrote them, which makes rewriting a batch
idempotent; the landing log is split by the UTC month of its readings first,
so re-merging some days reads only their months of the log.

A partitioned write is first rebalanced on its partition columns: adaptive
execution then sizes the files of each partition from the data instead of
every task writing one small file into every partition it happens to hold.
Fetched responses all belong to one partition and are large, so each fetching
task writes its own as they arrive.

The fact and daily tables are published together: a refresh builds them in a
draft beside the ones in use, and readers go over to it in one step once both are
complete. The draft takes the place of the version before the current one, so there
are never more than two.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aqmart import schemas
from aqmart.session import configure


def _with(schema: StructType, *extra: tuple[str, object]) -> StructType:
    return StructType(schema.fields + [StructField(n, t, True) for n, t in extra])


# table name -> (layer, schema as stored, partition columns, columns users see)
TABLES: dict[str, tuple[str, StructType, list[str], list[str]]] = {
    "sites": ("mart", schemas.SITES, [], schemas.SITES.fieldNames()),
    "pollutants": ("mart", schemas.POLLUTANTS, [], schemas.POLLUTANTS.fieldNames()),
    "sensors": ("mart", schemas.SENSORS, [], schemas.SENSORS.fieldNames()),
    "limit_rules": ("mart", schemas.LIMIT_RULES, [], schemas.LIMIT_RULES.fieldNames()),
    # Responses as fetched, one partition per run.
    "api_responses": (
        "staging",
        _with(schemas.API_RESPONSES, ("batch", StringType())),
        ["batch"],
        schemas.API_RESPONSES.fieldNames(),
    ),
    "landing_log": (
        "staging",
        _with(schemas.READING_DELIVERIES, ("month", StringType()), ("batch", StringType())),
        ["month", "batch"],
        schemas.READING_DELIVERIES.fieldNames(),
    ),
    "raw_readings": (
        "staging",
        _with(schemas.RAW_READINGS, ("day", StringType())),
        ["day"],
        schemas.RAW_READINGS.fieldNames(),
    ),
    "run_ledger": (
        "staging",
        _with(schemas.FETCH_RUNS, ("batch", StringType())),
        ["batch"],
        schemas.FETCH_RUNS.fieldNames(),
    ),
    # Runs whose responses are loaded, with the number of responses they had then.
    "ingested_runs": ("staging", schemas.INGESTED_RUNS, ["month"], ["run_id", "responses"]),
    # Up to when the collectors' deliveries are merged.
    "merged_until": ("staging", schemas.MERGED_UNTIL, [], ["fetched_at"]),
    "rejects": (
        "staging",
        _with(schemas.REJECTS, ("batch", StringType())),
        ["batch"],
        schemas.REJECTS.fieldNames(),
    ),
    # Station updates that were not applied, as given.
    "rejected_updates": ("staging", schemas.SITE_UPDATES, [], schemas.SITE_UPDATES.fieldNames()),
    # The provider's station records as received, one JSON text each.
    "station_records": ("staging", schemas.STATION_RECORDS, [], schemas.STATION_RECORDS.fieldNames()),
    "fact_measurement": (
        "mart",
        _with(schemas.FACT, ("month", StringType())),
        ["month"],
        schemas.FACT.fieldNames(),
    ),
    "daily_stats": (
        "mart",
        _with(schemas.DAILY_STATS, ("month", StringType())),
        ["month"],
        schemas.DAILY_STATS.fieldNames(),
    ),
    # The two newest versions of the published marts; the highest number is in use.
    "mart_versions": ("mart", schemas.MART_VERSIONS, ["slot"], ["version"]),
    "test_results": ("quality", schemas.TEST_RESULTS, [], schemas.TEST_RESULTS.fieldNames()),
    # Maintained by the streaming jobs and by hourly reruns: one partition per local day, and one
    # per (UTC year, station), so a micro-batch rewrites only what it touched.
    "daily_stats_by_day": (
        "mart",
        schemas.DAILY_STATS,
        ["measure_date"],
        [c for c in schemas.DAILY_STATS.fieldNames() if c != "computed_at"],
    ),
    "fact_by_day": (
        "mart",
        _with(schemas.FACT, ("day", StringType())),
        ["day"],
        schemas.FACT.fieldNames(),
    ),
    # Per-day inputs of the streamed verdicts, one partition per UTC day.
    "verdict_day_sums": (
        "mart",
        schemas.VERDICT_DAY_SUMS,
        ["day"],
        schemas.VERDICT_DAY_SUMS.fieldNames(),
    ),
    "verdict_hourly_counts": (
        "mart",
        schemas.VERDICT_HOURLY_COUNTS,
        ["day"],
        schemas.VERDICT_HOURLY_COUNTS.fieldNames(),
    ),
    "limit_exceedances": (
        "mart",
        schemas.VERDICTS,
        ["year", "location_id"],
        schemas.VERDICTS.fieldNames(),
    ),
}

# Tables whose partitions incremental loads replace, with a column every real
# row has set. A load writes one blank row (only the partition columns set)
# into each partition it touched, so a partition whose rows all went away is
# replaced as well; readers skip the blank rows.
BLANK_MARKED = {
    "raw_readings": "sensor_id",
    "fact_by_day": "sensor_id",
    "daily_stats_by_day": "location_id",
    "limit_exceedances": "parameter_name",
    "verdict_day_sums": "location_id",
    "verdict_hourly_counts": "location_id",
}

# Rows in a row group of tables with large texts, as a reader holds up to 4,096 rows of a group at a time.
ROW_GROUP_ROWS = {"api_responses": 64}

# Tables whose versions are replaced together, and where each of the two versions lies.
PUBLISHED = ["fact_measurement", "daily_stats"]
SLOTS = ["mart", "mart_alternate"]

EMPTIED_BY_RESET = [
    "raw_readings",
    "landing_log",
    "run_ledger",
    "fact_measurement",
    "daily_stats",
    "test_results",
]
# Emptied as well, if a job has written them.
EMPTIED_IF_THERE = [
    "api_responses",
    "rejects",
    "ingested_runs",
    "merged_until",
    "fact_by_day",
    "daily_stats_by_day",
    "limit_exceedances",
    "verdict_day_sums",
    "verdict_hourly_counts",
]
DIMENSIONS = ["sites", "sensors", "pollutants", "limit_rules"]


def utc_month(ts: str) -> F.Column:
    return F.date_format(F.col(ts), "yyyy-MM")


def utc_day(ts: str) -> F.Column:
    return F.date_format(F.col(ts), "yyyy-MM-dd")


def day_ranges(days: list[str]) -> list[tuple[dt.datetime, dt.datetime]]:
    """``yyyy-MM-dd`` UTC days as half-open ranges, consecutive days joined into one."""
    ranges: list[tuple[dt.datetime, dt.datetime]] = []
    for day in sorted(set(days)):
        start = dt.datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=dt.timezone.utc)
        end = start + dt.timedelta(days=1)
        if ranges and ranges[-1][1] == start:
            ranges[-1] = (ranges[-1][0], end)
        else:
            ranges.append((start, end))
    return ranges


def in_days(ts: str, days: list[str]) -> F.Column:
    """``ts`` falls on one of the ``yyyy-MM-dd`` UTC days; written as ranges so scans can prune."""
    conditions = [
        (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)) for start, end in day_ranges(days)
    ]
    return reduce(lambda a, b: a | b, conditions)


def months_of(days: list[str]) -> list[str]:
    return sorted({day[:7] for day in days})


class Warehouse:
    """Paths, reads and writes of the layered tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, mart_version: int | None = None):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.mart_version = mart_version

    def path(self, name: str) -> str:
        layer = TABLES[name][0]
        if name in PUBLISHED:
            layer = SLOTS[self.current_version() % len(SLOTS)]
        return f"{self.root}/{layer}/{name}"

    def current_version(self) -> int:
        """The version of the published marts that is read and written here; 0 before any was published."""
        if self.mart_version is not None:
            return self.mart_version
        if not self.exists("mart_versions"):
            return 0
        return self.read("mart_versions").agg(F.max("version")).first()[0] or 0

    def draft(self) -> Warehouse:
        """This warehouse with the next version of the published marts, which nobody reads yet."""
        return Warehouse(self.spark, self.root, self.current_version() + 1)

    def publish(self, draft: Warehouse, database: str | None = None) -> None:
        """Make the draft's marts the ones in use; with ``database`` its views show them as well.

        The entry of the version in use stays as it is, so a failure here changes nothing.
        One refresh may run at a time. A query that is still reading when the second refresh
        after its start begins loses its files and has to be run again.
        """
        version = draft.current_version()
        entry = self.spark.createDataFrame([(version, version % len(SLOTS))], schemas.MART_VERSIONS)
        self.write(entry, "mart_versions", only_touched=True)
        if database is not None:
            for name in PUBLISHED:
                columns = ", ".join(TABLES[name][3])
                self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {columns} FROM parquet.`{draft.path(name)}`")

    def read(self, name: str) -> DataFrame:
        return self.read_stored(name).select(*TABLES[name][3])

    def read_stored(self, name: str) -> DataFrame:
        """The table with its partition columns."""
        _, schema, _, _ = TABLES[name]
        stored = self.spark.read.schema(schema).parquet(self.path(name))
        if name in BLANK_MARKED:
            stored = stored.filter(F.col(BLANK_MARKED[name]).isNotNull())
        return stored

    def read_landed(self, days: list[str] | None = None) -> DataFrame:
        """The landing log; with ``days`` only readings on those UTC days, reading only their months."""
        log = self.read_stored("landing_log")
        if days is not None:
            log = log.filter(F.col("month").isin(months_of(days)) & in_days("period_from", days))
        return log.select(*TABLES["landing_log"][3])

    def read_readings(self, ranges: list[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
        """Staging readings starting in one of the half-open UTC ``ranges``, reading only their days."""
        conditions = []
        for start, end in ranges:
            last_day = (end - dt.timedelta(microseconds=1)).strftime("%Y-%m-%d")
            conditions.append(
                F.col("day").between(start.strftime("%Y-%m-%d"), last_day)
                & (F.col("period_from") >= F.lit(start))
                & (F.col("period_from") < F.lit(end))
            )
        if not conditions:
            return self.read("raw_readings").limit(0)
        stored = self.read_stored("raw_readings").filter(reduce(lambda a, b: a | b, conditions))
        return stored.select(*TABLES["raw_readings"][3])

    def write(
        self,
        df: DataFrame,
        name: str,
        only_touched: bool = False,
        touched: DataFrame | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Replace the table by ``df`` (partition columns already added) and return it.

        With ``only_touched`` only the partitions present in ``df`` are
        replaced and all others kept, which is how batches are appended
        idempotently and how incremental runs rewrite what they touched.
        ``touched`` (partition values, one row each) names partitions to
        replace even where ``df`` has no row left for them. Without ``rebalance``
        every task writes the rows it has.
        """
        _, schema, partitions, _ = TABLES[name]
        shaped = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if touched is not None:
            if name not in BLANK_MARKED:
                raise ValueError(f"{name} has no blank-row marker")
            blank = touched.select(
                *[
                    (F.col(f.name) if f.name in partitions else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in schema.fields
                ]
            ).distinct()
            shaped = shaped.unionByName(blank)
        if partitions and rebalance:
            shaped = shaped.hint("rebalance", *partitions)
        writer = shaped.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic" if only_touched else "static"
        )
        if partitions:
            writer = writer.partitionBy(*partitions)
        if name in ROW_GROUP_ROWS:
            writer = writer.option("parquet.block.row.count.limit", ROW_GROUP_ROWS[name])
        writer.parquet(self.path(name))
        return self.read(name)

    def create_empty(self, name: str) -> DataFrame:
        """(Re)create a table with its schema and no rows."""
        _, schema, partitions, _ = TABLES[name]
        writer = (
            self.spark.createDataFrame([], schema)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        if partitions:
            writer = writer.partitionBy(*partitions)
        writer.parquet(self.path(name))
        return self.read(name)

    def exists(self, name: str) -> bool:
        """Whether the table was ever written; any other read error is raised."""
        try:
            self.read(name)
            return True
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
