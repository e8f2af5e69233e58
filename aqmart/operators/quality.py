"""Data-quality checks and table-constraint validations.

The nine checks each yield one row ``(test_name, failed_rows, message)``;
they report on committed tables and roll nothing back. The constraint
validations return the offending rows themselves, since Parquet tables do
not enforce keys, references or domains.
"""

from __future__ import annotations

import datetime as dt
import zoneinfo
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqmart.functions.time import iso_utc_micros

CHECK_COLUMNS = ["test_name", "failed_rows", "message"]
REPORT_COLUMNS = ["test_run_at", "test_name", "status", "failed_rows", "message"]

# The five emptiness checks: check name, and the sentence stored with it.
HAS_ROWS_MESSAGES = {
    "dim_location_has_rows": "No station is known.",
    "dim_parameter_has_rows": "No pollutant is known.",
    "dim_sensor_has_rows": "No sensor is known.",
    "dim_parameter_limits_has_rows": "No limit rule is known.",
    "parameter_values_raw_has_rows": "Staging has no readings.",
}
DUPLICATES_MESSAGE = "Sensor and period start pairs that staging holds more than once."
NEGATIVE_MESSAGE = "Readings below zero in the latest successful run."
MIN_MAX_MESSAGE = "Daily rows without a minimum or a maximum."
EXCEEDANCES_MESSAGE = "Verdicts without an exceedance count."


def _check(counted: DataFrame, name: str, message: str) -> DataFrame:
    """Shape a one-row ``failed_rows`` aggregate as a check row."""
    return counted.select(
        F.lit(name).alias("test_name"),
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
        F.lit(message).alias("message"),
    )


def check_has_rows(table: DataFrame, name: str, message: str) -> DataFrame:
    """1 if ``table`` has no rows, else 0; reads at most one row."""
    counted = table.limit(1).agg((F.lit(1) - F.count(F.lit(1))).alias("failed_rows"))
    return _check(counted, name, message)


def check_has_rows_all(
    sites: DataFrame,
    pollutants: DataFrame,
    sensors: DataFrame,
    limit_rules: DataFrame,
    raw_source: DataFrame,
) -> DataFrame:
    """The five emptiness checks.

    ``raw_source`` may be the raw table or the deliveries it is merged from:
    the merge keeps at least one row per delivered key, so one is empty
    exactly when the other is.
    """
    tables = [sites, pollutants, sensors, limit_rules, raw_source]
    checks = [
        check_has_rows(t, name, msg) for t, (name, msg) in zip(tables, HAS_ROWS_MESSAGES.items())
    ]
    return reduce(DataFrame.unionByName, checks)


def check_for_duplicates(latest_rows: DataFrame) -> DataFrame:
    """Number of (sensor_id, period_from) keys held more than once by the latest run's rows."""
    repeated = latest_rows.groupBy("sensor_id", "period_from").count().filter(F.col("count") > 1)
    counted = repeated.agg(F.count(F.lit(1)).alias("failed_rows"))
    return _check(counted, "check_for_duplicates", DUPLICATES_MESSAGE)


def concentrations_reasonable(latest_rows: DataFrame) -> DataFrame:
    """Number of negative values among the latest run's rows; zero and null pass."""
    counted = latest_rows.agg(F.count_if(F.col("value") < 0).alias("failed_rows"))
    return _check(counted, "concentrations_reasonable", NEGATIVE_MESSAGE)


def max_min_not_null(daily: DataFrame) -> DataFrame:
    """Number of daily rows with a null minimum or maximum."""
    counted = daily.agg(
        F.count_if(F.col("min_value").isNull() | F.col("max_value").isNull()).alias("failed_rows")
    )
    return _check(counted, "max_min_not_null", MIN_MAX_MESSAGE)


def no_of_exceedances_not_null(verdicts: DataFrame) -> DataFrame:
    """Number of verdict rows with a null exceedance count."""
    counted = verdicts.agg(F.count_if(F.col("no_of_exceedances").isNull()).alias("failed_rows"))
    return _check(counted, "no_of_exceedances_not_null", EXCEEDANCES_MESSAGE)


def quality_report(checks: list[DataFrame], now: dt.datetime) -> DataFrame:
    """Stack check rows; a check passed exactly when it has no failed rows."""
    stacked = reduce(DataFrame.unionByName, checks)
    return stacked.select(
        F.lit(now).cast("timestamp").alias("test_run_at"),
        "test_name",
        F.when(F.col("failed_rows") == 0, F.lit("passed")).otherwise(F.lit("failed")).alias("status"),
        "failed_rows",
        "message",
    )


def failed_check_count(report: DataFrame) -> DataFrame:
    """One row: number of failed checks and whether all passed."""
    return report.agg(F.count_if(F.col("status") == "failed").alias("failed_checks")).select(
        F.col("failed_checks").cast("bigint"), (F.col("failed_checks") == 0).alias("ok")
    )


def _key_text(df: DataFrame, columns: list[str]) -> F.Column:
    parts = []
    for name in columns:
        kind = df.schema[name].dataType.typeName()
        col = F.col(name)
        if kind == "timestamp":
            parts.append(iso_utc_micros(col))
        elif kind == "date":
            parts.append(F.date_format(col, "yyyy-MM-dd"))
        else:
            parts.append(col.cast("string"))
    return F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])


def key_violations(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Key values occurring more than once, per table: ``(table_name, key_value, occurrences)``."""
    found = []
    for table_name, (df, key) in tables.items():
        repeated = (
            df.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
        )
        found.append(
            repeated.select(
                F.lit(table_name).alias("table_name"),
                _key_text(repeated, key).alias("key_value"),
                F.col("occurrences").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, found)


def orphan_rows(relations: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """References to missing parents: ``(relation, value, row_count)`` per missing value.

    Each relation is ``(label, child, child_column, parent, parent_column)``.
    Children are counted per distinct value before the join, so the join sees
    one row per referenced value instead of one per child row. It is an outer join,
    as Spark would move an anti-join to the child rows.
    """
    found = []
    for label, child, child_col, parent, parent_col in relations:
        refs = (
            child.filter(F.col(child_col).isNotNull())
            .groupBy(F.col(child_col).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        keys = parent.select(F.col(parent_col).alias("value")).distinct().withColumn("known", F.lit(True))
        found.append(
            refs.join(keys, "value", "left").filter(F.col("known").isNull()).select(
                F.lit(label).alias("relation"),
                F.col("value").cast("string"),
                F.col("row_count").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, found)


# Areas of the tz database whose zones are geographic region names.
_REGION_AREAS = (
    "Africa",
    "America",
    "Antarctica",
    "Arctic",
    "Asia",
    "Atlantic",
    "Australia",
    "Europe",
    "Indian",
    "Pacific",
)


def region_zone_names() -> list[str]:
    """Valid ``Area/Location`` zone names of the tz database installed with Python."""
    return sorted(
        z for z in zoneinfo.available_timezones() if z.split("/", 1)[0] in _REGION_AREAS and "/" in z
    )


def domain_violations(
    not_null: dict[str, tuple[DataFrame, list[str]]],
    zone_tables: list[str],
    limit_rules: DataFrame,
    limit_not_null: list[str],
) -> DataFrame:
    """Rows breaking not-null, allowed-value and time-zone rules, with sorted reasons.

    ``not_null`` maps a table name to its DataFrame and the columns that must
    be set; tables named in ``zone_tables`` also need a valid region zone.
    """
    zones = region_zone_names()
    checks = []
    tables = dict(not_null)
    tables["limit_rules"] = (limit_rules, limit_not_null)
    for table_name, (df, columns) in tables.items():
        reasons = [F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in columns]
        if table_name in zone_tables:
            reasons.append(
                F.when(
                    F.col("timezone").isNotNull() & ~F.col("timezone").isin(zones),
                    F.lit("timezone_invalid"),
                )
            )
        if table_name == "limit_rules":
            reasons.append(
                F.when(
                    F.col("limit_type").isNotNull() & ~F.col("limit_type").isin("limit", "target"),
                    F.lit("limit_type_invalid"),
                )
            )
        first = df.columns[0]
        flagged = df.select(
            F.lit(table_name).alias("table_name"),
            F.col(first).cast("string").alias("row_key"),
            F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons)))).alias("reasons"),
        ).filter(F.size("reasons") > 0)
        checks.append(flagged)
    return reduce(DataFrame.unionByName, checks)
