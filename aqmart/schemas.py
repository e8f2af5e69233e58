"""Typed schemas of every table the engine reads or writes.

Input tables are read with these schemas instead of inferring them, so a
scan never has to reconcile footers across thousands of files and every
operator sees the same types: ids are text, readings are decimals with the
scale the provider promises, instants are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VALUE = DecimalType(12, 6)
LIMIT = DecimalType(10, 4)
COORD = DecimalType(9, 4)
PERCENT = DecimalType(5, 2)
VALUE_SUM = DecimalType(22, 6)


def _struct(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


POLLUTANTS = _struct(
    ("parameter_name", StringType(), False),
    ("display_name", StringType(), False),
    ("default_unit", StringType(), False),
    ("description", StringType(), False),
)

LIMIT_RULES = _struct(
    ("parameter_name", StringType(), True),
    ("limit_type", StringType(), True),
    ("limit_value", LIMIT, True),
    ("unit", StringType(), True),
    ("averaging_period", StringType(), True),
    ("averaging_period_hours", IntegerType(), True),
    ("allowed_exceedances_per_year", IntegerType(), True),
    ("legal_basis", StringType(), True),
    ("valid_from", DateType(), True),
    ("valid_until", DateType(), True),
    ("notes", StringType(), True),
)

SITES = _struct(
    ("location_id", StringType(), True),
    ("location_name", StringType(), True),
    ("latitude", COORD, True),
    ("longitude", COORD, True),
    ("country_code", StringType(), True),
    ("timezone", StringType(), True),
)

SITE_UPDATES = StructType(SITES.fields + [StructField("batch_at", TimestampType(), True)])

SENSORS = _struct(
    ("sensor_id", StringType(), True),
    ("parameter_name", StringType(), True),
    ("location_id", StringType(), True),
    ("unit", StringType(), True),
)

FETCH_RUNS = _struct(
    ("run_id", StringType(), True),
    ("status", StringType(), True),
    ("event_at", TimestampType(), True),
    ("fetched_at", TimestampType(), True),
    ("source_name", StringType(), True),
    ("datetime_from", TimestampType(), True),
    ("datetime_to", TimestampType(), True),
    ("message", StringType(), True),
)

READING_DELIVERIES = _struct(
    ("delivery_id", LongType(), True),
    ("run_id", StringType(), True),
    ("sensor_id", StringType(), True),
    ("result_index", IntegerType(), True),
    ("period_from", TimestampType(), True),
    ("period_to", TimestampType(), True),
    ("period_interval", StringType(), True),
    ("value", VALUE, True),
    ("has_flags", BooleanType(), True),
    ("percent_complete", PERCENT, True),
    ("fetched_at", TimestampType(), True),
    ("source_url", StringType(), True),
)

API_RESPONSES = _struct(
    ("response_id", LongType(), True),
    ("run_id", StringType(), True),
    ("sensor_id", StringType(), True),
    ("requested_from", TimestampType(), True),
    ("requested_to", TimestampType(), True),
    ("fetched_at", TimestampType(), True),
    ("source_url", StringType(), True),
    ("http_status", IntegerType(), True),
    ("body", StringType(), True),
)

INPUT_SCHEMAS: dict[str, StructType] = {
    "pollutants": POLLUTANTS,
    "limit_rules": LIMIT_RULES,
    "sites": SITES,
    "site_updates": SITE_UPDATES,
    "sensors": SENSORS,
    "fetch_runs": FETCH_RUNS,
    "reading_deliveries": READING_DELIVERIES,
    "api_responses": API_RESPONSES,
}

# Staging table: one row per (sensor_id, period_from) after merging deliveries.
RAW_READINGS = _struct(
    ("sensor_id", StringType(), True),
    ("period_from", TimestampType(), True),
    ("period_to", TimestampType(), True),
    ("period_interval", StringType(), True),
    ("value", VALUE, True),
    ("has_flags", BooleanType(), True),
    ("percent_complete", PERCENT, True),
    ("run_id", StringType(), True),
    ("fetched_at", TimestampType(), True),
    ("source_url", StringType(), True),
)

FACT = _struct(
    ("sensor_id", StringType(), True),
    ("parameter_name", StringType(), True),
    ("location_id", StringType(), True),
    ("period_from", TimestampType(), True),
    ("period_to", TimestampType(), True),
    ("value", VALUE, True),
    ("has_flags", BooleanType(), True),
    ("percent_complete", PERCENT, True),
    ("run_id", StringType(), True),
)

DAILY_STATS = _struct(
    ("location_id", StringType(), True),
    ("parameter_name", StringType(), True),
    ("measure_date", DateType(), True),
    ("min_value", VALUE, True),
    ("max_value", VALUE, True),
    ("avg_value", VALUE, True),
    ("measurement_count", LongType(), True),
    ("computed_at", TimestampType(), True),
)

# Per (station, pollutant, UTC day) inputs of the verdicts, which the
# streaming job keeps day by day and rolls up per station-year.
VERDICT_DAY_SUMS = _struct(
    ("location_id", StringType(), True),
    ("parameter_name", StringType(), True),
    ("year", IntegerType(), True),
    ("day", DateType(), True),
    ("value_sum", VALUE_SUM, True),
    ("value_count", LongType(), True),
    ("daily_value", DoubleType(), True),
)

VERDICT_HOURLY_COUNTS = _struct(
    ("location_id", StringType(), True),
    ("parameter_name", StringType(), True),
    ("year", IntegerType(), True),
    ("day", DateType(), True),
    ("limit_value", LIMIT, True),
    ("allowed_exceedances_per_year", IntegerType(), True),
    ("no_of_exceedances", LongType(), True),
)

VERDICTS = _struct(
    ("location_id", StringType(), True),
    ("location_name", StringType(), True),
    ("parameter_name", StringType(), True),
    ("parameter_display_name", StringType(), True),
    ("unit", StringType(), True),
    ("limit_value", LIMIT, True),
    ("averaging_period", StringType(), True),
    ("year", IntegerType(), True),
    ("no_of_exceedances", LongType(), True),
    ("allowed_exceedances_per_year", IntegerType(), True),
    ("result", StringType(), True),
)

TEST_RESULTS = _struct(
    ("test_run_at", TimestampType(), True),
    ("test_name", StringType(), True),
    ("status", StringType(), True),
    ("failed_rows", LongType(), True),
    ("message", StringType(), True),
)

REJECTS = _struct(
    ("response_id", LongType(), True),
    ("run_id", StringType(), True),
    ("sensor_id", StringType(), True),
    ("reason", StringType(), True),
)

# The part of a provider response the engine reads. Numbers are kept as their
# JSON text so that rounding to the column scale is exact decimal arithmetic.
PAYLOAD = StructType(
    [
        StructField(
            "results",
            ArrayType(
                StructType(
                    [
                        StructField("value", StringType(), True),
                        StructField(
                            "flagInfo",
                            StructType([StructField("hasFlags", BooleanType(), True)]),
                            True,
                        ),
                        StructField(
                            "period",
                            StructType(
                                [
                                    StructField("interval", StringType(), True),
                                    StructField(
                                        "datetimeFrom",
                                        StructType([StructField("utc", StringType(), True)]),
                                        True,
                                    ),
                                    StructField(
                                        "datetimeTo",
                                        StructType([StructField("utc", StringType(), True)]),
                                        True,
                                    ),
                                ]
                            ),
                            True,
                        ),
                        StructField(
                            "coverage",
                            StructType([StructField("percentComplete", StringType(), True)]),
                            True,
                        ),
                    ]
                ),
                True,
            ),
            True,
        ),
        StructField("_corrupt_record", StringType(), True),
    ]
)

INGESTED_RUNS = StructType(
    [
        StructField("run_id", StringType(), True),
        StructField("responses", LongType(), True),
        StructField("month", StringType(), True),
    ]
)

MART_VERSIONS = StructType([StructField("version", LongType(), True), StructField("slot", LongType(), True)])

MERGED_UNTIL = StructType([StructField("fetched_at", TimestampType(), True)])

# A station as the provider describes it, its sensors included.
STATION_RECORDS = StructType([StructField("record", StringType(), True)])
STATION_RECORD = StructType(
    SITES.fields
    + [StructField("sensors", ArrayType(StructType([f for f in SENSORS.fields if f.name != "location_id"]), True), True)]
)
