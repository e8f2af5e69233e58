"""Small hand-built tables for golden tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

from aqmart import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def sites(spark: SparkSession) -> DataFrame:
    rows = [
        ("501", "Harbour Gate", D("37.1000"), D("23.2000"), "GR", "Europe/Athens"),
        ("502", "Mill Hill", D("38.3000"), D("24.4000"), "GR", "Europe/Athens"),
        ("503", "North Quay", D("39.5000"), D("25.6000"), "GR", "Europe/Athens"),
    ]
    return spark.createDataFrame(rows, schemas.SITES)


def pollutants(spark: SparkSession) -> DataFrame:
    rows = [
        ("no2", "NO₂", "µg/m³", "nitrogen dioxide"),
        ("o3", "O₃", "µg/m³", "ozone"),
        ("pm10", "PM10", "µg/m³", "coarse particles"),
        ("pm25", "PM2.5", "µg/m³", "fine particles"),
        ("so2", "SO₂", "µg/m³", "sulphur dioxide"),
    ]
    return spark.createDataFrame(rows, schemas.POLLUTANTS)


def sensors(spark: SparkSession) -> DataFrame:
    """Sensor 5013 is the third one (pm10) of station 501."""
    parameters = ["no2", "o3", "pm10", "pm25", "so2"]
    rows = [(f"{loc}{k}", p, loc, "µg/m³") for loc in ("501", "502", "503") for k, p in enumerate(parameters, 1)]
    return spark.createDataFrame(rows, schemas.SENSORS)


def limit_rules(spark: SparkSession, copies: int = 1) -> DataFrame:
    since = dt.date(2020, 7, 1)
    base = [
        ("no2", "limit", D("180"), "1_hour", 1, 12, since),
        ("no2", "limit", D("30"), "1_year", 8760, None, since),
        ("o3", "target", D("110"), "8_hours_max", 8, None, since),
        ("pm10", "limit", D("45"), "24_hours", 24, 20, since),
        ("pm10", "limit", D("35"), "1_year", 8760, None, since),
        ("pm25", "limit", D("20"), "1_year", 8760, None, since),
        ("so2", "limit", D("300"), "1_hour", 1, 10, since),
        ("so2", "limit", D("100"), "24_hours", 24, 2, since),
    ]
    rows = [
        (p, t, v, "µg/m³", period, hours, allowed, "made-up basis", since, None, None)
        for p, t, v, period, hours, allowed, since in base
    ] * copies
    return spark.createDataFrame(rows, schemas.LIMIT_RULES)


GOLDEN_READINGS = [
    ("5013", "2025-12-31 21:00", D("40"), False),
    ("5013", "2025-12-31 22:00", D("70"), None),
    ("5013", "2026-01-01 10:00", D("20"), False),
    ("5013", "2026-01-01 11:00", D("200"), True),
    ("5013", "2026-01-01 12:00", None, False),
    ("5013", "2026-01-02 10:00", D("45"), False),
    ("5021", "2026-01-01 08:00", D("180"), False),
    ("5021", "2026-01-01 09:00", D("180.000001"), False),
    ("5035", "2026-01-01 08:00", None, None),
    ("5032", "2026-01-01 08:00", D("500"), False),
    ("5034", "2026-01-01 08:00", D("-1"), False),
]


def deliveries(spark: SparkSession, readings=GOLDEN_READINGS, run_id="run-1", fetched="2026-01-03 00:00") -> DataFrame:
    rows = []
    for i, (sensor, start, value, flags) in enumerate(readings):
        begin = ts(start)
        rows.append(
            (
                i + 1,
                run_id,
                sensor,
                i,
                begin,
                begin + dt.timedelta(hours=1),
                "01:00:00",
                value,
                flags,
                D("100.00"),
                ts(fetched),
                f"https://example.invalid/sensors/{sensor}",
            )
        )
    return spark.createDataFrame(rows, schemas.READING_DELIVERIES)
