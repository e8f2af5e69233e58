"""Hand-derived results on small made-up inputs: the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from aqmart.operators import compliance, marts, quality, staging
from tests import fixtures as fx

NOW = dt.datetime(2026, 1, 3, tzinfo=dt.timezone.utc)


def _fact(spark, deliveries=None):
    raw = staging.raw_upsert(deliveries if deliveries is not None else fx.deliveries(spark))
    return marts.fact_measurement(raw, fx.sensors(spark))


def test_daily_stats_in_local_days(spark):
    daily = marts.daily_stats(_fact(spark), fx.sites(spark), NOW)
    got = {
        (r.location_id, r.parameter_name, str(r.measure_date)): (
            r.min_value, r.max_value, r.avg_value, r.measurement_count
        )
        for r in daily.collect()
    }
    assert got == {
        ("501", "pm10", "2025-12-31"): (D("40"), D("40"), D("40"), 1),
        ("501", "pm10", "2026-01-01"): (D("20"), D("70"), D("45"), 2),
        ("501", "pm10", "2026-01-02"): (D("45"), D("45"), D("45"), 1),
        ("502", "no2", "2026-01-01"): (D("180"), D("180.000001"), D("180.000001"), 2),
        ("503", "o3", "2026-01-01"): (D("500"), D("500"), D("500"), 1),
        ("503", "pm25", "2026-01-01"): (D("-1"), D("-1"), D("-1"), 1),
    }


def _verdicts(spark, limits):
    return {
        (r.location_id, r.parameter_name, r.averaging_period, r.year): (
            r.no_of_exceedances, r.allowed_exceedances_per_year, r.result
        )
        for r in compliance.limit_exceedances(
            _fact(spark), limits, fx.sites(spark), fx.pollutants(spark)
        ).collect()
    }


EXPECTED_VERDICTS = {
    ("501", "pm10", "24_hours", 2025): (1, 20, "within_limits"),
    ("501", "pm10", "24_hours", 2026): (1, 20, "within_limits"),
    ("501", "pm10", "1_year", 2025): (1, None, "annual_mean_exceeded"),
    ("501", "pm10", "1_year", 2026): (1, None, "annual_mean_exceeded"),
    ("502", "no2", "1_hour", 2026): (1, 12, "within_limits"),
    ("502", "no2", "1_year", 2026): (1, None, "annual_mean_exceeded"),
    ("503", "so2", "1_hour", 2026): (0, 10, "within_limits"),
    ("503", "so2", "24_hours", 2026): (0, 2, "within_limits"),
    ("503", "pm25", "1_year", 2026): (0, None, "within_limits"),
}


def test_limit_exceedances_golden(spark):
    assert _verdicts(spark, fx.limit_rules(spark)) == EXPECTED_VERDICTS


def test_reseeded_limits_change_nothing(spark):
    assert _verdicts(spark, fx.limit_rules(spark, copies=3)) == EXPECTED_VERDICTS


def test_allowance_boundary(spark):
    def verdict(n):
        readings = [("5021", f"2026-02-{1 + i // 24:02d} {i % 24:02d}:00", D("201"), False) for i in range(n)]
        fact = _fact(spark, fx.deliveries(spark, readings))
        rows = compliance.limit_exceedances(
            fact, fx.limit_rules(spark), fx.sites(spark), fx.pollutants(spark)
        ).filter("averaging_period = '1_hour'").collect()
        return rows[0].result

    assert verdict(12) == "within_limits"
    assert verdict(13) == "allowance_exceeded"


def test_mean_is_rounded_once(spark):
    # 10,000 readings of 0.000001 and 10,001 of 0: the exact mean is just below half a unit.
    rows = [("5013", 0.000001 if i < 10_000 else 0.0) for i in range(20_001)]
    df = spark.createDataFrame(rows, "sensor_id string, v double").selectExpr(
        "sensor_id", "CAST(v AS DECIMAL(12,6)) AS value"
    )
    from pyspark.sql import functions as F

    from aqmart.functions.decimals import exact_mean

    got = df.groupBy("sensor_id").agg(F.sum("value").alias("s"), F.count("value").alias("n")).select(
        exact_mean("s", "n").alias("m")
    ).first()["m"]
    assert got == D("0.000000")


def test_exact_comparison_with_limit(spark):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    readings = [
        ("5013", (start + dt.timedelta(hours=i)).strftime("%Y-%m-%d %H:%M"), D("35"), False)
        for i in range(2999)
    ]
    readings.append(("5013", "2026-06-01 00:00", D("35.000001"), False))
    fact = _fact(spark, fx.deliveries(spark, readings))
    annual = compliance.annual_exceedances(fact, fx.limit_rules(spark)).collect()
    assert [r.no_of_exceedances for r in annual] == [1]


def test_daylight_saving_days(spark):
    start = dt.datetime(2026, 3, 28, 0, tzinfo=dt.timezone.utc)
    readings = [
        ("5013", (start + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M"), D("1"), False)
        for h in range(24 * 3)
    ]
    autumn = dt.datetime(2026, 10, 24, 0, tzinfo=dt.timezone.utc)
    readings += [
        ("5013", (autumn + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M"), D("1"), False)
        for h in range(24 * 3)
    ]
    daily = marts.daily_stats(_fact(spark, fx.deliveries(spark, readings)), fx.sites(spark), NOW)
    counts = {str(r.measure_date): r.measurement_count for r in daily.collect()}
    assert counts["2026-03-29"] == 23
    assert counts["2026-10-25"] == 25


def test_revision_keeps_first_run_id(spark):
    first = fx.deliveries(spark, [("5013", "2026-01-01 10:00", D("10"), False)], "run-1", "2026-01-02 00:00")
    second = fx.deliveries(spark, [("5013", "2026-01-01 10:00", D("-5"), False)], "run-2", "2026-01-02 12:00")
    raw = staging.raw_upsert(first.unionByName(second)).collect()
    assert len(raw) == 1
    assert (raw[0].value, raw[0].run_id) == (D("-5"), "run-1")
    assert raw[0].fetched_at.replace(tzinfo=None) == dt.datetime(2026, 1, 2, 12)
    to_null = fx.deliveries(spark, [("5013", "2026-01-01 10:00", None, False)], "run-3", "2026-01-03 00:00")
    raw = staging.raw_upsert(first.unionByName(second).unionByName(to_null)).collect()
    assert raw[0].value is None


def test_replaying_deliveries_changes_nothing(spark):
    once = fx.deliveries(spark)
    twice = once.unionByName(once)
    assert sorted(staging.raw_upsert(once).collect()) == sorted(staging.raw_upsert(twice).collect())


def test_checks_fail_and_pass(spark):
    raw = staging.raw_upsert(fx.deliveries(spark))
    ledger = spark.createDataFrame(
        [("run-1", "success", fx.ts("2026-01-03 00:00"), fx.ts("2026-01-03 00:00"), "feed",
          fx.ts("2026-01-01 00:00"), fx.ts("2026-01-03 00:00"), None)],
        "run_id string, status string, event_at timestamp, fetched_at timestamp, source_name string, "
        "datetime_from timestamp, datetime_to timestamp, message string",
    )
    latest = staging.latest_successful_run(staging.run_ledger_state(ledger))
    rows = staging.latest_run_rows(raw, latest)
    assert quality.concentrations_reasonable(rows).first().failed_rows == 1
    assert quality.check_for_duplicates(rows).first().failed_rows == 0
    # The same key three times, bypassing the merge, is one repeated key.
    tripled = rows.unionByName(rows.limit(1)).unionByName(rows.limit(1))
    assert quality.check_for_duplicates(tripled).first().failed_rows == 1
    # Without a successful run both checks pass on no rows.
    from pyspark.sql import functions as F

    errors = ledger.withColumn("status", F.lit("error"))
    none = staging.latest_run_rows(raw, staging.latest_successful_run(staging.run_ledger_state(errors)))
    assert quality.concentrations_reasonable(none).first().failed_rows == 0


def test_ozone_target_without_an_allowance_counts(spark):
    # Six hours at 120 give one day above the target of 110; two days later all is well.
    readings = [("5012", f"2026-03-01 {h:02d}:00", D("120"), False) for h in range(6)]
    readings += [("5012", f"2026-03-03 {h:02d}:00", D("90"), False) for h in range(6)]
    rows = compliance.ozone_8h_exceedances(_fact(spark, fx.deliveries(spark, readings)), fx.limit_rules(spark)).collect()
    assert [(r.year, r.allowed_exceedances_per_year, r.no_of_exceedances) for r in rows] == [(2026, None, 1)]


def test_median_of_widely_spread_values(spark):
    from aqmart.functions.quantiles import lower_median

    ten_years = 10 * 366 * 86_400_000_000
    rows = [("a", 5), ("a", ten_years), ("a", 7), ("a", 6), ("b", -3)]
    got = lower_median(spark.createDataFrame(rows, "k string, v long"), ["k"], "v").collect()
    assert {r.k: r["median"] for r in got} == {"a": 6, "b": -3}
