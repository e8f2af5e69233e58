"""Hourly reruns and dimension loads on small tables. All rows are made up for the tests."""

from __future__ import annotations

import json
import os
import tempfile
from decimal import Decimal as D
from types import SimpleNamespace

from aqmart import jobs, refresh, schemas
from aqmart.warehouse import Warehouse
from tests import fixtures as fx
from tests.conftest import assert_same_rows

KEPT = ["raw_readings", "fact_by_day", "daily_stats_by_day", "limit_exceedances"]
NOW = fx.ts("2026-03-02 00:00")


def warehouse(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for name in ("sites", "sensors", "pollutants", "limit_rules"):
        wh.write(getattr(fx, name)(spark), name)
    return wh


def response(number, run, fetched, status=200):
    """One no2 reading above the one-hour limit, on 1 February or later."""
    start = f"2026-02-{number:02d}T21:30:00Z"
    period = {"interval": "01:00:00", "datetimeFrom": {"utc": start}, "datetimeTo": {"utc": start.replace("21:30", "22:30")}}
    at = fx.ts(fetched)
    return (number, run, "5011", at, at, at, "u", status, json.dumps({"results": [{"value": 500, "period": period}]}))


def tables(spark, responses, *deliveries):
    log = deliveries[0]
    for more in deliveries[1:]:
        log = log.union(more)
    return SimpleNamespace(
        api_responses=spark.createDataFrame(responses, schemas.API_RESPONSES).coalesce(1).checkpoint(),
        reading_deliveries=log.coalesce(1).checkpoint(),
        fetch_runs=spark.createDataFrame([], schemas.FETCH_RUNS),
    )


def day_files(wh, name):
    found = {}
    for folder, _, names in os.walk(wh.path(name)):
        found[os.path.basename(folder)] = {n for n in names if n.endswith(".parquet")}
    return found


def test_rerun_refreshes_only_what_arrived(spark):
    old = fx.deliveries(spark)
    late = fx.deliveries(spark, [("5013", "2026-01-02 10:00", D("90"), False), ("5021", "2026-01-01 23:00", D("7"), False)], "late", "2026-02-20 00:00")
    landed = [response(1, "a", "2026-02-02 00:00"), response(2, "b", "2026-02-03 00:00"), response(3, "b", "2026-02-21 00:00"), response(4, "c", "2026-02-21 00:00", 500)]
    everything = tables(spark, landed, old, late)

    wh = warehouse(spark)
    assert refresh.rerun(refresh.ArrivedTables(everything, fx.ts("2026-02-10 00:00")), wh, NOW).count() == 0
    before = day_files(wh, "fact_by_day")
    assert "day=2026-02-01" in before and "day=2026-02-02" not in before  # run b is not complete yet

    changed = {(r.location_id, r.parameter_name, str(r.measure_date)): (r.old_max, r.new_max, r.old_count, r.new_count) for r in refresh.rerun(everything, wh, NOW).collect()}
    assert changed == {
        ("501", "pm10", "2026-01-02"): (D("45"), D("90"), 1, 1),
        ("502", "no2", "2026-01-02"): (None, D("7"), None, 1),  # 23:00 UTC is the next day in Athens
        ("501", "no2", "2026-02-02"): (None, D("500"), None, 1),
        ("501", "no2", "2026-02-03"): (None, D("500"), None, 1),
    }
    after = day_files(wh, "fact_by_day")
    assert after["day=2025-12-31"] == before["day=2025-12-31"] and after["day=2026-01-02"] != before["day=2026-01-02"]

    whole = warehouse(spark)
    refresh.rerun(everything, whole, NOW)
    for name in KEPT:
        assert_same_rows(wh.read(name).collect(), whole.read(name).collect())
    assert refresh.rerun(everything, wh, NOW).count() == 0
    status = {r.run_id: r.status for r in wh.read("run_ledger").collect()}
    assert status == {"a": "success", "b": "success", "c": "error"} and wh.read("rejects").count() == 1


def test_updates_with_unknown_zones_are_set_aside(spark):
    at = fx.ts("2026-01-01 00:00")
    updates = [("501", "Renamed", D("1"), D("2"), "GR", "Europe/Athens", at), ("502", "Lost", D("1"), D("2"), "GR", "Europe/Nowhere", at), ("503", "None", D("1"), D("2"), "GR", None, at)]
    given = SimpleNamespace(
        sites=fx.sites(spark), sensors=fx.sensors(spark), pollutants=fx.pollutants(spark), limit_rules=fx.limit_rules(spark),
        site_updates=spark.createDataFrame(updates, schemas.SITE_UPDATES), **vars(tables(spark, [response(1, "a", "2026-02-02 00:00")], fx.deliveries(spark))),
    )
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert jobs.run_all(given, wh, NOW, raise_on_failure=False).count() == 9
    assert {r.location_id: r.location_name for r in wh.read("sites").collect()} == {"501": "Renamed", "502": "Mill Hill", "503": "North Quay"}
    assert {r.location_name for r in wh.read("rejected_updates").collect()} == {"Lost", "None"}


def test_station_records_replace_what_they_list(spark):
    name = "Ångström  Gate "  # decomposed accents and odd blanks stay
    records = [
        {"location_id": "501", "location_name": name, "latitude": 1.2345, "longitude": None, "country_code": "gr", "timezone": "Europe/Athens",
         "sensors": [{"sensor_id": "5011", "parameter_name": "so2", "unit": None}, {"sensor_id": "9", "parameter_name": "no2", "unit": "ug/m3"}]},
        {"location_id": "777", "location_name": None, "latitude": None, "longitude": None, "country_code": None, "timezone": None, "sensors": []},
    ]
    texts = spark.createDataFrame([(json.dumps(r, ensure_ascii=False),) for r in records] + [("no record",), (None,)], "record string")
    wh = warehouse(spark)
    rows = jobs.load_dimensions(texts, wh).collect()
    sensors = {r.sensor_id: tuple(r) for r in rows if r.sensor_id}
    assert sensors["5011"] == ("501", name, D("1.2345"), None, "gr", "Europe/Athens", "5011", "so2", None)
    assert sensors["9"][6:] == ("9", "no2", "ug/m3") and sensors["5012"][1] == name and len(sensors) == 16
    assert [tuple(r) for r in rows if not r.sensor_id] == [("777",) + (None,) * 8]
    assert_same_rows(jobs.load_dimensions(texts, wh).collect(), rows)
    assert wh.read("station_records").count() == 4
