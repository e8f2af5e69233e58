"""Constraint validations against a brute-force reading of the same tables with pandas."""

from __future__ import annotations

import os
import zoneinfo
from collections import Counter

import pandas as pd

from aqmart.operators.quality import orphan_rows
from aqmart.plans import quality
from tests.conftest import data_dir

REGION_AREAS = {"Africa", "America", "Antarctica", "Arctic", "Asia", "Atlantic", "Australia", "Europe", "Indian", "Pacific"}


def _table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _valid_zone(zone) -> bool:
    return (
        isinstance(zone, str)
        and "/" in zone
        and zone.split("/", 1)[0] in REGION_AREAS
        and zone in zoneinfo.available_timezones()
    )


def _expected_domain(folder: str) -> Counter:
    found = Counter()

    def add(table, df, columns, zones=False, limit_type=False):
        first = df.columns[0]
        for _, row in df.iterrows():
            reasons = {f"{c}_null" for c in columns if pd.isna(row[c])}
            if zones and not pd.isna(row["timezone"]) and not _valid_zone(row["timezone"]):
                reasons.add("timezone_invalid")
            if limit_type and not pd.isna(row["limit_type"]) and row["limit_type"] not in ("limit", "target"):
                reasons.add("limit_type_invalid")
            if reasons:
                key = None if pd.isna(row[first]) else str(row[first])
                found[(table, key, tuple(sorted(reasons)))] += 1

    for name in ("sites", "site_updates", "sensors"):
        df = _table(folder, name)
        add(name, df, list(df.columns), zones=name != "sensors")
    limits = _table(folder, "limit_rules")
    add("limit_rules", limits, ["parameter_name", "limit_type", "limit_value", "unit", "averaging_period", "valid_from"], limit_type=True)
    deliveries = _table(folder, "reading_deliveries")
    add("reading_deliveries", deliveries, ["run_id", "sensor_id", "period_from", "period_to", "fetched_at", "source_url"])
    return found


def test_domain_violations_match_brute_force(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        got = Counter(
            (r.table_name, r.row_key, tuple(r.reasons))
            for r in quality.domain_violations(spark, folder).collect()
        )
        assert got == _expected_domain(folder)


def test_key_violations_count_repeated_keys(spark):
    folder = data_dir("odd")
    got = {(r.table_name, r.key_value): r.occurrences for r in quality.key_violations(spark, folder).collect()}
    deliveries = _table(folder, "reading_deliveries")
    repeated = deliveries.groupby("delivery_id").size()
    expected = {("reading_deliveries", str(k)): v for k, v in repeated[repeated > 1].items()}
    assert {k: v for k, v in got.items() if k[0] == "reading_deliveries"} == expected


def test_references_are_counted_before_they_are_joined(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "ref string")
    found = orphan_rows([("child.ref", rows, "ref", spark.createDataFrame([("b",)], "key string"), "key")])
    assert [tuple(r) for r in found.collect()] == [("child.ref", "a", 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("count(1)")
