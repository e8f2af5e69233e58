"""Fetching, landing and merging in one job, against transports made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import json
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from aqmart.operators.staging import run_ledger_state
from aqmart.schemas import API_RESPONSES
from aqmart.warehouse import Warehouse

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
NOW = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
MINUTES = 2500


def minute_readings(busy_first: bool = False, broken: str | None = None):
    """A made-up provider with one reading a minute, its values counting up."""
    asked = set()

    def answer(url: str) -> tuple[int, str]:
        if broken and f"/{broken}/" in url:
            return 404, "{}"
        if busy_first and url not in asked:
            asked.add(url)
            return 503, "busy"
        low, high = (dt.datetime.fromisoformat(p.split("=")[1]) for p in url.split("?")[1].split("&")[:2])
        times = [(i, START + dt.timedelta(minutes=i)) for i in range(MINUTES)]
        page = [(i, t) for i, t in times if low <= t < high][:1000]
        period = lambda t: {
            "datetimeFrom": {"utc": t.isoformat()},
            "datetimeTo": {"utc": (t + dt.timedelta(minutes=1)).isoformat()},
        }
        return 200, json.dumps({"results": [{"value": i, "period": period(t)} for i, t in page]})

    return answer


def statuses(wh: Warehouse) -> dict[str, str]:
    return {r["run_id"]: r["status"] for r in run_ledger_state(wh.read("run_ledger")).collect()}


def test_large_responses_are_stored_in_small_row_groups(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    body = F.concat(F.col("id"), F.repeat(F.lit("made up "), 2_000))
    rows = spark.range(0, 600, 1, 1).select(F.col("id").alias("response_id"), body.alias("body"), F.lit("one").alias("batch"))
    empty = [F.lit(None).alias(f.name) for f in API_RESPONSES if f.name not in rows.columns]
    wh.write(rows.select("*", *empty), "api_responses", only_touched=True, rebalance=False)
    (stored,) = glob.glob(f"{wh.root}/staging/api_responses/batch=one/*.parquet")
    groups = pq.ParquetFile(stored).metadata
    assert groups.num_rows == 600 and max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= 100
