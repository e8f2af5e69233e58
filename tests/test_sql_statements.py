"""Every query with a SQL statement returns the same rows as that statement in DuckDB."""

from __future__ import annotations

import importlib
import os

import pytest

from aqmart.plans.statements import sql_statements
from tests.conftest import assert_same_rows, data_dir, duck

PLAN_MODULES = ["compliance", "jobs", "marts", "monitoring", "quality", "reports", "sources", "staging"]


def plan_for(name: str):
    # Plans that write their table come first, as they are what users run.
    modules = [f"aqmart.plans.{m}" for m in ["jobs"] + [m for m in PLAN_MODULES if m != "jobs"]]
    for module in modules + ["aqmart.streaming.incremental"]:
        mod = importlib.import_module(module)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


STATEMENTS = sql_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("scale", os.environ.get("AQMART_TEST_SCALES", "sf0.01,odd").split(","))
def test_query_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = plan_for(name)(spark, folder)
    con = duck(folder)
    result = con.execute(STATEMENTS[name])
    columns = [d[0] for d in result.description]
    expected = result.fetchall()
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
