"""Verdict counts rolled up from per-day partials equal the counts made in one pass."""

from __future__ import annotations

import pytest

from aqmart.operators import compliance
from aqmart.plans.context import Context
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_counts_from_day_partials_equal_direct_counts(spark, scale):
    c = Context(spark, data_dir(scale))
    fact = c.fact()
    rules = c.t.limit_rules
    direct = compliance.exceedance_counts(fact, rules)
    rolled = compliance.exceedance_counts_from_days(
        compliance.daily_mean(fact), compliance.hourly_day_counts(fact, rules), rules
    )
    assert direct.count() > 0
    assert_same_rows(direct.collect(), rolled.select(*direct.columns).collect())
