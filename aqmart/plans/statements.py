"""Plain-SQL statements of the queries, one ``<query>.sql`` file each beside the query's code.

Each statement reads the landed tables as views named after them and states
what its query returns, independently of the DataFrame plan; the test suite
runs both and compares. Batch queries keep theirs in ``aqmart.plans``,
streaming ones in ``aqmart.streaming``.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("aqmart.plans", "aqmart.streaming")


def sql_statements() -> dict[str, str]:
    found = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(found.items()))
