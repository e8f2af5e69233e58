"""Readers for the landed input tables.

Every table is one Parquet dataset named after the table inside a folder
(``<folder>/<name>.parquet``); a folder of part files works the same way.
Reading with the declared schema lets Catalyst push filters and column
pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqmart import schemas
from aqmart.session import configure


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    configure(spark)
    schema = schemas.INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the input tables of one folder, e.g. ``Tables(spark, d).sites``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUT_SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
