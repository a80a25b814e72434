"""Reading the named tables of a data folder.

A folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``;
each may be a single file or a directory partitioned by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEG_TABLE = "ctr_legs"
LOOKUP_TABLES = (
    "phone_lookup", "phone_sheet", "queue_lookup", "queue_sheet", "agents", "members",
    "advice_groups", "single_queues", "sub_services", "service_catalog", "prompt_rules",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).ctr_legs``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def legs(self) -> DataFrame:
        return read_table(self.spark, self.folder, LEG_TABLE)
