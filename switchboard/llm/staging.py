"""Tables written in the cluster's shared folder between the steps of a job.

A staged table survives the loss of executors, is computed once however many later steps read it,
and has a known size, so Spark broadcasts it in joins only when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from switchboard.session import fresh_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under a new name in the shared folder and read it back."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
