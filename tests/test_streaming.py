"""Incremental leg ingestion: same table as the batch ingest, and each file taken once."""

import os
from switchboard.session import fresh_dir
from switchboard.sources.tables import table_path
from switchboard.streaming import legs as ST


def test_rerun_takes_no_file_twice(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    root = fresh_dir(spark, "stream-test")
    landing = ST.dataset_pattern(table_path(folder, "ctr_legs"))
    ST.ingest_arrived_legs(spark, landing, f"{root}/legs", f"{root}/checkpoint", fmt="parquet")
    first = spark.read.parquet(f"{root}/legs").count()
    ST.ingest_arrived_legs(spark, landing, f"{root}/legs", f"{root}/checkpoint", fmt="parquet")
    assert spark.read.parquet(f"{root}/legs").count() == first > 0


def test_dataset_pattern_matches_only_itself():
    assert ST.dataset_pattern("/data/x/ctr_legs.parquet/") == "/data/x/ctr_legs.parque[t]"
