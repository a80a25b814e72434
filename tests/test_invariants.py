"""Properties every result must have, whatever the data: keys, row counts, flag laws, totals."""

import os

import pytest
from pyspark.sql import functions as F

from switchboard.plans import queries as Q


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def legs(spark, folder):
    return spark.read.parquet(os.path.join(folder, "ctr_legs.parquet"))


@pytest.mark.parametrize("build", ["build_calls_v2", "build_calls_v1"])
def test_one_row_per_call_id(spark, folder, build):
    calls = getattr(Q, build)(spark, folder)
    stats = calls.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("pipe_ctr_setid").alias("ids")).first()
    assert stats["rows"] == stats["ids"] > 0


def test_enrichment_keeps_the_row_count(spark, folder):
    calls = Q.build_calls_v2(spark, folder)
    enriched = Q.enrich_calls(spark, folder)
    assert enriched.count() == calls.count()


def test_analysis_table_keeps_the_row_count(spark, folder):
    table = Q.analysis_table(spark, folder)
    assert table.count() == Q.build_calls_v2(spark, folder).count()
    assert len(table.columns) == len(set(table.columns))


def test_outcome_flag_laws(spark, folder):
    flags = Q.outcome_flags(spark, folder)
    broken = flags.filter((F.col("pipe_flag_queued") + F.col("pipe_flag_queuednot") != 1)
                          | (F.col("pipe_flag_inbound") + F.col("pipe_flag_outbound") + F.col("pipe_flag_other") != 1))
    assert broken.count() == 0
    nulls = flags.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in flags.columns[1:]]).first()
    assert all(v == 0 for v in nulls)


def test_crosstab_cells_add_up(spark, folder):
    table = Q.crosstab(spark, folder).collect()
    legs = spark.read.parquet(os.path.join(folder, "ctr_legs.parquet")).count()
    for of_side in (True, False):
        for of_header in (True, False):
            cells = [r["n"] for r in table if (r["side_kind"] == 0) == of_side and (r["header_kind"] == 0) == of_header]
            assert sum(cells) == legs


def test_stage_counts_add_up(spark, folder):
    rows = {r["stage"]: r for r in Q.stage_counts(spark, folder).collect()}
    assert rows["raw"]["legs"] - rows["typed"]["legs"] == rows["typed"]["dropped_legs"]
    assert rows["typed"]["legs"] - rows["deduplicated"]["legs"] == rows["deduplicated"]["dropped_legs"]


def test_repartitioning_changes_nothing(spark, folder, tmp_path):
    moved = str(tmp_path / "moved")
    os.makedirs(moved)
    for entry in os.listdir(folder):
        if entry.endswith(".parquet") and entry != "ctr_legs.parquet":
            os.symlink(os.path.join(folder, entry), os.path.join(moved, entry))
    (spark.read.parquet(os.path.join(folder, "ctr_legs.parquet")).repartition(13, "contactid")
     .write.parquet(os.path.join(moved, "ctr_legs.parquet")))
    for name in ("build_calls_v2", "build_calls_v1", "remove_junk_v1", "queue_path"):
        first = getattr(Q, name)(spark, folder)
        second = getattr(Q, name)(spark, moved)
        assert first.exceptAll(second).count() == 0, name
        assert second.exceptAll(first).count() == 0, name


def test_monthly_refresh_rerun_redoes_nothing(spark, data_root):
    from switchboard.operators.enrich import LookupSet
    from switchboard.operators.lookups import service_flag_map
    from switchboard.plans import pipelines as P
    from switchboard.session import fresh_dir
    from switchboard.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    lookups = LookupSet.from_tables(t, P.DEFAULT_AS_OF)
    flags = service_flag_map(t.service_catalog)
    root = fresh_dir(spark, "refresh-test")
    first = P.monthly_call_refresh(spark, t.legs(), lookups, flags, root)
    statuses = {r["status"] for r in first.status.collect()}
    assert statuses == {"built"}
    again = P.monthly_call_refresh(spark, t.legs(), lookups, flags, root)
    assert {r["status"] for r in again.status.collect()} == {"skipped"}
    written = P.read_analysis(spark, first.output)
    assert written.count() == Q.build_calls_v2(spark, os.path.join(data_root, "sf0.001")).count()
