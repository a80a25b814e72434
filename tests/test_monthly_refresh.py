"""The monthly refresh as it runs over weeks: new months, late legs, stops."""

import os

import pytest
from pyspark.sql import functions as F

from switchboard.operators.enrich import LookupSet
from switchboard.operators.lookups import service_flag_map
from switchboard.plans import pipelines as P
from switchboard.plans import queries as Q
from switchboard.session import fresh_dir
from switchboard.sources.tables import Tables


@pytest.fixture(scope="module")
def job(spark, data_root):
    """The legs of the first months, and the job that brings a folder up to date with some of them."""
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    lookups, flags = LookupSet.from_tables(t, P.DEFAULT_AS_OF), service_flag_map(t.service_catalog)

    def refresh(legs, root, **options):
        result = P.monthly_call_refresh(spark, legs, lookups, flags, root, **options)
        return {row["month"]: row["status"] for row in result.status.collect()}

    return t.legs().where(F.col("initiationtimestamp") < "2026-03"), refresh


def test_new_months_and_late_legs(spark, job):
    legs, refresh = job
    root = fresh_dir(spark, "refresh-test")
    january = legs.where(F.col("initiationtimestamp") < "2026-02")
    assert refresh(january, root) == {"2026-01": "built"}
    assert refresh(legs, root)["2026-02"] == "built"
    late = legs.where(F.col("initiationtimestamp") > "2026-02-03").limit(1).withColumns(
        {"contactid": F.lit("late"), "initialcontactid": F.lit(None).cast("string")})
    assert refresh(legs.union(late), root) == {"2026-01": "skipped", "2026-02": "built"}
    analysis = P.read_analysis(spark, root)
    assert analysis.where("pipe_ctr_setid = 'late'").count() == 1
    assert analysis.count() == P.build_calls(legs.union(late)).count()
    moved = legs.union(late.withColumn("initiationtimestamp", F.lit("2025-12-31T23:59:59Z")))
    assert refresh(moved, root) == {"2025-12": "built", "2026-01": "skipped", "2026-02": "built"}
    assert refresh(legs, root) == {"2025-12": "emptied", "2026-01": "skipped", "2026-02": "skipped"}
    assert P.read_analysis(spark, root).count() == P.build_calls(legs).count()


def test_a_stopped_run_is_resumed(spark, job, monkeypatch):
    legs, refresh = job
    root = fresh_dir(spark, "refresh-test")
    publish, months = P.publish, []

    def stop_in_february(table, root, name, note):
        months.append(name)
        if len(months) == 2:
            raise RuntimeError("stopped")
        return publish(table, root, name, note)

    monkeypatch.setattr(P, "publish", stop_in_february)
    with pytest.raises(RuntimeError):
        refresh(legs, root)
    assert {row[0] for row in P.read_analysis(spark, root).select("month").distinct().collect()} == {"2026-01"}
    assert refresh(legs, root) == {"2026-01": "skipped", "2026-02": "built"}
    assert refresh(legs, root, redo=["2026-01"]) == {"2026-01": "built", "2026-02": "skipped"}


def test_quarantine_keeps_every_leg_in_one_of_two_tables(spark, data_root):
    legs = Tables(spark, os.path.join(data_root, "sf0.001")).legs()
    root = fresh_dir(spark, "quarantine-test")
    junk = P.quarantine_junk(legs, root)
    assert junk.exceptAll(Q.quarantine_junk_v0(spark, os.path.join(data_root, "sf0.001"))).count() == 0
    clean = spark.read.parquet(f"{root}/legs/quarantined=false")
    assert clean.where("reason is not null").count() == 0
    assert clean.count() + junk.count() == legs.count()


def test_repeated_lookup_keys_are_named(spark, caplog):
    from switchboard.operators.lookups import warn_repeated_keys
    agents = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "okta_id string, n int")
    members = spark.createDataFrame([("x",), (None,), (None,)], "member_aws string")
    assert warn_repeated_keys({"agents": agents, "members": members}) == ["agents"]
    assert "agents repeats keys" in caplog.text
