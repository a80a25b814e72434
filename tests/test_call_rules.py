"""The three call rule sets on hand-traced scenarios (see ``scenarios.py``)."""

import pytest
from pyspark.sql import functions as F

from switchboard.operators import calls as C
from switchboard.operators import measures as M
from tests.scenarios import scenario_legs

FLAGS = ["pipe_flag_answer", "pipe_flag_answerin20", "pipe_flag_queued_abandoned", "pipe_flag_queued_abandoned10"]

# call: (type, queue_name, hops, total, exit method, answer, in20, abandoned, in10)
V2_EXPECTED = {
    "a1": ("INBOUND", "qa", "qa", 9, None, 1, 0, 0, 0),
    "b1": ("INBOUND", "qa", "qa", 100, None, 0, 0, 1, 1),
    "c1": ("INBOUND", "qa", "qa", 15, "DISCONNECT", 1, 1, 0, 0),
    "d1": ("INBOUND", "qa", "qa, qb", 42, "DISCONNECT", 0, 0, 1, 0),
    "e1": ("INBOUND", "qa", "qa", 100, None, 1, 1, 0, 0),
    "e2": ("TRANSFER", "qb", "qb", 20, None, 1, 1, 0, 0),
    "f1": ("OUTBOUND", None, "", None, "TRANSFER", 1, 1, 0, 0),
    "g1": ("INBOUND", "qa", "qa", 10, None, 1, 1, 0, 0),
    "j1": ("OUTBOUND", None, "", None, "OUTBOUND", 1, 1, 0, 0),
    "k1": ("INBOUND", None, "NA, qb", None, "QUEUE_TRANSFER", 0, 0, 0, 0),
    "l1": ("INBOUND", None, "NA", None, None, 0, 0, 0, 0),
    "n1": ("INBOUND", "qa", "qa, qb, qc", 9, "QUEUE_TRANSFER", 0, 0, 1, 0),
}

# Exit "''" marks the empty label the first rule set gives a one-leg call.
V1_EXPECTED = {
    "a1": ("INBOUND", "qa", "qa", 9, "''", 1, 0, 0, 0),
    "b1": ("INBOUND", "qa", "qa", 100, "''", 0, 0, 1, 0),
    "c1": ("INBOUND", "qa", None, None, "DISCONNECT", 1, 0, 0, 0),
    "d1": ("INBOUND", "qb", "qa, qb", 42, "DISCONNECT", 1, 0, 0, 0),
    "e1": ("INBOUND", "qa", None, None, None, 1, 0, 0, 0),
    "e2": ("INBOUND", "qb", "qb", 20, "''", 1, 1, 0, 0),
    "f1": ("OUTBOUND", None, None, None, "TRANSFER", 1, 0, 0, 0),
    "g1": ("INBOUND", "qa", "qa", 10, "''", 1, 1, 0, 0),
    "i1": ("CALLBACK", "qa", "qa", 10, "''", 1, 1, 0, 0),
    "j1": ("OUTBOUND", None, None, None, "''", 1, 0, 0, 0),
    "k1": ("INBOUND", "qb", "NA, qb", None, "QUEUE_TRANSFER", 1, 0, 0, 0),
    "l1": ("INBOUND", None, None, None, "''", 0, 0, 0, 0),
    "m0": ("OTHER", "qb", None, None, "DISCONNECT", 1, 0, 0, 0),
    "n1": ("INBOUND", "qc", "qa, qb, qc", 9, "QUEUE_TRANSFER", 0, 0, 1, 1),
}


def _exit_method(label):
    if label is None:
        return None
    if label == "":
        return "''"
    return label.split(" : ")[0]


def _collect(df):
    rows = df.select("pipe_ctr_setid", "pipe_call_type", "queue_name", "pipe_queue_hops", "pipe_queue_total",
                     "pipe_inout_final", *FLAGS).collect()
    return {r["pipe_ctr_setid"]: (r["pipe_call_type"], r["queue_name"], r["pipe_queue_hops"], r["pipe_queue_total"],
                                  _exit_method(r["pipe_inout_final"]), *[r[f] for f in FLAGS]) for r in rows}


def test_second_rule_set(spark):
    calls = C.build_calls_v2(scenario_legs(spark))
    got = _collect(M.derive_analysis(calls, "reference", "v2"))
    assert got == V2_EXPECTED
    dup = {r["pipe_ctr_setid"] for r in calls.filter("dup_set").collect()}
    assert dup == {"g1"}


def test_first_rule_set(spark):
    calls = C.build_calls_v1(scenario_legs(spark))
    got = _collect(M.derive_analysis(calls, "reference", "v1"))
    assert got == V1_EXPECTED
    junk = {r["pipe_ctr_setid"]: r["pipe_ctr_junk"] for r in calls.filter("pipe_ctr_junk > 0").collect()}
    assert junk == {"g1": 1, "j1": 1}


def test_first_rule_set_corrected_fills_queue_path(spark):
    calls = C.build_calls_v1(scenario_legs(spark), semantics="corrected")
    row = calls.filter("pipe_ctr_setid = 'c1'").first()
    assert (row["pipe_queue_hops"], row["pipe_queue_total"]) == ("qa", 15)


def test_oldest_rule_set(spark):
    calls, clean, junk = C.build_calls_v0(scenario_legs(spark))
    assert {r[0] for r in calls.select("pipe_ctr_setid").collect()} == set(V1_EXPECTED)
    got = {r["contactid"]: r["reason"] for r in junk.collect()}
    assert got == {
        "c2": "DISCONNECT CTR", "d3": "DISCONNECT CTR", "h1": "DISCONNECT CTR", "m2": "DISCONNECT CTR",
        "g2": "DUPLICATE OF PREVIOUS CTR", "j2": "OUTBOUND NOT POSITION 1 IN CTR SET",
        "f2": "INBOUND TRANSFER TO CONTACT_FLOW_DISCONNECT",
    }
    assert clean.count() + junk.count() == 25


@pytest.mark.parametrize("semantics,expected", [("reference", -86160), ("corrected", 240)])
def test_elapsed_time_across_midnight(spark, semantics, expected):
    legs = scenario_legs(spark).filter("contactid = 'l1'")
    assert M.elapsed_time(legs, semantics).first()["pipe_time_total"] == expected


def test_one_row_per_call_and_repartition_invariance(spark):
    legs = scenario_legs(spark)
    a = C.build_calls_v2(legs)
    b = C.build_calls_v2(legs.repartition(7, "queue_name"))
    assert a.count() == a.select("pipe_ctr_setid").distinct().count()
    assert sorted(a.collect()) == sorted(b.collect())


def test_flag_laws(spark):
    df = M.derive_analysis(C.build_calls_v2(scenario_legs(spark)))
    bad = df.filter((F.col("pipe_flag_queued") + F.col("pipe_flag_queuednot") != 1)
                    | (F.col("pipe_flag_inbound") + F.col("pipe_flag_outbound") + F.col("pipe_flag_other") != 1))
    assert bad.count() == 0
