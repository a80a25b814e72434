"""Monthly service report and shared call ids on small tables worked out by hand."""

import os

from pyspark.sql import functions as F

from switchboard.operators.reports import count_shared_ids, service_monthly_performance
from switchboard.plans import queries as Q


def test_service_report_by_hand(spark):
    rows = [("INBOUND", "2026-01", "Debt", "Tax", 1, 1, "20", 100), ("INBOUND", "2026-01", "Debt", None, 1, 1, "21", 50),
            ("INBOUND", "2026-01", None, "Debt", 1, 0, "3", 0), ("INBOUND", "2026-01", None, None, 0, 1, None, 9),
            ("OUTBOUND", "2026-01", "Debt", None, 1, 1, "1", 1)]
    calls = spark.createDataFrame(rows, "initiationmethod string, pipe_when_month string, ref_phone_service string, ref_queue_service string, "
                                        "pipe_flag_queued int, pipe_flag_answer int, pipe_queue_total string, pipe_talk_total long")
    assert {tuple(r) for r in service_monthly_performance(calls).collect()} == {
        ("2026-01", "Debt", 3, 3, 2, 1, 1, 1 / 3, 75.0), ("2026-01", None, 1, 0, 0, 0, 0, None, None)}


def test_shared_ids_by_hand(spark):
    legs = spark.createDataFrame([("a", None), ("b", "a"), ("c", None)], "contactid string, initialcontactid string")
    calls = lambda *ids: spark.createDataFrame([(i,) for i in ids], "pipe_ctr_setid string")
    found = count_shared_ids(legs, calls("a", "x"), calls("a", "a", "x", "y"))
    assert {tuple(r) for r in found.collect()} == {(True, True, True, 1), (True, False, False, 1), (False, True, True, 1), (False, False, True, 1)}


def test_reports_add_up(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    calls = Q.build_calls_v2(spark, folder)
    report = Q.service_monthly_performance(spark, folder)
    assert report.agg(F.sum("calls")).first()[0] == calls.where("initiationmethod = 'INBOUND'").count()
    assert report.where("queued <> answered + abandoned").count() == 0
    shared = Q.count_rule_set_mismatches(spark, folder)
    assert shared.where("in_v2").agg(F.sum("ids")).first()[0] == calls.select("pipe_ctr_setid").distinct().count()
