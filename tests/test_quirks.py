"""Established behaviours kept in reference mode and their corrected counterparts.

Every input row below is made up for the test.
"""

from switchboard.functions.dates import is_real_date
from switchboard.functions.numbers import whole_number
from switchboard.operators.enrich import service_flags
from switchboard.operators.lookups import service_flag_map
from switchboard.operators import enrich as E
from switchboard.operators import measures as M
from switchboard.operators import reports as R
from switchboard.operators import validate as V

WAIT_COLS = ("contactid string, queue_duration string, agent_connectedtoagenttimestamp string, "
             "queue_enqueuetimestamp string, agent_agentinteractionduration string, "
             "agent_aftercontactworkduration string, agent_customerholdduration string")


def _waits(spark):
    t = "2026-03-01T10:00:00Z"
    return spark.createDataFrame([
        ("long", "100", t, t, "60", "0", "0"),   # 100 s: before '21' as text
        ("short", "9", t, t, "60", "0", "0"),    # 9 s: after '21' as text
        ("exact", "20", t, t, "60", "0", "0"),
    ], WAIT_COLS)


def test_waits_compare_as_text_in_reference_mode(spark):
    got = {r["contactid"]: r["pipe_flag_answerin20"] for r in M.threshold_flags(_waits(spark)).collect()}
    assert got == {"long": 1, "short": 0, "exact": 1}


def test_waits_compare_as_numbers_when_corrected(spark):
    got = {r["contactid"]: r["pipe_flag_answerin20"]
           for r in M.threshold_flags(_waits(spark), semantics="corrected").collect()}
    assert got == {"long": 0, "short": 1, "exact": 1}


def test_null_keys_match_in_reference_mode_only(spark):
    calls = spark.createDataFrame([("c1", None)], "contactid string, queue_name string")
    queues = spark.createDataFrame([(None, "Orphan service", "no queue")],
                                   "ref_queue string, ref_queue_service string, ref_queue_description string")
    assert E.join_queues(calls, queues).first()["ref_queue_service"] == "Orphan service"
    assert E.join_queues(calls, queues, null_safe=False).first()["ref_queue_service"] is None


def test_vanished_rows_do_not_publish(spark):
    sheet = spark.createDataFrame([("+1", "me", "2026-01-01", None, "Svc", "d")],
                                  "phone_number string, added_by string, date_added string, date_removed string, "
                                  "service string, description string")
    published = spark.createDataFrame([("+1", "2026-01-01", "Svc"), ("+2", "2026-01-01", "Svc")],
                                      "ref_phone string, ref_phone_start string, ref_phone_service string")
    row = V.count_changes(sheet, published, V.PHONE_SHEET).first()
    assert (row["new_rows"], row["vanished_rows"], row["published"]) == (0, 1, False)


def test_crosstab_data_equal_to_markers_stays_data(spark):
    df = spark.createDataFrame([("TOTAL", "x"), ("a", None), (None, "x")], "s string, h string")
    totals = [r for r in R.crosstab(df, "s", "h").collect() if r["side"] == "TOTAL" and r["header_kind"] == 0]
    assert sorted((r["side_kind"], r["n"]) for r in totals) == [(0, 3), (1, 1)]


def test_crosstab_takes_any_number_and_kind_of_values(spark):
    values = [f"v{i}" for i in range(501)] + ["v1.2", "Yes", "YES", "N/A", None]
    cells = {(r["header"], r["header_kind"]): r["n"] for r in
             R.crosstab(spark.createDataFrame([("a", v) for v in values], "s string, h string"), "s", "h").collect() if r["side_kind"] == 1}
    assert len(cells) == len(values) + 1
    assert cells["TOTAL", 0] == len(values) and cells["N/A", 1] == cells["N/A", 2] == cells["Yes", 1] == 1


def test_text_that_is_not_a_decimal_number_is_null(spark):
    want = {"37": 37, "37.0": 37, " 5 ": 5, "-2.9": -2, "1e3": 1000, ".5": 0, "9007199254740993": 9007199254740993,
            "12d": None, "0x1p3": None, "1f": None, "": None, "NaN": None, "Infinity": None, "1 2": None}
    df = spark.createDataFrame([(k,) for k in want], "t string")
    assert {r["t"]: r["n"] for r in df.select("t", whole_number("t").alias("n")).collect()} == want
    dates = spark.createDataFrame([("2026-1d-05",), ("2026-01-05",)], "t string")
    assert [r[0] for r in dates.orderBy("t").select(is_real_date("t")).collect()] == [True, False]


def test_services_that_share_a_flag_both_set_it(spark):
    catalog = spark.createDataFrame([("A", "f"), ("B", "f"), ("C", None)], "valid_service string, flag_name string")
    flags = service_flag_map(catalog)
    assert flags == {"f": ["A", "B"]}
    calls = spark.createDataFrame([("A", None), (None, "B"), ("C", "C"), (None, None)], "ref_phone_service string, ref_queue_service string")
    assert [r["pipe_dataset_f"] for r in service_flags(calls, flags).collect()] == [1, 1, 0, 0]
