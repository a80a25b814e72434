"""Fan-out guard and conflict policy of the enrichment, on small tables built here.

All names, numbers and codes below are made up for the test.
"""

import pytest

from switchboard.operators import enrich as E

LEG_COLS = "contactid string, initiationtimestamp string, agent_username string, attributes_formember string, " \
           "queue_name string, systemendpoint_address string, transferredtoendpoint_address string"


def _lookups(spark, members_rows):
    phone = spark.createDataFrame(
        [("+100", "2026-01-01", "2026-12-31", "Svc A", "desc")],
        "ref_phone string, ref_phone_start string, ref_phone_finish string, ref_phone_service string, "
        "ref_phone_description string")
    from switchboard.operators.lookups import phone_periods
    return E.LookupSet(
        phone=phone_periods(phone, "2026-06-30"),
        queues=spark.createDataFrame([("q1", "Svc A", "queue one")],
                                     "ref_queue string, ref_queue_service string, ref_queue_description string"),
        agents=spark.createDataFrame([("a1", "Agent One", "M1", "Office")],
                                     "okta_id string, ref_okta_advisername string, ref_okta_member string, "
                                     "ref_okta_office string"),
        members=spark.createDataFrame(members_rows, "member_aws string, ref_lss_fullname string, ref_lss_shortname string"),
        advice_groups=spark.createDataFrame([("M1", "G1")], "member_aws string, member_group string"),
        single_queues=spark.createDataFrame([("q1", "S1")], "single_queue string, single_group string"),
        sub_services=spark.createDataFrame([("+100", "Sub A")], "ref_alink_phone string, ref_alink_service string"),
    )


@pytest.fixture
def calls(spark):
    return spark.createDataFrame([
        ("c1", "2026-03-01T10:00:00Z", "a1", "M1", "q1", "+100", None),
        ("c2", "2026-03-02T10:00:00Z", "a1", "M2", "q1", "+100", None),
    ], LEG_COLS)


def test_exact_copies_do_not_stop_or_repeat(spark, calls):
    lookups = _lookups(spark, [("M1", "One", "ONE"), ("M1", "One", "ONE"), ("M2", "Two", "TWO")])
    out = E.enrich_calls(calls, lookups)
    assert out.count() == 2
    names = {r["contactid"]: r["ref_lss_fullname"] for r in out.collect()}
    assert names == {"c1": "One", "c2": "Two"}


def test_differing_rows_of_a_used_key_stop(spark, calls):
    lookups = _lookups(spark, [("M1", "One", "ONE"), ("M1", "One (renamed)", "ONE"), ("M2", "Two", "TWO")])
    with pytest.raises(E.FanoutError):
        E.enrich_calls(calls, lookups)
    with pytest.raises(E.FanoutError):
        E.enrich_calls(calls, lookups, legs=calls)


def test_unmatched_policy_keeps_rows_and_leaves_conflicts_empty(spark, calls):
    lookups = _lookups(spark, [("M1", "One", "ONE"), ("M1", "One (renamed)", "ONE"), ("M2", "Two", "TWO")])
    out = E.enrich_calls(calls, lookups, on_conflict="unmatched")
    names = {r["contactid"]: r["ref_lss_fullname"] for r in out.collect()}
    assert names == {"c1": None, "c2": "Two"}


def test_repeated_key_used_only_by_a_dropped_leg_passes(spark, calls):
    # The legs use M3, repeated in the lookup, but no call carries it: the
    # cheap check on legs fails, and the exact check on calls must let it pass.
    legs = calls.unionByName(spark.createDataFrame(
        [("c3", "2026-03-03T10:00:00Z", None, "M3", None, "+100", None)], LEG_COLS))
    lookups = _lookups(spark, [("M1", "One", "ONE"), ("M3", "Three", "A"), ("M3", "Three b", "B")])
    out = E.enrich_calls(calls, lookups, legs=legs)
    assert out.count() == 2


def test_unknown_policy_is_refused(spark, calls):
    with pytest.raises(ValueError):
        E.enrich_calls(calls, _lookups(spark, [("M1", "One", "ONE")]), on_conflict="first")


def test_lookups_over_the_size_limit_are_not_broadcast(spark, calls):
    lookups = _lookups(spark, [("M1", "One", "ONE"), ("M2", "Two", "TWO")]).broadcast(max_rows=1)
    assert "members" not in lookups.small and "phone" in lookups.small
    out = E.enrich_calls(calls, lookups)
    names = {r["contactid"]: r["ref_lss_fullname"] for r in out.collect()}
    assert names == {"c1": "One", "c2": "Two"}
