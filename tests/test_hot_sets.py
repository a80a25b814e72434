"""Call sets too large for one task take the ranked path and give the same calls."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from switchboard.operators import calls as C
from switchboard.operators.hot_sets import by_heat, find_hot_sets, rank_legs
from switchboard.operators.legs import (
    drop_adjacent_duplicates,
    first_method,
    leg_order,
    number_legs,
    set_id,
    with_previous,
    with_set_facts,
    with_set_id,
)
from switchboard.schema import LEG_COLUMNS, SET_ID
from switchboard.sources.tables import Tables
from tests.scenarios import scenario_rows

HOT_LEGS = 2000
METHODS = ["QUEUE_TRANSFER", "TRANSFER", "DISCONNECT", "QUEUE_TRANSFER", None, "OUTBOUND"]


def _hot_rows() -> list[dict]:
    """One made-up call set of 2000 legs: transfers, disconnects, repeats and tied starts."""
    base = dt.datetime(2024, 3, 4, 8, 0, 0)
    rows = []
    for i in range(HOT_LEGS):
        # Every seventh leg repeats the previous leg's start; every eleventh
        # repeats its whole fingerprint, so it is an adjacent duplicate.
        step = i - 1 if i % 7 == 0 and i else i
        start = base + dt.timedelta(seconds=step)
        method = "INBOUND" if i == 0 else METHODS[i % len(METHODS)]
        if i % 11 == 0 and i:
            method = rows[-1]["initiationmethod"]
            start = dt.datetime.strptime(rows[-1]["initiationtimestamp"], "%Y-%m-%dT%H:%M:%SZ")
        row = {c: None for c in LEG_COLUMNS}
        row.update({
            "channel": "VOICE",
            "contactid": f"hot-{i:05d}",
            "initialcontactid": None if i == 0 else "hot-00000",
            "initiationmethod": method,
            "disconnectreason": "CUSTOMER_DISCONNECT" if i % 3 else "CONTACT_FLOW_DISCONNECT",
            "initiationtimestamp": start.strftime("%Y-%m-%dT%H:%M:%SZ"),
            "disconnecttimestamp": (start + dt.timedelta(seconds=40)).strftime("%Y-%m-%dT%H:%M:%SZ"),
            "lastupdatetimestamp": (start + dt.timedelta(seconds=50)).strftime("%Y-%m-%dT%H:%M:%SZ"),
            "queue_name": f"q{i % 5}" if i % 4 else None,
            "queue_duration": str(i % 30) if i % 4 else None,
        })
        rows.append(row)
    return rows


@pytest.fixture(scope="module")
def mixed_legs(spark):
    schema = ", ".join(f"{c} string" for c in LEG_COLUMNS)
    rows = scenario_rows() + _hot_rows()
    return spark.createDataFrame([tuple(r[c] for c in LEG_COLUMNS) for r in rows], schema)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_only_the_large_set_is_hot(mixed_legs):
    assert find_hot_sets(mixed_legs, set_id(), min_rows=500) == ["hot-00000"]
    assert find_hot_sets(mixed_legs, set_id(), min_rows=HOT_LEGS) == []


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_ranks_equal_the_window_row_number_across_tasks(mixed_legs, partitions):
    legs = with_set_id(mixed_legs)
    ranked = rank_legs(legs, [SET_ID], leg_order(), partitions=partitions).select("contactid", "_rn", "_n")
    w = Window.partitionBy(SET_ID).orderBy(*leg_order())
    expected = legs.select("contactid", F.row_number().over(w).alias("_rn"),
                           F.count(F.lit(1)).over(Window.partitionBy(SET_ID)).alias("_n"))
    assert _bag(ranked) == _bag(expected)


BUILDERS = {
    "v2": C.build_calls_v2,
    "v1": C.build_calls_v1,
    "v1 corrected": lambda legs, **kw: C.build_calls_v1(legs, semantics="corrected", **kw),
}


@pytest.mark.parametrize("rule_set", sorted(BUILDERS))
def test_hot_set_routing_gives_the_window_calls(mixed_legs, rule_set):
    build = BUILDERS[rule_set]
    routed = build(mixed_legs, hot_rows=500)
    windows = build(mixed_legs, route="windows")
    assert routed.columns == windows.columns
    assert _bag(routed) == _bag(windows)
    assert routed.filter(F.col("pipe_ctr_setid_orig") == "hot-00000").count() > 1


def test_leg_numbers_of_a_hot_set_equal_the_window_numbers(mixed_legs):
    legs = with_set_id(mixed_legs)
    routed = number_legs(legs, hot_rows=500)
    assert routed.columns == number_legs(legs, route="windows").columns
    assert _bag(routed) == _bag(number_legs(legs, route="windows"))


@pytest.mark.parametrize("rule_set", sorted(BUILDERS))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ranked_route_matches_windows_on_tables(spark, data_root, folder, rule_set):
    build = BUILDERS[rule_set]
    legs = Tables(spark, os.path.join(data_root, folder)).legs()
    assert _bag(build(legs, route="ranked")) == _bag(build(legs, route="windows"))


LEG_STEPS = {
    "set facts": lambda legs, **kw: with_set_facts(
        legs, {"first": first_method(), "start": F.min("initiationtimestamp"), "legs": F.count(F.lit(1))}, **kw),
    "previous leg": lambda legs, **kw: with_previous(legs, "initiationmethod", "before", **kw),
    "adjacent duplicates": lambda legs, **kw: drop_adjacent_duplicates(legs, **kw),
    "first rule set split": lambda legs, **kw: C.split_v1(legs, **kw),
    "first rule set junk removal": lambda legs, **kw: C.remove_junk_v1(legs, **kw),
    "transfer promotion": lambda legs, **kw: C.promote_transfers(legs, **kw),
}


@pytest.mark.parametrize("step", sorted(LEG_STEPS))
def test_leg_steps_route_a_hot_set_to_the_window_result(mixed_legs, step):
    legs = with_set_id(mixed_legs)
    routed = LEG_STEPS[step](legs, hot_rows=500)
    windows = LEG_STEPS[step](legs, route="windows")
    assert sorted(routed.columns) == sorted(windows.columns)
    assert _bag(routed.select(*windows.columns)) == _bag(windows)


def _v0_bags(legs, **kw):
    return [_bag(df) for df in C.build_calls_v0(legs, **kw)]


def test_oldest_rule_set_routes_a_hot_set_to_the_same_outputs(mixed_legs):
    calls, clean, junk = _v0_bags(mixed_legs, hot_rows=500)
    assert [calls, clean, junk] == _v0_bags(mixed_legs, route="windows")
    assert sum(junk.values()) > 0 and sum(calls.values()) > 1


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_oldest_rule_set_ranked_route_matches_windows_on_tables(spark, data_root, folder):
    legs = Tables(spark, os.path.join(data_root, folder)).legs()
    assert _v0_bags(legs, route="ranked") == _v0_bags(legs, route="windows")


def test_one_split_sends_each_set_down_one_route(mixed_legs):
    legs = with_set_id(mixed_legs)
    routed = by_heat(legs, F.col(SET_ID), lambda df, route: df.withColumn("route", F.lit(route)), min_rows=500)
    seen = {(r[SET_ID] == "hot-00000", r["route"]) for r in routed.select(SET_ID, "route").distinct().collect()}
    assert seen == {(True, "ranked"), (False, "windows")}
    assert routed.count() == legs.count()


def test_unknown_route_is_refused(mixed_legs):
    with pytest.raises(ValueError):
        C.build_calls_v2(mixed_legs, route="fastest")


@pytest.mark.parametrize("route", ["windows", "ranked"])
def test_calls_with_few_columns_are_the_whole_calls_cut(spark, mixed_legs, route):
    """Also where made-up legs tie and differ only in a column that is left out."""
    tied = mixed_legs.where("contactid in ('a1', 'd2', 'e2')")
    legs = mixed_legs.unionByName(tied.withColumns({"attributes_outcome": F.lit("other"), "agent_agentinteractionduration": F.lit("77")}))
    few = ["queue_name", "agent_agentinteractionduration"]
    cut = C.build_calls_v2(legs, route=route, columns=few)
    assert set(LEG_COLUMNS) & set(cut.columns) == set(few)
    assert _bag(cut) == _bag(C.build_calls_v2(legs, route=route).select(*cut.columns))
