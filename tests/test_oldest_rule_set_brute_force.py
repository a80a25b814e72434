"""The oldest rule set against a plain sequential version of its rules.

Calls, clean legs and quarantined legs are compared column for column with
what a walk over each call set's legs in order gives, on the smallest tables
and on the tables with nulls, repeated rows and repeated keys.
"""

import os
from collections import Counter, defaultdict

import pytest

from switchboard.operators import calls as C
from switchboard.operators.legs import tie_break
from switchboard.schema import LEG_COLUMNS, V0_FINAL_LEG_COLUMNS, V0_FIRST_LEG_COLUMNS
from switchboard.sources.tables import Tables
from tests.test_first_rule_set_brute_force import START, _fingerprint, _na, _whole


def _set_type(legs):
    methods = {leg["initiationmethod"] for leg in legs}
    return "INBOUND" if "INBOUND" in methods else "OUTBOUND" if "OUTBOUND" in methods else "OTHER"


def _reason(leg, rest, position, previous):
    """Quarantine reason of a leg that is not a DISCONNECT leg (None when clean)."""
    if len(rest) < 2:
        return None
    method, kind = leg["initiationmethod"], _set_type(rest)
    transfer = method == "TRANSFER"
    if kind == "OUTBOUND" and transfer and leg["disconnectreason"] in ("CONTACT_FLOW_DISCONNECT", "CUSTOMER_DISCONNECT"):
        return "INBOUND TRANSFER TO CONTACT_FLOW_DISCONNECT"
    if kind == "OUTBOUND" and transfer and leg["agent_username"] is None:
        return "OUTBOUND BLANK TRANSFERS"
    if kind == "INBOUND" and transfer and leg["agent_username"] is None and leg["queue_name"] is None:
        return "INBOUND BLANK TRANSFERS"
    if position > 1 and method == "OUTBOUND":
        return "OUTBOUND NOT POSITION 1 IN CTR SET"
    if previous is not None and _fingerprint(leg) == previous:
        return "DUPLICATE OF PREVIOUS CTR"
    return None


def _walk_set(set_id, legs):
    legs = sorted(legs, key=lambda r: (r[START] is None, r[START] or "", r["contactid"], r["_tb"]))
    rest = [leg for leg in legs if leg["initiationmethod"] != "DISCONNECT"]
    marked, previous = {}, None
    for position, leg in enumerate(rest, start=1):
        marked[id(leg)] = _reason(leg, rest, position, previous)
        previous = _fingerprint(leg)
    reasons = [marked.get(id(leg), "DISCONNECT CTR") for leg in legs]
    junk = sum(1 for r in reasons if r is not None)
    set_type = _set_type(rest)
    clean = [leg for leg, r in zip(legs, reasons) if r is None]
    junk_legs = [(set_id, r, *(leg[c] for c in LEG_COLUMNS)) for leg, r in zip(legs, reasons) if r is not None]
    clean_legs = [(set_id, set_type, len(legs), junk, *(leg[c] for c in LEG_COLUMNS)) for leg in clean]
    calls = defaultdict(list)
    for leg in clean:
        promoted = len(clean) > 1 and leg["initiationmethod"] == "TRANSFER"
        calls[leg["contactid"] if promoted else set_id].append(leg)
    rows = []
    for call_id, call_legs in calls.items():
        first, final = call_legs[0], call_legs[-1]
        if len(call_legs) == 1:
            hops, durations, total = final["queue_name"], final["queue_duration"], _whole(final["queue_duration"])
        else:
            hops = ", ".join(_na(leg["queue_name"]) for leg in call_legs)
            durations = ", ".join(_na(leg["queue_duration"]) for leg in call_legs)
            waits = [_whole(leg["queue_duration"]) for leg in call_legs]
            total = None if any(w is None for w in waits) else sum(waits)
        rows.append({
            "pipe_ctr_setid": call_id, "pipe_ctr_setid_orig": set_id, "pipe_call_type": set_type,
            "pipe_ctr_orig": len(legs), "pipe_ctr_junk": junk,
            "pipe_ctr_type": "only" if len(call_legs) == 1 else "multiple",
            **{c: first[c] for c in V0_FIRST_LEG_COLUMNS}, **{c: final[c] for c in V0_FINAL_LEG_COLUMNS},
            "pipe_queue_hops": hops, "pipe_queue_duration": durations, "pipe_queue_total": total,
        })
    return rows, clean_legs, junk_legs


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_oldest_rule_set_equals_its_sequential_rules(spark, data_root, folder):
    legs = Tables(spark, os.path.join(data_root, folder)).legs().select(*LEG_COLUMNS)
    sets = defaultdict(list)
    for row in legs.withColumn("_tb", tie_break()).collect():
        row = row.asDict()
        sets[row["contactid"] if row["initialcontactid"] is None else row["initialcontactid"]].append(row)
    want_calls, want_clean, want_junk = [], Counter(), Counter()
    for set_id, set_legs in sets.items():
        rows, clean_legs, junk_legs = _walk_set(set_id, set_legs)
        want_calls += rows
        want_clean.update(clean_legs)
        want_junk.update(junk_legs)
    assert sum(want_junk.values()) > 0 and any(row["pipe_ctr_type"] == "multiple" for row in want_calls)
    calls, clean, junk = C.build_calls_v0(legs)
    assert Counter(tuple(r) for r in junk.collect()) == want_junk
    assert Counter(tuple(r) for r in clean.collect()) == want_clean
    assert Counter(tuple(r) for r in calls.collect()) == Counter(
        tuple(row[c] for c in calls.columns) for row in want_calls)
