"""The first rule set against a plain sequential version of its rules.

The sequential version walks each call set's legs in order with ordinary
Python: no windows, no aggregates.  Both must give the same calls, column
for column, on the smallest tables and on the tables with nulls, repeated
rows and repeated keys.
"""

import math
import os
from collections import Counter, defaultdict

import pytest

from switchboard.operators import calls as C
from switchboard.operators.legs import tie_break
from switchboard.schema import LEG_COLUMNS, V1_FINAL_LEG_COLUMNS, V1_FIRST_LEG_COLUMNS
from switchboard.sources.tables import Tables

START = "initiationtimestamp"


def _na(v):
    return "NA" if v is None else v


def _whole(v):
    """Text read as a number and cut towards zero; None when it is not a number."""
    if v is None:
        return None
    try:
        x = float(v.strip())
    except ValueError:
        return None
    if math.isnan(x) or math.isinf(x) or abs(x) >= 2 ** 63:
        return None
    return int(x)


def _label(leg):
    return f"{_na(leg['initiationmethod'])} : {_na(leg['disconnectreason'])}"


def _fingerprint(leg):
    return ":".join(_na(leg[c]) for c in ("initiationmethod", START, "disconnectreason", "disconnecttimestamp"))


def _calls_of_set(set_id, legs):
    legs = sorted(legs, key=lambda r: (r[START] is None, r[START] or "", r["contactid"], r["_tb"]))
    n = len(legs)
    leg1 = legs[0]["initiationmethod"]
    if n == 1:
        set_type = legs[0]["initiationmethod"]
    else:
        set_type = leg1 if leg1 in ("INBOUND", "OUTBOUND") else "OTHER"
    reasons, previous = [], None
    for i, leg in enumerate(legs):
        fp = _fingerprint(leg)
        if n == 1:
            reason = "SINGLE CTR DISCONNECT" if leg["initiationmethod"] == "DISCONNECT" else ""
        elif i > 0 and fp == previous:
            reason = "DUPLICATE OF PREVIOUS CTR"
        elif i > 0 and leg["initiationmethod"] == "OUTBOUND":
            reason = "OUTBOUND NOT CTR 1"
        else:
            reason = ""
        reasons.append(reason)
        previous = fp
    junk = sum(1 for r in reasons if r)
    kept = [(i + 1, leg) for i, (leg, r) in enumerate(zip(legs, reasons)) if not r]
    calls = defaultdict(list)
    for number, leg in kept:
        promoted = len(kept) > 1 and set_type == "INBOUND" and leg["initiationmethod"] == "TRANSFER"
        kind = "single" if len(kept) == 1 or promoted else ("out" if set_type == "OUTBOUND" else "in")
        calls[(leg["contactid"] if promoted else set_id, kind)].append((number, leg))
    out = []
    for (call_id, kind), call_legs in calls.items():
        exit_label = "" if kind == "single" else (_label(call_legs[-1][1]) if len(call_legs) > 1 else None)
        if kind == "single":
            chosen = call_legs
        elif kind == "out":
            chosen = call_legs[:1]
        else:
            chosen = [(k, leg) for k, leg in call_legs if leg["initiationmethod"] not in (None, "DISCONNECT")]
        if not chosen:
            continue
        (first_number, first), (_, final) = chosen[0], chosen[-1]
        if len(chosen) > 1:
            hops = ", ".join(_na(leg["queue_name"]) for _, leg in chosen)
            durations = ", ".join(_na(leg["queue_duration"]) for _, leg in chosen)
            waits = [_whole(leg["queue_duration"]) for _, leg in chosen]
            total = None if any(w is None for w in waits) else sum(waits)
        elif kind != "in":
            hops, durations, total = final["queue_name"], final["queue_duration"], _whole(final["queue_duration"])
        else:
            hops = durations = total = None
        row = {
            "pipe_ctr_setid": call_id, "pipe_ctr_setid_orig": set_id, "pipe_call_type": set_type,
            "pipe_ctr_orig": n, "pipe_ctr_junk": junk, "pipe_ctr_junk_reason": reasons[-1],
            "pipe_ctr_legid": first_number, "pipe_ctr_type": "only" if len(chosen) == 1 else "multiple",
            "pipe_inout_first": _label(first), "pipe_inout_final": exit_label,
            **{c: first[c] for c in V1_FIRST_LEG_COLUMNS}, **{c: final[c] for c in V1_FINAL_LEG_COLUMNS},
            "pipe_queue_hops": hops, "pipe_queue_duration": durations, "pipe_queue_total": total,
        }
        out.append(row)
    return out


def _brute_force_calls(rows):
    sets = defaultdict(list)
    for row in rows:
        set_id = row["contactid"] if row["initialcontactid"] is None else row["initialcontactid"]
        sets[set_id].append(row)
    return [call for set_id, legs in sets.items() for call in _calls_of_set(set_id, legs)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_first_rule_set_equals_its_sequential_rules(spark, data_root, folder):
    legs = Tables(spark, os.path.join(data_root, folder)).legs().select(*LEG_COLUMNS)
    rows = [r.asDict() for r in legs.withColumn("_tb", tie_break()).collect()]
    calls = C.build_calls_v1(legs)
    columns = calls.columns
    got = Counter(tuple(r) for r in calls.collect())
    want = Counter(tuple(row[c] for c in columns) for row in _brute_force_calls(rows))
    assert sum(got.values()) == sum(want.values())
    assert got == want
