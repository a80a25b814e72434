"""Hand-traced call scenarios: 14 calls in 25 legs.

Every leg here is made up for the tests.  Leg 1 of a call starts at
2024-01-02T10:00:00Z, each later leg 300 s after the one before, and a leg
lasts 240 s.  A leg with a queue has enqueue and dequeue times; an answered
leg has an agent and an agent-connect time.
"""

from __future__ import annotations

import datetime as dt

from switchboard.schema import LEG_COLUMNS

# (leg, method, queue, wait, answered) per call, in leg order.
CALLS = {
    "a": [("a1", "INBOUND", "qa", "9", True)],
    "b": [("b1", "INBOUND", "qa", "100", False)],
    "c": [("c1", "INBOUND", "qa", "15", True), ("c2", "DISCONNECT", None, None, False)],
    "d": [("d1", "INBOUND", "qa", "30", False), ("d2", "QUEUE_TRANSFER", "qb", "12", True),
          ("d3", "DISCONNECT", None, None, False)],
    "e": [("e1", "INBOUND", "qa", "100", True), ("e2", "TRANSFER", "qb", "20", True)],
    "f": [("f1", "OUTBOUND", None, None, True), ("f2", "TRANSFER", None, None, False)],
    "g": [("g1", "INBOUND", "qa", "10", True), ("g2", "INBOUND", "qa", "10", True)],
    "h": [("h1", "DISCONNECT", None, None, False)],
    "i": [("i1", "CALLBACK", "qa", "10", True)],
    "j": [("j1", "OUTBOUND", None, None, True), ("j2", "OUTBOUND", None, None, True)],
    "k": [("k1", "INBOUND", None, None, False), ("k2", "QUEUE_TRANSFER", "qb", "20", True)],
    "l": [("l1", "INBOUND", None, None, False)],
    "m": [("m1", "QUEUE_TRANSFER", "qb", "10", True), ("m2", "DISCONNECT", None, None, False)],
    "n": [("n1", "INBOUND", "qa", "2", False), ("n2", "QUEUE_TRANSFER", "qb", "3", False),
          ("n3", "QUEUE_TRANSFER", "qc", "4", False)],
}


def _ts(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def scenario_rows() -> list[dict]:
    rows = []
    for call, legs in CALLS.items():
        base = dt.datetime(2024, 1, 2, 10, 0, 0)
        if call == "l":
            base = dt.datetime(2024, 1, 2, 23, 59, 0)
        first = "m0" if call == "m" else legs[0][0]
        for i, (leg, method, queue, wait, answered) in enumerate(legs):
            # The duplicate leg repeats the times of the leg before it.
            offset = 0 if leg == "g2" else 300 * i
            start = base + dt.timedelta(seconds=offset)
            row = {c: None for c in LEG_COLUMNS}
            row.update({
                "channel": "VOICE",
                "contactid": leg,
                "initialcontactid": None if (i == 0 and call != "m") else first,
                "initiationmethod": method,
                "disconnectreason": "CUSTOMER_DISCONNECT",
                "initiationtimestamp": _ts(start),
                "connectedtosystemtimestamp": _ts(start),
                "disconnecttimestamp": _ts(start + dt.timedelta(seconds=240)),
                "lastupdatetimestamp": _ts(start + dt.timedelta(seconds=260)),
                "systemendpoint_address": "+440000000001",
                "queue_name": queue,
                "queue_duration": wait,
            })
            if queue:
                row["queue_enqueuetimestamp"] = _ts(start + dt.timedelta(seconds=5))
                row["queue_dequeuetimestamp"] = _ts(start + dt.timedelta(seconds=5 + int(wait)))
            if answered:
                row["agent_username"] = "agent.one@example.org"
                row["agent_connectedtoagenttimestamp"] = _ts(start + dt.timedelta(seconds=30))
                row["agent_agentinteractionduration"] = "120"
            rows.append(row)
    return rows


def scenario_legs(spark):
    schema = ", ".join(f"{c} string" for c in LEG_COLUMNS)
    rows = scenario_rows()
    return spark.createDataFrame([tuple(r[c] for c in LEG_COLUMNS) for r in rows], schema)
