"""Audits and journeys against plain walks over the same rows."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from switchboard.operators.validate import PHONE_SHEET
from switchboard.plans import queries as Q
from switchboard.sources.tables import Tables


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def day(text, parts=False):
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10])) if parts else dt.date.fromisoformat(text[:10])
    except (TypeError, ValueError):
        return None


def plain_audit(lookup, rows):
    periods = [(key, day(a, True), day(b, True), service, b is None) for key, a, b, service in rows]
    periods = [p for p in periods if p[0] is not None and p[1] and (p[2] or p[4])]
    until = lambda p: p[2] or dt.date.max
    out = []
    for i, p in enumerate(periods):
        back = until(p) < p[1]
        n = 0 if back else sum(q[0] == p[0] and until(q) >= q[1] and q[1] <= until(p) and until(q) >= p[1]
                               for j, q in enumerate(periods) if j != i)
        if back or n:
            out.append((lookup, *p[:4], back, n))
    return Counter(out)


def test_journeys(spark, folder):
    rows = Tables(spark, folder).legs().select("contactid", "initialcontactid", "nextcontactid", "previouscontactid").collect()
    near = defaultdict(set)
    for contact, *others in rows:
        for other in [contact, *others]:
            if contact and other:
                near[contact].add(other)
                near[other].add(contact)
    contacts, want, seen = {r[0] for r in rows} - {None, ""}, set(), set()
    for start in near:
        if start in seen:
            continue
        journey, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - journey
            journey |= new
            todo += new
        seen |= journey
        held = journey & contacts
        want |= {(c, min(journey), len(held), len(journey - held)) for c in held}
    assert {tuple(r) for r in Q.link_contact_journeys(spark, folder).collect()} == want


def seconds(text):
    try:
        return int(dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.UTC).timestamp())
    except (TypeError, ValueError):
        return None


def plain_violations(legs):
    sets, found = defaultdict(list), []
    for leg in legs:
        sets[leg["initialcontactid"] or leg["contactid"]].append(leg)
    same = ("initiationmethod", "initiationtimestamp", "disconnectreason", "disconnecttimestamp")
    for name, own in sets.items():
        own.sort(key=lambda leg: (leg["initiationtimestamp"], leg["contactid"]))
        kept = [b for a, b in zip([None, *own], own) if a is None or any(a[c] != b[c] for c in same)]
        if own[0]["initiationmethod"] == "OUTBOUND" and len(kept) > 1:
            found.append(("OUTBOUND LEGS", name, None, len(kept), None))
        for a, b in zip(kept, kept[1:]) if own[0]["initiationmethod"] == "INBOUND" else ():
            ended, began = seconds(a["disconnecttimestamp"]), seconds(b["initiationtimestamp"])
            if b["initiationmethod"] == "TRANSFER" and ended and began and ended > began:
                found.append(("TRANSFER OVERLAP", name, b["contactid"], len(kept), ended - began))
    return Counter(found)


def test_queue_peaks(spark, folder):
    waits = set()
    for leg in Tables(spark, folder).legs().collect():
        end = leg["disconnecttimestamp"] if leg["queue_dequeuetimestamp"] is None else leg["queue_dequeuetimestamp"]
        a, b = seconds(leg["queue_enqueuetimestamp"]), seconds(end)
        if leg["queue_name"] is not None and a and b and a < b:
            waits.add((leg["initialcontactid"] or leg["contactid"], leg["queue_name"], a, b))
    present = defaultdict(Counter)
    for _, queue, a, b in waits:
        for second in range(a, b):
            present[queue, second // 86400][second % 86400] += 1
    want = set()
    for (queue, on), counts in present.items():
        peak = max(counts.values())
        at = min(s for s, n in counts.items() if n == peak)
        want.add((queue, dt.date(1970, 1, 1) + dt.timedelta(on), peak, str(dt.time(at // 3600, at // 60 % 60, at % 60)), sum(counts.values())))
    assert want and {tuple(r) for r in Q.queue_peak_waiting(spark, folder).collect()} == want
