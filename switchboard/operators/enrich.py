"""Enriching calls from the lookups.

Every lookup is a small dimension, so each join is a left join against a
broadcast copy whose row count was checked first (:class:`LookupSet`).  The
dialled-number join is a range join in effect: equal number, call date
between the period's start and finish.  With a broadcast build side Spark
plans it as a hash join on the number with the date test as a filter, so a
number carrying a tenth of all calls costs no more than any other.

Keys are compared as exact text; in ``reference`` mode a null key matches a
null lookup key (the established behaviour), in ``corrected`` mode it does not.
A lookup key listed twice would repeat calls, so :func:`guard_join_fanout`
runs before the joins and enrichment stops when it finds any.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.functions.dates import date_of_text
from switchboard.functions.numbers import flag
from switchboard.operators.lookups import (
    BROADCAST_MAX_ROWS,
    load_phone_lookup,
    load_queue_lookup,
    member_lookup,
    repeated_keys,
    sub_service_lookup,
    warn_repeated_keys,
)
from switchboard.schema import ANALYSIS_COLUMNS

log = logging.getLogger(__name__)


@dataclass
class LookupSet:
    """The lookups an enrichment joins, each checked and marked for broadcast."""

    phone: DataFrame
    queues: DataFrame
    agents: DataFrame
    members: DataFrame
    advice_groups: DataFrame
    single_queues: DataFrame
    sub_services: DataFrame
    # Lookups whose size was checked small enough to ship to every task;
    # the others are left to Spark's own join planning.
    small: frozenset[str] = field(default=frozenset(), compare=False)

    NAMES = ("phone", "queues", "agents", "members", "advice_groups", "single_queues", "sub_services")

    @classmethod
    def from_tables(cls, tables, as_of: _dt.date | str, max_rows: int = BROADCAST_MAX_ROWS) -> "LookupSet":
        """Load, check and size the lookups of a table folder (see :class:`~switchboard.sources.tables.Tables`)."""
        raw = cls(
            phone=load_phone_lookup(tables.phone_lookup, as_of),
            queues=load_queue_lookup(tables.queue_lookup),
            agents=tables.agents,
            members=member_lookup(tables.members),
            advice_groups=tables.advice_groups,
            single_queues=tables.single_queues,
            sub_services=sub_service_lookup(tables.sub_services),
        )
        warn_repeated_keys({name: getattr(raw, name) for name in ("agents", "members", "advice_groups", "single_queues", "sub_services")})
        return raw.broadcast(max_rows)

    def broadcast(self, max_rows: int = BROADCAST_MAX_ROWS) -> "LookupSet":
        """Mark each lookup of at most ``max_rows`` rows for broadcast, sizing all in one job.

        Each count reads at most ``max_rows + 1`` rows.  A larger lookup is
        left unmarked, so its joins shuffle both sides on the key instead.
        """
        sized = [getattr(self, n).limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).withColumn("lookup", F.lit(n))
                 for n in self.NAMES]
        counts = {r["lookup"]: r["n"] for r in reduce(DataFrame.unionByName, sized).collect()}
        too_big = frozenset(n for n in self.NAMES if counts[n] > max_rows)
        if too_big:
            log.warning("lookups %s exceed %d rows and are joined with a shuffle", sorted(too_big), max_rows)
        small = frozenset(self.NAMES) - too_big
        return replace(self, small=small).with_frames(**{n: getattr(self, n) for n in self.NAMES})

    def bounded_by(self, name: str, derived: DataFrame) -> DataFrame:
        """``derived`` (no more rows than lookup ``name``) hinted for broadcast when that lookup is small."""
        return F.broadcast(derived) if name in self.small else derived

    def with_frames(self, **frames: DataFrame) -> "LookupSet":
        """A copy with some lookups replaced; those checked small are marked for broadcast.

        Replacements only ever shrink a lookup (copies or conflicts removed),
        so a size checked before still bounds it.
        """
        hinted = {n: F.broadcast(df) if n in self.small else df for n, df in frames.items()}
        return replace(self, **hinted)


def _match(left: Column, right: Column, null_safe: bool) -> Column:
    return left.eqNullSafe(right) if null_safe else left == right


def _left_lookup(calls: DataFrame, lookup: DataFrame, call_key: str, lookup_key: str, take: dict[str, str],
                 null_safe: bool = True, extra: tuple[str, str, str] | None = None) -> DataFrame:
    """Left-join ``take`` (output name -> lookup column) matched on one key.

    ``extra`` = (call date column, start column, finish column) adds a
    both-ends-inclusive date condition.
    """
    cols = [F.col(lookup_key).alias("_lk_key")] + [F.col(src).alias(dst) for dst, src in take.items()]
    if extra:
        cols += [F.col(extra[1]).alias("_lk_start"), F.col(extra[2]).alias("_lk_finish")]
    lk = lookup.select(*cols)
    base = calls.drop(*[c for c in take if c in calls.columns])
    cond = _match(base[call_key], lk["_lk_key"], null_safe)
    if extra:
        cond = cond & base[extra[0]].between(lk["_lk_start"], lk["_lk_finish"])
    out = base.join(lk, cond, "left").drop("_lk_key")
    return out.drop("_lk_start", "_lk_finish") if extra else out


def join_agents(calls: DataFrame, agents: DataFrame, null_safe: bool = True) -> DataFrame:
    """Agent name, member centre and office from ``agent_username``."""
    return _left_lookup(calls, agents, "agent_username", "okta_id",
                        {"ref_okta_advisername": "ref_okta_advisername", "ref_okta_member": "ref_okta_member",
                         "ref_okta_office": "ref_okta_office"}, null_safe)


def join_members(calls: DataFrame, members: DataFrame) -> DataFrame:
    """Full and short name of the member centre the call was for (codes without a row are skipped)."""
    return _left_lookup(calls, member_lookup(members), "attributes_formember", "member_aws",
                        {"ref_lss_fullname": "ref_lss_fullname", "ref_lss_shortname": "ref_lss_shortname"},
                        null_safe=False)


def join_phone_service(calls: DataFrame, periods: DataFrame, number: str = "systemendpoint_address",
                       date: str = "pipe_when_date", out: str = "ref_phone_service") -> DataFrame:
    """The service that held ``number`` on the call date (see :func:`load_phone_lookup`)."""
    return _left_lookup(calls, periods, number, "ref_phone", {out: "ref_phone_service"}, null_safe=False,
                        extra=(date, "ref_phone_start", "ref_phone_finish"))


def join_transfer_service(calls: DataFrame, periods: DataFrame, date: str = "pipe_when_date") -> DataFrame:
    """The service that held the transfer number on the call date; a null number matches nothing."""
    return join_phone_service(calls, periods, number="transferredtoendpoint_address", date=date,
                              out="ref_transfer_service")


def join_queues(calls: DataFrame, queues: DataFrame, null_safe: bool = True) -> DataFrame:
    """Queue service and description; validity dates are not used."""
    return _left_lookup(calls, queues, "queue_name", "ref_queue",
                        {"ref_queue_service": "ref_queue_service", "ref_queue_description": "ref_queue_description"},
                        null_safe)


def join_advice_groups(calls: DataFrame, advice_groups: DataFrame, null_safe: bool = True) -> DataFrame:
    """Advice group of the member centre called and of the agent's member centre.

    Needs ``ref_okta_member`` (see :func:`join_agents`).
    """
    out = _left_lookup(calls, advice_groups, "attributes_formember", "member_aws",
                       {"ref_formember_advicegroup": "member_group"}, null_safe)
    return _left_lookup(out, advice_groups, "ref_okta_member", "member_aws",
                        {"ref_okta_advicegroup": "member_group"}, null_safe)


def join_single_queue(calls: DataFrame, single_queues: DataFrame, null_safe: bool = True) -> DataFrame:
    """Single-service group of the call's queue."""
    return _left_lookup(calls, single_queues, "queue_name", "single_queue", {"ref_single_group": "single_group"},
                        null_safe)


def join_sub_service(calls: DataFrame, sub_services: DataFrame, null_safe: bool = True) -> DataFrame:
    """Sub-service of the dialled number (pass kept seed rows, see :func:`sub_service_lookup`)."""
    return _left_lookup(calls, sub_services, "systemendpoint_address", "ref_alink_phone",
                        {"ref_alink_service": "ref_alink_service"}, null_safe)


def fanout_pairs(lookups: LookupSet, agent_member_role: bool = False) -> list[tuple[str, str, DataFrame, str]]:
    """(lookup name, call column, lookup, lookup key) of every keyed join."""
    pairs = [
        ("agents", "agent_username", lookups.agents, "okta_id"),
        ("members", "attributes_formember", lookups.members, "member_aws"),
        ("queue_lookup", "queue_name", lookups.queues, "ref_queue"),
        ("advice_groups", "attributes_formember", lookups.advice_groups, "member_aws"),
        ("single_queues", "queue_name", lookups.single_queues, "single_queue"),
        ("sub_services", "systemendpoint_address", lookups.sub_services, "ref_alink_phone"),
    ]
    if agent_member_role:
        pairs.append(("advice_groups", "ref_okta_member", lookups.advice_groups, "member_aws"))
    return pairs


def guard_join_fanout(calls: DataFrame, lookups: LookupSet, null_safe: bool = True,
                      agent_member_role: bool = False) -> DataFrame:
    """Lookup keys listed twice or more that some call uses: ``lookup, key, lookup_rows, calls``.

    Repeated keys are few: they cannot outnumber the rows of their lookup, so
    they are broadcast whenever the lookup was checked small.  The calls are
    counted per key after a map-side partial aggregation.
    """
    parts = []
    for name, call_key, lookup, key in fanout_pairs(lookups, agent_member_role):
        dups = lookups.bounded_by(name, repeated_keys(lookup, key).withColumnRenamed("n", "lookup_rows"))
        used = calls.select(F.col(call_key).alias("_k"))
        hit = used.join(dups, _match(used["_k"], dups["key"], null_safe), "inner")
        parts.append(hit.groupBy("key", "lookup_rows").agg(F.count(F.lit(1)).alias("calls"))
                     .select(F.lit(name).alias("lookup"), "key", "lookup_rows", "calls"))
    return reduce(DataFrame.unionByName, parts)


class FanoutError(ValueError):
    """Enrichment would repeat calls because a lookup lists a used key twice."""


# Keyed lookups of a LookupSet and their key column.
KEYED_LOOKUPS = {
    "agents": "okta_id",
    "members": "member_aws",
    "advice_groups": "member_aws",
    "single_queues": "single_queue",
    "sub_services": "ref_alink_phone",
}


def without_copies(lookups: LookupSet) -> LookupSet:
    """The keyed lookups with exact copies of a row removed.

    A row repeated verbatim carries no information of its own, so removing
    it cannot change any attribute a call receives; only keys whose rows
    really differ are left for the fan-out guard.  Lookups are small, so the
    distinct is a cheap shuffle of the dimension only, never of the calls.
    """
    return lookups.with_frames(**{n: getattr(lookups, n).distinct() for n in KEYED_LOOKUPS})


def without_conflicts(lookups: LookupSet) -> LookupSet:
    """The keyed lookups without the rows of keys that hold differing rows.

    Calls on such a key then match nothing and keep null attributes, so the
    row count stays unchanged without choosing between conflicting rows.
    """
    frames = {}
    for n, key in KEYED_LOOKUPS.items():
        df = getattr(lookups, n)
        dups = lookups.bounded_by(n, repeated_keys(df, key).select(F.col("key").alias(key)))
        frames[n] = df.join(dups, key, "left_anti")
    return lookups.with_frames(**frames)


# Call columns that meet a lookup key; calls copy them unchanged from their legs.
CALL_KEY_COLUMNS = ["agent_username", "attributes_formember", "queue_name", "systemendpoint_address"]


def _raise_on_fanout(keys: DataFrame, lookups: LookupSet, null_safe: bool, what: str) -> None:
    with_agents = join_agents(keys, lookups.agents, null_safe)
    bad = guard_join_fanout(with_agents, lookups, null_safe, agent_member_role=True)
    if not bad.isEmpty():
        sample = [(r["lookup"], r["key"]) for r in bad.limit(5).collect()]
        raise FanoutError(f"lookups repeat keys that {what} use: {sample}")


def check_fanout(calls: DataFrame, lookups: LookupSet, null_safe: bool = True,
                 legs: DataFrame | None = None) -> None:
    """Raise :class:`FanoutError` when a key some call uses is held by two or more lookup rows.

    When the calls' ``legs`` are given they are checked first: every key a
    call carries is copied from one of its legs, so when no leg uses a
    repeated key no call can, and the check ends with a column-pruned scan
    of the legs filtered against the few repeated keys (broadcast, no
    shuffle).  Only when some leg does use one are the calls themselves
    checked, which is exact but recomputes the call plan.
    """
    if legs is not None:
        try:
            _raise_on_fanout(legs.select(*CALL_KEY_COLUMNS), lookups, null_safe, "legs")
            return
        except FanoutError:
            pass
    _raise_on_fanout(calls.select(*CALL_KEY_COLUMNS), lookups, null_safe, "calls")


def enrich_calls(calls: DataFrame, lookups: LookupSet, semantics: str = "reference",
                 date: str = "pipe_when_date", on_conflict: str = "stop",
                 legs: DataFrame | None = None) -> DataFrame:
    """Every lookup attribute added with eight left joins; the row count is unchanged.

    Exact copies of lookup rows are removed first.  When a key that calls
    use still holds two or more differing rows, ``on_conflict="stop"``
    raises :class:`FanoutError` before joining; ``"unmatched"`` leaves the
    calls on such keys without that lookup's attributes.  Passing the
    calls' source ``legs`` lets the check avoid recomputing the calls when
    the lookups are clean (see :func:`check_fanout`).
    """
    if on_conflict not in ("stop", "unmatched"):
        raise ValueError(f"on_conflict must be 'stop' or 'unmatched', not {on_conflict!r}")
    null_safe = semantics == "reference"
    lookups = without_copies(lookups)
    if on_conflict == "unmatched":
        lookups = without_conflicts(lookups)
    if date not in calls.columns:
        calls = calls.withColumn(date, date_of_text("initiationtimestamp"))
    if on_conflict == "stop":
        check_fanout(calls, lookups, null_safe, legs)
    with_agents = join_agents(calls, lookups.agents, null_safe)
    out = join_members(with_agents, lookups.members)
    out = join_phone_service(out, lookups.phone, date=date)
    out = join_transfer_service(out, lookups.phone, date=date)
    out = join_queues(out, lookups.queues, null_safe)
    out = join_advice_groups(out, lookups.advice_groups, null_safe)
    out = join_single_queue(out, lookups.single_queues, null_safe)
    return join_sub_service(out, lookups.sub_services, null_safe)


def service_flags(calls: DataFrame, flags: dict[str, list[str]], phone: str = "ref_phone_service",
                  queue: str = "ref_queue_service") -> DataFrame:
    """``pipe_dataset_<flag>`` = 1 when the phone's or the queue's service sets the flag."""
    return calls.withColumns({
        f"pipe_dataset_{name}": flag(F.coalesce(F.col(phone).isin(services), F.lit(False)) | F.col(queue).isin(services))
        for name, services in flags.items()
    })


def analysis_layout(df: DataFrame, flags: dict[str, list[str]]) -> DataFrame:
    """The analysis table's columns in reading order; raises naming any that are missing."""
    wanted = ANALYSIS_COLUMNS + [f"pipe_dataset_{name}" for name in flags]
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"analysis layout needs columns that are missing: {missing}")
    return df.select(*wanted)
