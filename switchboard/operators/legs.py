"""Leg-level operators: call sets, leg order, positions, fingerprints.

A call leaves one or more legs.  Legs sharing ``initialcontactid`` (or, on a
first leg, its own ``contactid``) form a *call set*.  Within a set, legs are
ordered by start-time text (nulls last), then ``contactid``; a hash of the
remaining columns only breaks ties between rows that differ elsewhere, which
keeps every result deterministic (rows equal in every column hash alike and
are interchangeable) while the sort key stays three values wide.

Every window here is partitioned by the set id, so a plan that chains them
shuffles the legs once.  A set is the legs of one telephone call, so its size
is bounded by the telephony system, not by the volume of data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from switchboard.functions.text import paste
from switchboard.operators.hot_sets import HOT_SET_ROWS, per_set, rank_legs, split_by_heat, union_parts
from switchboard.schema import INBOUND, LEG_COLUMNS, OUTBOUND, OTHER, SET_ID

START = "initiationtimestamp"


def set_id() -> Column:
    """The call-set id of a leg: ``initialcontactid``, else its own ``contactid``."""
    return F.coalesce(F.col("initialcontactid"), F.col("contactid"))


def with_set_id(legs: DataFrame, name: str = SET_ID) -> DataFrame:
    return legs.withColumn(name, set_id())


# Columns the cleaning rules read; a packed leg carries these flat and the
# whole leg as one struct, so wide rows do not flow through every operator.
RULE_COLUMNS = ["contactid", "initialcontactid", "initiationmethod", START, "disconnectreason",
                "disconnecttimestamp", "queue_name", "queue_duration", "agent_username"]
#: What call counts, labels and service levels read of a leg.
CORE_COLUMNS = [*RULE_COLUMNS, "agent_connectedtoagenttimestamp", "queue_enqueuetimestamp"]
LEG = "_leg"
TIE = "_tb"


def tie_break() -> Column:
    """A number from the leg's columns; orders rows that tie on start and contact id.

    Its upper half comes from ``CORE_COLUMNS`` and its lower half from the rest, so whole legs and
    legs cut by :func:`core_columns` have one order, but for legs that are equal in all core columns.
    """
    core = F.xxhash64(*CORE_COLUMNS)
    rest = F.xxhash64(*[c for c in LEG_COLUMNS if c not in CORE_COLUMNS])
    return F.shiftleft(core, 32).bitwiseOR(rest.bitwiseAND(F.lit(0xFFFFFFFF)))


def core_columns(legs: DataFrame) -> DataFrame:
    """``legs`` with nulls outside ``CORE_COLUMNS``, so that a scan reads a few columns instead of all."""
    return legs.select(*[F.col(c) if c in CORE_COLUMNS else F.lit(None).cast("string").alias(c) for c in LEG_COLUMNS])


def pack_legs(legs: DataFrame, columns: list[str] = LEG_COLUMNS) -> DataFrame:
    """The rule columns, the leg's ``columns`` as struct ``_leg`` and the whole leg's tie-break ``_tb``."""
    return legs.select(*RULE_COLUMNS, F.struct(*columns).alias(LEG), tie_break().alias(TIE))


def _tie(tie: Column | None) -> Column:
    return tie_break() if tie is None else tie


def leg_order(tie: Column | None = None) -> list[Column]:
    """Sort columns of the leg order (ascending)."""
    return [F.col(START).asc_nulls_last(), F.col("contactid").asc(), _tie(tie).asc()]


def leg_key(tie: Column | None = None) -> Column:
    """A struct that sorts like :func:`leg_order`, for ``min_by`` / ``max_by``."""
    return F.struct(F.col(START).isNull().alias("k0"), F.col(START).alias("k1"),
                    F.col("contactid").alias("k2"), _tie(tie).alias("k3"))


def set_window(*keys: str) -> WindowSpec:
    """The whole call set (or sub-call) of a leg."""
    return Window.partitionBy(*(keys or (SET_ID,)))


def ordered_window(*keys: str, tie: Column | None = None) -> WindowSpec:
    """The legs of a call set in leg order."""
    return set_window(*keys).orderBy(*leg_order(tie))


def whole_set(*keys: str, tie: Column | None = None) -> WindowSpec:
    """The whole call set as a frame, in leg order.

    Aggregates over it equal those over :func:`set_window`, but share the
    leg-order sort with the ordered windows of the same set, so a chain of
    windows sorts each partition once instead of once per ordering.
    """
    return ordered_window(*keys, tie=tie).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def position(n: Column, rn: Column) -> Column:
    """``only``, ``first``, ``final`` or ``middle`` from set size and leg number."""
    return (F.when(n == 1, "only").when(rn == 1, "first").when(rn == n, "final").otherwise("middle"))


def number_legs(legs: DataFrame, *keys: str, orig: str | None = "pipe_ctr_orig",
                legid: str | None = "pipe_ctr_legid", kind: str | None = "pipe_ctr_type",
                tie: Column | None = None, route: str = "auto", hot_rows: int = HOT_SET_ROWS) -> DataFrame:
    """Add set size, 1-based leg number and position within the set.

    Sets of more than ``hot_rows`` legs are numbered by a global sort
    (:func:`~switchboard.operators.hot_sets.rank_legs`) instead of a window, so
    no task holds a whole set; ``route`` can force one way for all sets.
    """
    keys = keys or (SET_ID,)
    if len(keys) > 1 and route == "auto":
        route = "windows"
    ordinary, hot = split_by_heat(legs, F.col(keys[0]), route, hot_rows)
    windowed = None
    if ordinary is not None:
        windowed = ordinary.withColumns({"_n": F.count(F.lit(1)).over(whole_set(*keys, tie=tie)),
                                         "_rn": F.row_number().over(ordered_window(*keys, tie=tie))})
    ranked = None if hot is None else rank_legs(hot, list(keys), leg_order(tie))
    out = union_parts(windowed, ranked)
    cols = {}
    if orig:
        cols[orig] = F.col("_n").cast("bigint")
    if legid:
        cols[legid] = F.col("_rn").cast("bigint")
    if kind:
        cols[kind] = position(F.col("_n"), F.col("_rn"))
    return out.withColumns(cols).drop("_n", "_rn")


def fingerprint() -> Column:
    """Method, start, disconnect reason and disconnect time joined by ``:``, null as ``NA``."""
    return paste("initiationmethod", START, "disconnectreason", "disconnecttimestamp", sep=":")


def first_leg_method(*keys: str, tie: Column | None = None) -> Column:
    """The method of the first leg of the set (null if that is null)."""
    return F.first(F.col("initiationmethod")).over(ordered_window(*keys, tie=tie))


def any_method_type(*keys: str) -> Column:
    """INBOUND if any leg is INBOUND, else OUTBOUND if any is, else OTHER."""
    w = set_window(*keys)
    any_in = F.max((F.col("initiationmethod") == INBOUND).cast("int")).over(w)
    any_out = F.max((F.col("initiationmethod") == OUTBOUND).cast("int")).over(w)
    return F.when(any_in == 1, INBOUND).when(any_out == 1, OUTBOUND).otherwise(OTHER)


def repeats_previous(*keys: str, fp: str = "dup_check", tie: Column | None = None) -> Column:
    """True when a leg's fingerprint equals the previous leg's in the set."""
    return F.coalesce(F.col(fp) == F.lag(F.col(fp)).over(ordered_window(*keys, tie=tie)), F.lit(False))


def first_method(tie: Column | None = None) -> Column:
    """Aggregate: the method of the set's first leg (null if that is null)."""
    return F.min_by(F.col("initiationmethod"), leg_key(tie))


def with_set_facts(legs: DataFrame, facts: dict[str, Column], key: str = SET_ID, route: str = "auto",
                   hot_rows: int = HOT_SET_ROWS) -> DataFrame:
    """Add per-set aggregates (``name -> aggregate``, each a bare aggregate call) to every leg.

    Ordinary sets take them as window aggregates over the set, which shares
    the set-id shuffle with other set windows.  Sets of more than
    ``hot_rows`` legs are grouped instead (the aggregates combine map-side)
    and their one row per set is broadcast back after a size check.
    """
    ordinary, hot = split_by_heat(legs, F.col(key), route, hot_rows)
    windowed = None
    if ordinary is not None:
        windowed = ordinary.withColumns({name: agg.over(Window.partitionBy(key)) for name, agg in facts.items()})
    joined = None
    if hot is not None:
        table = per_set(hot.groupBy(key).agg(*[agg.alias(name) for name, agg in facts.items()]))
        joined = hot.join(table, key).select(*legs.columns, *facts)
    return union_parts(windowed, joined)


def with_previous(legs: DataFrame, value: str, name: str, key: str = SET_ID, tie: Column | None = None,
                  route: str = "auto", hot_rows: int = HOT_SET_ROWS) -> DataFrame:
    """Add ``name``: column ``value`` of the leg before, in leg order (null for leg 1).

    Ordinary sets use ``lag`` over the ordered set; sets of more than
    ``hot_rows`` legs are numbered by a global sort and joined to the leg
    numbered one lower, so no task holds a whole set.
    """
    ordinary, hot = split_by_heat(legs, F.col(key), route, hot_rows)
    lagged = None if ordinary is None else ordinary.withColumn(
        name, F.lag(F.col(value)).over(ordered_window(key, tie=tie)))
    joined = None
    if hot is not None:
        ranked = rank_legs(hot, [key], leg_order(tie))
        before = ranked.select(key, (F.col("_rn") + 1).alias("_rn"), F.col(value).alias(name))
        joined = ranked.join(before, [key, "_rn"], "left").select(*legs.columns, name)
    return union_parts(lagged, joined)


def drop_adjacent_duplicates(legs: DataFrame, *keys: str, tie: Column | None = None, route: str = "auto",
                             hot_rows: int = HOT_SET_ROWS) -> DataFrame:
    """Drop legs repeating the fingerprint of the leg just before them.

    Adds ``dup_check``, ``dup_set`` (the set lost a leg) and ``dup_dropped``
    (how many it lost).  ``A, A, A`` keeps one leg; ``A, B, A`` keeps three.
    Sets of more than ``hot_rows`` legs are handled without set-wide windows
    (:func:`with_previous`, :func:`with_set_facts`).
    """
    keys = keys or (SET_ID,)
    if len(keys) > 1 and route == "auto":
        route = "windows"
    ordinary, hot = split_by_heat(legs, F.col(keys[0]), route, hot_rows)
    ranked = None
    if hot is not None:
        out = with_previous(hot.withColumn("dup_check", fingerprint()), "dup_check", "_prev", keys[0], tie,
                            route="ranked")
        out = out.withColumn("_dup", F.coalesce(F.col("dup_check") == F.col("_prev"), F.lit(False))).drop("_prev")
        out = with_set_facts(out, {"dup_dropped": F.sum(F.col("_dup").cast("bigint"))}, keys[0], route="ranked")
        ranked = out.withColumn("dup_set", F.col("dup_dropped") > 0).filter(~F.col("_dup")).drop("_dup")
    if ordinary is None:
        return ranked
    out = ordinary.withColumn("dup_check", fingerprint())
    out = out.withColumn("_dup", repeats_previous(*keys, tie=tie))
    w = whole_set(*keys, tie=tie)
    out = out.withColumns({
        "dup_dropped": F.sum(F.col("_dup").cast("bigint")).over(w),
    }).withColumn("dup_set", F.col("dup_dropped") > 0)
    return union_parts(out.filter(~F.col("_dup")).drop("_dup"), ranked)


def is_disconnect_or_unknown() -> Column:
    """Legs that only say how the call ended: DISCONNECT, or no method at all."""
    return F.coalesce(F.col("initiationmethod") == "DISCONNECT", F.lit(True))
