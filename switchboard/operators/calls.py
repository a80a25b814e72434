"""Collapsing legs to calls under the three rule sets.

All three builders follow one plan shape: window functions partitioned by the
call-set id annotate each leg (type, position, junk, transfer promotion), a
filter keeps the legs that carry information, and a single ``groupBy`` on
(set id, call id) produces one row per call with ``min_by`` / ``max_by`` on the
leg number picking the first and final legs.  The windows and the aggregate
share the set-id hash partitioning, so a build shuffles the legs once.

Rule sets
---------
``v2`` (the live one)
    A set is typed by its first leg; only INBOUND and OUTBOUND sets are kept.
    Adjacent duplicate legs are dropped.  Outbound sets keep their first leg.
    In inbound sets each TRANSFER leg becomes a call of its own; the exit
    label is taken from the final leg, DISCONNECT legs are dropped, and the
    call is stitched from its first and final legs with its queue path.
``v1``
    One-leg and multi-leg sets are typed separately, junk legs are removed
    and counted, inbound transfers are promoted, and multi-leg calls are
    stitched (first nine columns and the start time from the first leg).
``v0``
    The oldest rules: DISCONNECT legs and five other junk patterns go to a
    quarantine table; TRANSFER legs of any set become calls of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.numbers import whole_number
from switchboard.functions.text import leg_label
from switchboard.operators.hot_sets import HOT_SET_ROWS, per_set, rank_legs, split_by_heat, union_parts
from switchboard.operators.legs import (
    any_method_type,
    drop_adjacent_duplicates,
    fingerprint,
    first_leg_method,
    first_method,
    LEG,
    TIE,
    RULE_COLUMNS,
    is_disconnect_or_unknown,
    leg_key,
    leg_order,
    ordered_window,
    whole_set,
    pack_legs,
    position,
    set_id,
    set_window,
    with_set_facts,
    with_set_id,
)
from switchboard.schema import (
    DISCONNECT,
    INBOUND,
    LEG_COLUMNS,
    OTHER,
    OUTBOUND,
    SET_ID,
    TRANSFER,
    V0_FINAL_LEG_COLUMNS,
    V0_FIRST_LEG_COLUMNS,
    V1_FINAL_LEG_COLUMNS,
    V1_FIRST_LEG_COLUMNS,
    V2_FINAL_LEG_COLUMNS,
    V2_FIRST_LEG_COLUMNS,
)

CALL = "_call"
ORIG_SET = "pipe_ctr_setid_orig"


def _t() -> Column:
    """The packed legs' tie-break column."""
    return F.col(TIE)


def _ordered_list(value: str, order: str = "_rn", keep: str | None = None) -> Column:
    """Values of a call's legs in leg order joined by ``, ``, null written ``NA``.

    With ``keep`` (a boolean column name) only the legs where it holds count.
    """
    item = f"coalesce({value}, 'NA')"
    if keep:
        item = f"CASE WHEN {keep} THEN {item} END"
    return F.expr(f"listagg({item}, ', ') WITHIN GROUP (ORDER BY {order})")


def _total_wait(value: str = "queue_duration", keep: Column | None = None) -> Column:
    """Sum of the legs' whole-second waits; null when any wait is missing.

    With ``keep`` only the legs where it holds count.
    """
    wait = whole_number(value)
    if keep is None:
        return F.when(F.count(wait) == F.count(F.lit(1)), F.sum(wait))
    kept_wait = F.when(keep, wait)
    return F.when(F.count(kept_wait) == F.count(F.when(keep, F.lit(1))), F.sum(kept_wait))


def _unpack(struct_col: str, names: list[str]) -> list[Column]:
    return [F.col(f"{struct_col}.{n}").alias(n) for n in names]


# ---------------------------------------------------------------------------
# Second rule set (live)


def type_and_deduplicate_v2(legs: DataFrame, columns: list[str] = LEG_COLUMNS) -> DataFrame:
    """Type each set by its first leg, keep INBOUND/OUTBOUND sets, drop adjacent duplicates.

    Returns packed legs (see :func:`~switchboard.operators.legs.pack_legs`)
    with ``pipe_ctr_setid``, ``pipe_ctr_orig`` (legs before cleaning),
    ``pipe_call_type``, ``dup_check``, ``dup_set`` and ``dup_dropped``.
    """
    df = with_set_id(pack_legs(legs, columns))
    df = df.withColumns({
        "pipe_ctr_orig": F.count(F.lit(1)).over(whole_set(tie=_t())).cast("bigint"),
        "pipe_call_type": first_leg_method(tie=_t()),
    })
    df = df.filter(F.col("pipe_call_type").isin(INBOUND, OUTBOUND))
    return drop_adjacent_duplicates(df, tie=_t(), route="windows")


def collapse_v2(clean: DataFrame) -> DataFrame:
    """One row per call from typed, deduplicated legs (second rule set).

    Outbound sets keep their first leg, labelled with how the final leg ended.
    Inbound sets: each TRANSFER leg becomes its own call (typed TRANSFER,
    keyed by its contact id); the exit label is read from the final leg;
    DISCONNECT legs go; the queue path lists every remaining leg; columns up
    to ``queue_enqueuetimestamp`` come from the first leg and the rest from
    the final leg.
    """
    is_out = F.col("pipe_call_type") == OUTBOUND
    promoted = ~is_out & F.coalesce(F.col("initiationmethod") == TRANSFER, F.lit(False))
    df = clean.withColumns({
        CALL: F.when(promoted, F.col("contactid")).otherwise(F.col(SET_ID)),
        "pipe_call_type": F.when(promoted, F.lit(TRANSFER)).otherwise(F.col("pipe_call_type")),
        "_out": is_out,
    })
    keys = (SET_ID, CALL)
    n = F.count(F.lit(1)).over(whole_set(*keys, tie=_t()))
    rn = F.row_number().over(ordered_window(*keys, tie=_t()))
    df = df.withColumns({"_n": n, "_rn": rn, "_label": leg_label()})
    df = df.withColumn(
        "_exit", F.max(F.when((F.col("_rn") == F.col("_n")) & (F.col("_n") > 1), F.col("_label"))).over(whole_set(*keys, tie=_t())))
    keep = F.when(F.col("_out"), F.col("_rn") == 1).otherwise(~is_disconnect_or_unknown())
    kept = df.filter(keep)

    calls = kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_legs"),
        F.min_by(F.struct(*_V2_FIRST), F.col("_rn")).alias("_first"),
        F.max_by(F.col("_exit"), F.col("_rn")).alias("_exit"),
        F.max_by(F.col(LEG), F.col("_rn")).alias("_final"),
        _ordered_list("queue_name").alias("_hops"),
        _ordered_list("queue_duration").alias("_durations"),
        _total_wait().alias("_total"),
    )
    return _v2_calls(calls)


# Columns of a call's first kept leg carried into the call row.
_V2_FIRST = ["pipe_call_type", "pipe_ctr_orig", "dup_dropped", "dup_set", "_out", "_label", LEG]


def _v2_calls(calls: DataFrame) -> DataFrame:
    """Call rows of the second rule set from per-call ``_legs``, ``_first``, ``_exit``,
    ``_final``, ``_hops``, ``_durations`` and ``_total``, with the leg columns that were packed."""
    out = F.col("_first._out")
    packed = calls.schema["_final"].dataType.names
    return calls.select(
        F.col(CALL).alias(SET_ID),
        F.col(SET_ID).alias(ORIG_SET),
        F.col("_first.pipe_call_type").alias("pipe_call_type"),
        F.col("_first.pipe_ctr_orig").alias("pipe_ctr_orig"),
        F.col("_first.dup_dropped").alias("pipe_ctr_junk"),
        F.when(F.col("_legs") == 1, "only").otherwise("multiple").alias("pipe_ctr_type"),
        F.col("_first._label").alias("pipe_inout_first"),
        F.col("_exit").alias("pipe_inout_final"),
        F.col("_first.dup_set").alias("dup_set"),
        *_unpack(f"_first.{LEG}", [c for c in V2_FIRST_LEG_COLUMNS if c in packed]),
        *_unpack("_final", [c for c in V2_FINAL_LEG_COLUMNS if c in packed]),
        F.when(out, F.lit("")).otherwise(F.col("_hops")).alias("pipe_queue_hops"),
        F.when(out, F.lit("")).otherwise(F.col("_durations")).alias("pipe_queue_duration"),
        F.when(out, F.lit(None).cast("bigint")).otherwise(F.col("_total")).alias("pipe_queue_total"),
    )


def build_calls_v2(legs: DataFrame, route: str = "auto", hot_rows: int = HOT_SET_ROWS,
                   columns: list[str] = LEG_COLUMNS) -> DataFrame:
    """Legs to calls under the second rule set.

    Sets of more than ``hot_rows`` legs are built by :func:`build_calls_v2_ranked`
    so that no task holds a whole set; ``route`` can force one path for all sets
    (``"windows"`` or ``"ranked"``).  Both paths give the same calls.

    Calls have only those leg columns that ``columns`` names. A job that reads few of them names them here, as the
    shuffle by set carries them all.
    """
    ordinary, hot = split_by_heat(legs, set_id(), route, hot_rows)
    return union_parts(None if ordinary is None else collapse_v2(type_and_deduplicate_v2(ordinary, columns)),
                       None if hot is None else build_calls_v2_ranked(hot, columns))


def build_calls_v2_ranked(legs: DataFrame, columns: list[str] = LEG_COLUMNS) -> DataFrame:
    """The second rule set without set-wide windows, for sets too large for one task.

    Legs are numbered by a global sort (:func:`rank_legs`).  The set's type is
    its leg 1's method, a duplicate is found by joining each leg to the leg
    numbered one lower, and a call's first, final and exit legs are the
    smallest and largest leg numbers among its legs, taken by aggregates that
    combine map-side.  Set-level facts are one row per set, broadcast after a
    size check.
    """
    ranked = rank_legs(with_set_id(pack_legs(legs, columns)), [SET_ID], leg_order(_t()))
    types = per_set(ranked.filter(F.col("_rn") == 1)
                    .select(SET_ID, F.col("initiationmethod").alias("pipe_call_type")))
    df = (ranked.join(types, SET_ID).filter(F.col("pipe_call_type").isin(INBOUND, OUTBOUND))
          .withColumns({"pipe_ctr_orig": F.col("_n").cast("bigint"), "dup_check": fingerprint()}))
    previous = df.select(SET_ID, (F.col("_rn") + 1).alias("_rn"), F.col("dup_check").alias("_prev"))
    df = (df.join(previous, [SET_ID, "_rn"], "left")
          .withColumn("_dup", F.coalesce(F.col("dup_check") == F.col("_prev"), F.lit(False))))
    dropped = per_set(df.groupBy(SET_ID).agg(F.sum(F.col("_dup").cast("bigint")).alias("dup_dropped")))
    df = (df.join(dropped, SET_ID).withColumn("dup_set", F.col("dup_dropped") > 0)
          .filter(~F.col("_dup")))

    is_out = F.col("pipe_call_type") == OUTBOUND
    promoted = ~is_out & F.coalesce(F.col("initiationmethod") == TRANSFER, F.lit(False))
    df = df.withColumns({
        CALL: F.when(promoted, F.col("contactid")).otherwise(F.col(SET_ID)),
        "pipe_call_type": F.when(promoted, F.lit(TRANSFER)).otherwise(F.col("pipe_call_type")),
        "_out": is_out,
        "_label": leg_label(),
    })
    # Outbound calls keep their first leg; inbound calls keep every leg but
    # DISCONNECT (and method-less) legs.
    df = df.withColumn("_keep", ~F.col("_out") & ~is_disconnect_or_unknown())
    kept_rn = F.when(F.col("_keep"), F.col("_rn"))
    calls = df.groupBy(SET_ID, CALL).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col("_label"), F.col("_rn")).alias("_last_label"),
        F.min_by(F.struct(*_V2_FIRST), F.col("_rn")).alias("_first_leg"),
        F.count(kept_rn).alias("_kept"),
        F.min_by(F.struct(*_V2_FIRST), kept_rn).alias("_first_kept"),
        F.max_by(F.col(LEG), kept_rn).alias("_final_kept"),
        _ordered_list("queue_name", keep="_keep").alias("_hops"),
        _ordered_list("queue_duration", keep="_keep").alias("_durations"),
        _total_wait(keep=F.col("_keep")).alias("_total"),
    )
    out = F.col("_first_leg._out")
    calls = calls.filter(out | (F.col("_kept") > 0)).select(
        SET_ID, CALL,
        F.when(out, F.lit(1)).otherwise(F.col("_kept")).alias("_legs"),
        F.when(out, F.col("_first_leg")).otherwise(F.col("_first_kept")).alias("_first"),
        F.when(F.col("_n") > 1, F.col("_last_label")).alias("_exit"),
        F.when(out, F.col(f"_first_leg.{LEG}")).otherwise(F.col("_final_kept")).alias("_final"),
        "_hops", "_durations", "_total",
    )
    return _v2_calls(calls)


def promote_transfers(legs: DataFrame, route: str = "auto", hot_rows: int = HOT_SET_ROWS) -> DataFrame:
    """Legs of INBOUND-typed sets with each TRANSFER leg made a call of its own.

    Returns ``contactid``, ``pipe_ctr_setid_orig``, ``pipe_ctr_setid`` (the
    call id), ``pipe_call_type`` and ``pipe_ctr_orig``.
    """
    df = with_set_facts(with_set_id(legs), {
        "pipe_ctr_orig": F.count(F.lit(1)),
        "_type": first_method(),
    }, route=route, hot_rows=hot_rows).filter(F.col("_type") == INBOUND)
    promoted = F.coalesce(F.col("initiationmethod") == TRANSFER, F.lit(False))
    return df.select(
        "contactid",
        F.col(SET_ID).alias(ORIG_SET),
        F.when(promoted, F.col("contactid")).otherwise(F.col(SET_ID)).alias(SET_ID),
        F.when(promoted, F.lit(TRANSFER)).otherwise(F.lit(INBOUND)).alias("pipe_call_type"),
        F.col("pipe_ctr_orig").cast("bigint").alias("pipe_ctr_orig"),
    )


def collapse_outbound(legs: DataFrame) -> DataFrame:
    """Outbound sets (first leg OUTBOUND) reduced to their first leg, with labels."""
    df = with_set_id(legs)
    calls = df.groupBy(SET_ID).agg(
        F.count(F.lit(1)).alias("pipe_ctr_orig"),
        F.min_by(F.struct(F.col("initiationmethod").alias("m"), F.col("contactid").alias("c"),
                          leg_label().alias("l")), leg_key()).alias("_first"),
        F.max_by(leg_label(), leg_key()).alias("_last_label"),
    )
    return calls.filter(F.col("_first.m") == OUTBOUND).select(
        SET_ID,
        F.col("_first.c").alias("contactid"),
        "pipe_ctr_orig",
        F.lit("only").alias("pipe_ctr_type"),
        F.col("_first.l").alias("pipe_inout_first"),
        F.when(F.col("pipe_ctr_orig") > 1, F.col("_last_label")).alias("pipe_inout_final"),
        F.lit("").alias("pipe_queue_hops"),
        F.lit(None).cast("bigint").alias("pipe_queue_total"),
    )


# ---------------------------------------------------------------------------
# First rule set

V1_JUNK_SINGLE_DISCONNECT = "SINGLE CTR DISCONNECT"
V1_JUNK_DUPLICATE = "DUPLICATE OF PREVIOUS CTR"
V1_JUNK_OUTBOUND = "OUTBOUND NOT CTR 1"


def split_v1(legs: DataFrame, tie: Column | None = None, route: str = "auto",
             hot_rows: int = HOT_SET_ROWS) -> DataFrame:
    """Split legs into one-leg and multi-leg sets and type them (first rule set).

    Adds ``pipe_ctr_orig``, ``pipe_ctr_legid``, ``pipe_ctr_type``, ``split``,
    ``pipe_call_type`` and ``pipe_inout_first``.  A one-leg set keeps its own
    method as its type; a multi-leg set is INBOUND or OUTBOUND by its first
    leg, else OTHER.  Sets of more than ``hot_rows`` legs are numbered by a
    global sort instead of a window.
    """
    df = with_set_id(legs)
    ordinary, hot = split_by_heat(df, F.col(SET_ID), route, hot_rows)
    windowed = None
    if ordinary is not None:
        n = F.count(F.lit(1)).over(set_window())
        rn = F.row_number().over(ordered_window(tie=tie))
        windowed = ordinary.withColumns({"pipe_ctr_orig": n.cast("bigint"), "pipe_ctr_legid": rn.cast("bigint"),
                                         "_leg1": first_leg_method(tie=tie)})
    ranked = None
    if hot is not None:
        ranked = rank_legs(hot, [SET_ID], leg_order(tie))
        leg1 = per_set(ranked.filter(F.col("_rn") == 1).select(SET_ID, F.col("initiationmethod").alias("_leg1")))
        ranked = ranked.join(leg1, SET_ID).select(
            *df.columns, F.col("_n").cast("bigint").alias("pipe_ctr_orig"),
            F.col("_rn").cast("bigint").alias("pipe_ctr_legid"), "_leg1")
    return _type_v1(union_parts(windowed, ranked))


def _type_v1(df: DataFrame) -> DataFrame:
    """Position, split, type and entry label from ``pipe_ctr_orig``, ``pipe_ctr_legid`` and ``_leg1``."""
    single = F.col("pipe_ctr_orig") == 1
    return df.withColumns({
        "pipe_ctr_type": position(F.col("pipe_ctr_orig"), F.col("pipe_ctr_legid")),
        "split": F.when(single, "single").otherwise("multiple"),
        "pipe_call_type": F.when(single, F.col("initiationmethod"))
        .when(F.col("_leg1") == INBOUND, INBOUND)
        .when(F.col("_leg1") == OUTBOUND, OUTBOUND)
        .otherwise(OTHER),
        "pipe_inout_first": leg_label(),
    }).drop("_leg1")


def mark_junk_v1(split: DataFrame, tie: Column | None = None) -> DataFrame:
    """Junk reasons of the first rule set, with per-set count and last-leg reason.

    A lone DISCONNECT leg is junk; in larger sets a leg repeating the previous
    leg's fingerprint, else a later OUTBOUND leg, is junk.  Adds ``_junk``
    (the leg's reason or ''), ``pipe_ctr_junk`` and ``pipe_ctr_junk_reason``.
    """
    prev = F.lag(fingerprint()).over(ordered_window(tie=tie))
    df = split.withColumn("_junk", _junk_reason_v1(prev))
    w = set_window()
    return df.withColumns({
        "pipe_ctr_junk": F.sum((F.col("_junk") != "").cast("bigint")).over(w),
        "pipe_ctr_junk_reason": F.max_by(F.col("_junk"), F.col("pipe_ctr_legid")).over(w),
    })


def _junk_reason_v1(prev: Column) -> Column:
    """A leg's junk reason under the first rule set, given the previous leg's fingerprint."""
    single = F.col("pipe_ctr_orig") == 1
    return (F.when(single, F.when(F.col("initiationmethod") == DISCONNECT, V1_JUNK_SINGLE_DISCONNECT).otherwise(""))
            .when(F.coalesce(fingerprint() == prev, F.lit(False)), V1_JUNK_DUPLICATE)
            .when((F.col("pipe_ctr_legid") > 1) & F.coalesce(F.col("initiationmethod") == OUTBOUND, F.lit(False)),
                  V1_JUNK_OUTBOUND)
            .otherwise(""))


def remove_junk_v1(legs: DataFrame, route: str = "auto", hot_rows: int = HOT_SET_ROWS) -> DataFrame:
    """Kept legs of the first rule set with their set's junk count and reason.

    Sets of more than ``hot_rows`` legs go through :func:`_kept_legs_v1_ranked`.
    """
    ordinary, hot = split_by_heat(legs, set_id(), route, hot_rows)
    windowed = None
    if ordinary is not None:
        df = mark_junk_v1(split_v1(ordinary, route="windows")).filter(F.col("_junk") == "")
        n_kept = F.count(F.lit(1)).over(set_window())
        windowed = df.withColumn("split", F.when(n_kept == 1, "single").otherwise("multiple")).drop("_junk")
    ranked = None
    if hot is not None:
        kept = _kept_legs_v1_ranked(with_set_id(hot), tie=None)
        ranked = kept.withColumn("split", F.when(F.col("_n_kept") == 1, "single").otherwise("multiple"))
        columns = windowed.columns if windowed is not None else [
            *hot.columns, SET_ID, "pipe_ctr_orig", "pipe_ctr_legid", "pipe_ctr_type", "split", "pipe_call_type",
            "pipe_inout_first", "pipe_ctr_junk", "pipe_ctr_junk_reason"]
        ranked = ranked.select(*columns)
    return union_parts(windowed, ranked)


def _kept_legs_v1_ranked(df: DataFrame, tie: Column | None) -> DataFrame:
    """Legs (with set id) left after the first rule set's junk rules, without set-wide windows.

    Legs are numbered by a global sort; leg 1's method, the junk count and
    the last leg's junk reason are one row per set, broadcast after a size
    check; a duplicate is found by joining each leg to the leg numbered one
    lower.  Adds the typing columns of :func:`split_v1`, ``pipe_ctr_junk``,
    ``pipe_ctr_junk_reason``, ``_n_kept`` and the leg number ``_rn``.
    """
    ranked = rank_legs(df, [SET_ID], leg_order(tie))
    leg1 = per_set(ranked.filter(F.col("_rn") == 1).select(SET_ID, F.col("initiationmethod").alias("_leg1")))
    df = _type_v1(ranked.join(leg1, SET_ID).withColumns({
        "pipe_ctr_orig": F.col("_n").cast("bigint"), "pipe_ctr_legid": F.col("_rn").cast("bigint"),
        "_fp": fingerprint()}))
    previous = df.select(SET_ID, (F.col("_rn") + 1).alias("_rn"), F.col("_fp").alias("_prev"))
    df = df.join(previous, [SET_ID, "_rn"], "left").withColumn("_junk", _junk_reason_v1(F.col("_prev")))
    junk = per_set(df.groupBy(SET_ID).agg(
        F.sum((F.col("_junk") != "").cast("bigint")).alias("pipe_ctr_junk"),
        F.max_by(F.col("_junk"), F.col("_rn")).alias("pipe_ctr_junk_reason")))
    return (df.join(junk, SET_ID).filter(F.col("_junk") == "")
            .withColumn("_n_kept", F.col("pipe_ctr_orig") - F.col("pipe_ctr_junk")))


def build_calls_v1(legs: DataFrame, semantics: str = "reference", route: str = "auto",
                   hot_rows: int = HOT_SET_ROWS) -> DataFrame:
    """Legs to calls under the first rule set, with junk counts and reasons.

    ``semantics='corrected'`` fills the queue path of an inbound call left
    with one leg from that leg, instead of leaving it null.  Sets of more than
    ``hot_rows`` legs are built by :func:`build_calls_v1_ranked`; ``route``
    can force one path for all sets.  Both paths give the same calls.
    """
    ordinary, hot = split_by_heat(legs, set_id(), route, hot_rows)
    return union_parts(None if ordinary is None else _build_calls_v1_windows(ordinary, semantics),
                       None if hot is None else build_calls_v1_ranked(hot, semantics))


def _kind_v1(df: DataFrame) -> DataFrame:
    """Call id ``_call`` and collapse kind ``_kind`` of kept legs, from ``_n_kept`` per set.

    A set left with one leg, or an inbound TRANSFER leg in a larger set (a
    call of its own), is ``single``; other legs of outbound sets are ``out``
    and the rest ``in``.
    """
    promoted = ((F.col("_n_kept") > 1) & (F.col("pipe_call_type") == INBOUND)
                & F.coalesce(F.col("initiationmethod") == TRANSFER, F.lit(False)))
    kind = (F.when(F.col("_n_kept") == 1, "single").when(promoted, "single")
            .when(F.col("pipe_call_type") == OUTBOUND, "out").otherwise("in"))
    return df.withColumns({CALL: F.when(promoted, F.col("contactid")).otherwise(F.col(SET_ID)), "_kind": kind})


# Columns of a call's first kept leg carried into the call row.
_V1_FIRST = ["pipe_call_type", "pipe_ctr_orig", "pipe_ctr_junk", "pipe_ctr_junk_reason", "pipe_ctr_legid",
             "pipe_inout_first", "_kind", LEG]


def _build_calls_v1_windows(legs: DataFrame, semantics: str) -> DataFrame:
    df = mark_junk_v1(split_v1(pack_legs(legs), tie=_t(), route="windows"), tie=_t())
    df = df.filter(F.col("_junk") == "").drop("_junk")
    df = _kind_v1(df.withColumn("_n_kept", F.count(F.lit(1)).over(set_window())))
    keys = (SET_ID, CALL)
    n = F.count(F.lit(1)).over(whole_set(*keys, tie=_t()))
    rn = F.row_number().over(ordered_window(*keys, tie=_t()))
    df = df.withColumns({"_n": n, "_rn": rn, "_label": F.col("pipe_inout_first")})
    exit_label = F.max(F.when((F.col("_rn") == F.col("_n")) & (F.col("_n") > 1), F.col("_label"))).over(whole_set(*keys, tie=_t()))
    df = df.withColumn("_exit", F.when(F.col("_kind") == "single", F.lit("")).otherwise(exit_label))
    keep = (F.when(F.col("_kind") == "single", F.lit(True))
            .when(F.col("_kind") == "out", F.col("_rn") == 1)
            .otherwise(~is_disconnect_or_unknown()))
    kept = df.filter(keep)
    calls = kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_legs"),
        F.min_by(F.struct(*_V1_FIRST), F.col("_rn")).alias("_first"),
        F.max_by(F.col("_exit"), F.col("_rn")).alias("_exit"),
        F.max_by(F.col(LEG), F.col("_rn")).alias("_final"),
        _ordered_list("queue_name").alias("_hops"),
        _ordered_list("queue_duration").alias("_durations"),
        _total_wait().alias("_total"),
    )
    return _v1_calls(calls, semantics)


def build_calls_v1_ranked(legs: DataFrame, semantics: str = "reference") -> DataFrame:
    """The first rule set without set-wide windows, for sets too large for one task.

    Legs are numbered by a global sort (:func:`rank_legs`); leg 1's method,
    the junk count and the last leg's junk reason are one row per set,
    broadcast after a size check; a duplicate is found by joining each leg to
    the leg numbered one lower.  Leg numbers within a call keep the set's leg
    order, so a call's first, final and exit legs are its smallest and largest
    leg numbers, taken by aggregates that combine map-side.
    """
    df = _kept_legs_v1_ranked(with_set_id(pack_legs(legs)), tie=_t())
    df = _kind_v1(df).withColumn("_label", F.col("pipe_inout_first"))
    # Single calls keep their one leg; inbound calls keep every leg but
    # DISCONNECT (and method-less) legs; outbound calls keep their first leg.
    df = df.withColumn("_keep", (F.col("_kind") == "single")
                       | ((F.col("_kind") == "in") & ~is_disconnect_or_unknown()))
    kept_rn = F.when(F.col("_keep"), F.col("_rn"))
    calls = df.groupBy(SET_ID, CALL).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col("_label"), F.col("_rn")).alias("_last_label"),
        F.min_by(F.struct(*_V1_FIRST), F.col("_rn")).alias("_first_leg"),
        F.count(kept_rn).alias("_kept"),
        F.min_by(F.struct(*_V1_FIRST), kept_rn).alias("_first_kept"),
        F.max_by(F.col(LEG), kept_rn).alias("_final_kept"),
        _ordered_list("queue_name", keep="_keep").alias("_hops"),
        _ordered_list("queue_duration", keep="_keep").alias("_durations"),
        _total_wait(keep=F.col("_keep")).alias("_total"),
    )
    out = F.col("_first_leg._kind") == "out"
    single = F.col("_first_leg._kind") == "single"
    calls = calls.filter(out | (F.col("_kept") > 0)).select(
        SET_ID, CALL,
        F.when(out, F.lit(1)).otherwise(F.col("_kept")).alias("_legs"),
        F.when(out, F.col("_first_leg")).otherwise(F.col("_first_kept")).alias("_first"),
        F.when(single, F.lit("")).when(F.col("_n") > 1, F.col("_last_label")).alias("_exit"),
        F.when(out, F.col(f"_first_leg.{LEG}")).otherwise(F.col("_final_kept")).alias("_final"),
        "_hops", "_durations", "_total",
    )
    return _v1_calls(calls, semantics)


def _v1_calls(calls: DataFrame, semantics: str) -> DataFrame:
    """Call rows of the first rule set from per-call ``_legs``, ``_first``, ``_exit``,
    ``_final``, ``_hops``, ``_durations`` and ``_total``."""
    kind_col = F.col("_first._kind")
    one_leg = F.col("_legs") == 1
    from_leg = (kind_col != "in") | F.lit(semantics == "corrected")
    hops = F.when(~one_leg, F.col("_hops")).when(from_leg, F.col("_final.queue_name"))
    durations = F.when(~one_leg, F.col("_durations")).when(from_leg, F.col("_final.queue_duration"))
    total = F.when(~one_leg, F.col("_total")).when(from_leg, whole_number(F.col("_final.queue_duration")))
    return calls.select(
        F.col(CALL).alias(SET_ID),
        F.col(SET_ID).alias(ORIG_SET),
        F.col("_first.pipe_call_type").alias("pipe_call_type"),
        F.col("_first.pipe_ctr_orig").alias("pipe_ctr_orig"),
        F.col("_first.pipe_ctr_junk").alias("pipe_ctr_junk"),
        F.col("_first.pipe_ctr_junk_reason").alias("pipe_ctr_junk_reason"),
        F.col("_first.pipe_ctr_legid").alias("pipe_ctr_legid"),
        F.when(one_leg, "only").otherwise("multiple").alias("pipe_ctr_type"),
        F.col("_first.pipe_inout_first").alias("pipe_inout_first"),
        F.col("_exit").alias("pipe_inout_final"),
        *_unpack(f"_first.{LEG}", V1_FIRST_LEG_COLUMNS),
        *_unpack("_final", V1_FINAL_LEG_COLUMNS),
        hops.alias("pipe_queue_hops"),
        durations.alias("pipe_queue_duration"),
        total.alias("pipe_queue_total"),
    ).select(*_v1_order())


def _v1_order() -> list[str]:
    return (["pipe_ctr_setid", ORIG_SET, "pipe_call_type", "pipe_ctr_orig", "pipe_ctr_junk", "pipe_ctr_junk_reason",
             "pipe_ctr_legid", "pipe_ctr_type", "pipe_inout_first", "pipe_inout_final"] + LEG_COLUMNS
            + ["pipe_queue_hops", "pipe_queue_duration", "pipe_queue_total"])


# ---------------------------------------------------------------------------
# Oldest rule set

V0_JUNK_DISCONNECT = "DISCONNECT CTR"
V0_JUNK_DUPLICATE = "DUPLICATE OF PREVIOUS CTR"
V0_JUNK_OUTBOUND = "OUTBOUND NOT POSITION 1 IN CTR SET"
V0_JUNK_INBOUND_BLANK = "INBOUND BLANK TRANSFERS"
V0_JUNK_OUTBOUND_BLANK = "OUTBOUND BLANK TRANSFERS"
V0_JUNK_TRANSFER_DISCONNECT = "INBOUND TRANSFER TO CONTACT_FLOW_DISCONNECT"
V0_TRANSFER_END_REASONS = ("CONTACT_FLOW_DISCONNECT", "CUSTOMER_DISCONNECT")


def mark_junk_v0(legs: DataFrame, packed: bool = False, route: str = "auto",
                 hot_rows: int = HOT_SET_ROWS) -> DataFrame:
    """Every leg with its set, type and quarantine reason (null when clean).

    Rule 1 quarantines DISCONNECT legs.  In sets that still hold two or more
    legs, five more rules run and a later match overwrites an earlier one:
    a repeat of the previous remaining leg, a later OUTBOUND leg, a TRANSFER
    with no agent and no queue in an INBOUND set, a TRANSFER with no agent in
    an OUTBOUND set, and a TRANSFER in an OUTBOUND set ended by the flow or
    the customer.  With ``packed`` the legs are carried as
    :func:`~switchboard.operators.legs.pack_legs` rows.  ``_rn`` numbers the
    legs in leg order among the set's DISCONNECT legs and, apart, among the
    rest.  Sets of more than ``hot_rows`` legs are numbered by a global sort
    instead of a window; ``route`` can force one way for all sets.
    """
    tie = _t() if packed else None
    source = pack_legs(legs) if packed else legs
    df = with_set_id(source).withColumn("_rule1", F.coalesce(F.col("initiationmethod") == DISCONNECT, F.lit(False)))
    carried = [*RULE_COLUMNS, LEG, TIE] if packed else LEG_COLUMNS
    ordinary, hot = split_by_heat(df, F.col(SET_ID), route, hot_rows)
    return union_parts(None if ordinary is None else _mark_v0_windows(ordinary, tie, carried),
                       None if hot is None else _mark_v0_ranked(hot, tie, carried))


# DISCONNECT legs and the remaining legs are ranked in separate groups of the
# same set, so the later rules only ever see the remaining legs.
_V0_GROUP = (SET_ID, "_rule1")


def _mark_v0_windows(df: DataFrame, tie: Column | None, carried: list[str]) -> DataFrame:
    if LEG in carried:
        # A packed leg has its rule columns twice; they are taken from the leg only once it has reached its set.
        df = df.select(SET_ID, "_rule1", LEG, TIE).repartition(SET_ID).select(SET_ID, "_rule1", LEG, TIE, *_unpack(LEG, RULE_COLUMNS))
    df = df.withColumn("pipe_ctr_orig", F.count(F.lit(1)).over(set_window()).cast("bigint"))
    df = df.withColumns({
        "_legs": F.count(F.lit(1)).over(set_window(*_V0_GROUP)),
        "_rn": F.row_number().over(ordered_window(*_V0_GROUP, tie=tie)),
        "_type": any_method_type(*_V0_GROUP),
        "_prev": F.lag(fingerprint()).over(ordered_window(*_V0_GROUP, tie=tie)),
    })
    df = df.withColumns({"reason": _junk_reason_v0(), "pipe_call_type": F.when(~F.col("_rule1"), F.col("_type"))})
    df = df.withColumn("pipe_ctr_junk", F.sum(F.col("reason").isNotNull().cast("bigint")).over(set_window()))
    return df.select(SET_ID, "pipe_ctr_orig", "pipe_ctr_junk", "pipe_call_type", "reason", "_rn", *carried)


def _mark_v0_ranked(df: DataFrame, tie: Column | None, carried: list[str]) -> DataFrame:
    """:func:`mark_junk_v0` for sets too large for one task: no set-wide window.

    Legs are numbered by a global sort within (set, DISCONNECT or not); a
    group's size and type and the set's size are one row per group, and the
    previous remaining leg is found by joining on the leg number.
    """
    ranked = rank_legs(df, list(_V0_GROUP), leg_order(tie))
    method = F.col("initiationmethod")
    groups = ranked.groupBy(*_V0_GROUP).agg(
        F.max((method == INBOUND).cast("int")).alias("_any_in"),
        F.max((method == OUTBOUND).cast("int")).alias("_any_out"),
        F.count(F.lit(1)).alias("_group_legs"))
    groups = per_set(groups.select(
        *_V0_GROUP,
        F.sum("_group_legs").over(set_window()).cast("bigint").alias("pipe_ctr_orig"),
        F.when(F.col("_any_in") == 1, INBOUND).when(F.col("_any_out") == 1, OUTBOUND).otherwise(OTHER).alias("_type")))
    df = ranked.join(groups, list(_V0_GROUP)).withColumns({"_legs": F.col("_n"), "_fp": fingerprint()})
    previous = df.select(*_V0_GROUP, (F.col("_rn") + 1).alias("_rn"), F.col("_fp").alias("_prev"))
    df = df.join(previous, [*_V0_GROUP, "_rn"], "left")
    df = df.withColumns({"reason": _junk_reason_v0(), "pipe_call_type": F.when(~F.col("_rule1"), F.col("_type"))})
    junk = per_set(df.groupBy(SET_ID).agg(F.sum(F.col("reason").isNotNull().cast("bigint")).alias("pipe_ctr_junk")))
    return df.join(junk, SET_ID).select(SET_ID, "pipe_ctr_orig", "pipe_ctr_junk", "pipe_call_type", "reason", "_rn",
                                        *carried)


def _junk_reason_v0() -> Column:
    """A leg's quarantine reason from ``_rule1``, its group's ``_legs`` and ``_type``,
    its ``_rn`` and the previous remaining leg's fingerprint ``_prev``."""
    multi = F.col("_legs") > 1
    method = F.col("initiationmethod")
    is_transfer = F.coalesce(method == TRANSFER, F.lit(False))
    in_set = F.col("_type") == INBOUND
    out_set = F.col("_type") == OUTBOUND
    return (F.when(F.col("_rule1"), V0_JUNK_DISCONNECT)
            .when(multi & out_set & is_transfer
                  & F.coalesce(F.col("disconnectreason").isin(*V0_TRANSFER_END_REASONS), F.lit(False)),
                  V0_JUNK_TRANSFER_DISCONNECT)
            .when(multi & out_set & is_transfer & F.col("agent_username").isNull(), V0_JUNK_OUTBOUND_BLANK)
            .when(multi & in_set & is_transfer & F.col("agent_username").isNull() & F.col("queue_name").isNull(),
                  V0_JUNK_INBOUND_BLANK)
            .when(multi & (F.col("_rn") > 1) & F.coalesce(method == OUTBOUND, F.lit(False)), V0_JUNK_OUTBOUND)
            .when(multi & F.coalesce(fingerprint() == F.col("_prev"), F.lit(False)), V0_JUNK_DUPLICATE))


def quarantine_v0(marked: DataFrame) -> DataFrame:
    """The quarantined legs: contact id, set id and reason."""
    return marked.filter(F.col("reason").isNotNull()).select("contactid", SET_ID, "reason")


def build_calls_v0(legs: DataFrame, route: str = "auto",
                   hot_rows: int = HOT_SET_ROWS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Legs to calls under the oldest rule set.

    Returns ``(calls, clean_legs, junk_legs)``: the calls, the legs that
    survived quarantine, and the quarantined legs with their reasons.
    """
    return calls_from_marked_v0(mark_calls_v0(legs, route, hot_rows))


def mark_calls_v0(legs: DataFrame, route: str = "auto", hot_rows: int = HOT_SET_ROWS) -> DataFrame:
    """Every leg as :func:`mark_junk_v0` marks it, and on the final leg of each call what the call takes from the others.

    A job that needs calls and legs writes this table once and reads both from it (:func:`calls_from_marked_v0`):
    the legs are shuffled once, and no call has to be gathered again. Sets of more than ``hot_rows`` legs are
    numbered by a global sort, and their calls are joined to their final legs.
    """
    ordinary, hot = split_by_heat(legs, set_id(), route, hot_rows)
    marked = union_parts(
        None if ordinary is None else _with_calls_v0_windows(_with_call_v0(mark_junk_v0(ordinary, packed=True, route="windows"))),
        None if hot is None else _with_calls_v0_ranked(_with_call_v0(mark_junk_v0(hot, packed=True, route="ranked"))))
    return marked.select(SET_ID, "pipe_call_type", "pipe_ctr_orig", "pipe_ctr_junk", "reason", *_unpack(LEG, LEG_COLUMNS),
                         CALL, *_V0_CALL_PARTS)


# What a call row needs beside its final leg; null on all other legs.
_V0_CALL_PARTS = ["_legs", "_first", "_hops", "_durations", "_total"]


def _with_call_v0(marked: DataFrame) -> DataFrame:
    """Marked legs with ``_clean`` and their call id: a clean TRANSFER leg in a set with others is a call of its own."""
    clean = F.col("reason").isNull()
    promoted = (clean & (F.col("pipe_ctr_orig") - F.col("pipe_ctr_junk") > 1)
                & F.coalesce(F.col("initiationmethod") == TRANSFER, F.lit(False)))
    return marked.withColumns({"_clean": clean, CALL: F.when(promoted, F.col("contactid")).otherwise(F.col(SET_ID))})


def _first_columns_v0() -> Column:
    return F.struct(*_unpack(LEG, V0_FIRST_LEG_COLUMNS))


def _with_calls_v0_windows(df: DataFrame) -> DataFrame:
    call = (Window.partitionBy(SET_ID, "_clean", CALL).orderBy("_rn")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    listed = lambda value: F.collect_list(F.coalesce(value, F.lit("NA"))).over(call)
    wait = whole_number("queue_duration")
    df = df.withColumns({
        "_legs": F.count(F.lit(1)).over(call), "_final_rn": F.max("_rn").over(call), "_first": F.first(_first_columns_v0()).over(call),
        "_hops": listed(F.col("queue_name")), "_durations": listed(F.col("queue_duration")),
        "_waits": F.count(wait).over(call), "_total": F.sum(wait).over(call)})
    final = F.col("_clean") & (F.col("_rn") == F.col("_final_rn"))
    several = final & (F.col("_legs") > 1)
    return df.withColumns({
        "_first": F.when(several, F.col("_first")), "_hops": F.when(several, F.array_join("_hops", ", ")),
        "_durations": F.when(several, F.array_join("_durations", ", ")),
        "_total": F.when(several & (F.col("_waits") == F.col("_legs")), F.col("_total")),
        "_legs": F.when(final, F.col("_legs"))}).drop("_final_rn", "_waits")


def _with_calls_v0_ranked(df: DataFrame) -> DataFrame:
    """The same for sets too large for one task: calls are grouped, then joined to their final legs."""
    calls = df.filter("_clean").groupBy(SET_ID, CALL).agg(
        F.count(F.lit(1)).alias("_legs"),
        F.min_by(_first_columns_v0(), F.col("_rn")).alias("_first"),
        _ordered_list("queue_name").alias("_hops"),
        _ordered_list("queue_duration").alias("_durations"),
        _total_wait().alias("_total"),
        F.max("_rn").alias("_rn"),
        F.lit(True).alias("_clean"),
    )
    return df.join(calls.drop(CALL), [SET_ID, "_clean", "_rn"], "left").select(*df.columns, *_V0_CALL_PARTS)


def calls_from_marked_v0(marked: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(calls, clean_legs, junk_legs)`` from the legs marked by :func:`mark_calls_v0`, each by a plain filter."""
    clean = marked.filter(F.col("reason").isNull())
    one_leg = F.col("_legs") == 1
    calls = clean.filter(F.col("_legs").isNotNull()).select(
        F.col(CALL).alias(SET_ID),
        F.col(SET_ID).alias(ORIG_SET),
        "pipe_call_type",
        "pipe_ctr_orig",
        "pipe_ctr_junk",
        F.when(one_leg, "only").otherwise("multiple").alias("pipe_ctr_type"),
        *(F.when(one_leg, F.col(c)).otherwise(F.col(f"_first.{c}")).alias(c) for c in V0_FIRST_LEG_COLUMNS),
        *V0_FINAL_LEG_COLUMNS,
        F.when(one_leg, F.col("queue_name")).otherwise(F.col("_hops")).alias("pipe_queue_hops"),
        F.when(one_leg, F.col("queue_duration")).otherwise(F.col("_durations")).alias("pipe_queue_duration"),
        F.when(one_leg, whole_number("queue_duration")).otherwise(F.col("_total")).alias("pipe_queue_total"),
    )
    clean_legs = clean.select(SET_ID, "pipe_call_type", "pipe_ctr_orig", "pipe_ctr_junk", *LEG_COLUMNS)
    junk_legs = marked.filter(F.col("reason").isNotNull()).select(SET_ID, "reason", *LEG_COLUMNS)
    return calls, clean_legs, junk_legs
