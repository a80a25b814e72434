"""Runnable jobs over a table folder: one function per named query.

Every function takes ``(spark, folder)`` -- ``folder`` holds one Parquet
dataset per table (``ctr_legs``, the lookups and sheets) -- plus optional
parameters, and returns a DataFrame.  Jobs that write (ingest, staging,
publishing, exports, the monthly refresh) write under a fresh folder in the
session's shared checkpoint location and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from switchboard.functions.dates import date_of_text
from switchboard.functions.text import leg_label
from switchboard.operators import calls as C
from switchboard.operators import enrich as E
from switchboard.operators import hot_sets as H
from switchboard.operators import journeys as J
from switchboard.operators import legs as L
from switchboard.operators import lookups as K
from switchboard.operators import measures as M
from switchboard.operators import reports as R
from switchboard.operators import validate as V
from switchboard.operators import waiting as QW
from switchboard.plans import pipelines as P
from switchboard.schema import LEG_COLUMNS, SET_ID
from switchboard.session import fresh_dir
from switchboard.sources.tables import LEG_TABLE, Tables, table_path
from switchboard.streaming import legs as ST

AS_OF = P.DEFAULT_AS_OF


def _legs(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).legs()


def _core_legs(spark: SparkSession, folder: str) -> DataFrame:
    """The legs for jobs that return none of their wider columns."""
    return L.core_columns(_legs(spark, folder))


# ---------------------------------------------------------------------------
# Leg sets


def leg_call_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each leg with its set id, set size, leg number and position."""
    df = L.number_legs(L.with_set_id(_core_legs(spark, folder)))
    return df.select("contactid", SET_ID, "pipe_ctr_orig", "pipe_ctr_legid", "pipe_ctr_type")


def fingerprint_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Each leg with the fingerprint used to spot duplicate legs."""
    df = L.with_set_id(_legs(spark, folder))
    return df.select("contactid", SET_ID, L.fingerprint().alias("dup_check"))


def keep_call_types(spark: SparkSession, folder: str) -> DataFrame:
    """Legs of sets whose first leg is INBOUND or OUTBOUND, with that type."""
    df = L.with_set_facts(L.with_set_id(_core_legs(spark, folder)), {"pipe_call_type": L.first_method()})
    return df.filter(F.col("pipe_call_type").isin("INBOUND", "OUTBOUND")).select("contactid", SET_ID, "pipe_call_type")


def drop_adjacent_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Kept legs after dropping repeats of the previous leg, with per-set drop counts."""
    df = L.drop_adjacent_duplicates(L.with_set_id(_core_legs(spark, folder)))
    return df.select("contactid", SET_ID, "dup_set", F.col("dup_dropped").alias("dropped"))


def split_by_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Legs of inbound and outbound sets with direction, leg number and position."""
    def build(legs: DataFrame, route: str) -> DataFrame:
        df = L.with_set_facts(legs, {"direction": L.first_method()}, route=route)
        df = L.number_legs(df.filter(F.col("direction").isin("INBOUND", "OUTBOUND")), orig=None, route=route)
        return df.select("contactid", SET_ID, "direction", "pipe_ctr_legid", "pipe_ctr_type")
    return H.by_heat(L.with_set_id(_core_legs(spark, folder)), F.col(SET_ID), build)


def split_by_leg_count(spark: SparkSession, folder: str) -> DataFrame:
    """One-leg and multi-leg sets separated and typed under the first rule set."""
    df = C.split_v1(_core_legs(spark, folder))
    return df.select("contactid", SET_ID, "split", "pipe_ctr_legid", "pipe_ctr_type", "pipe_call_type",
                     "pipe_inout_first", F.lit(0).cast("bigint").alias("pipe_ctr_junk"))


def drop_disconnect_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Legs left after removing DISCONNECT (and method-less) legs, with positions recomputed."""
    def build(legs: DataFrame, route: str) -> DataFrame:
        df = L.number_legs(legs, orig=None, kind=None, route=route)
        df = df.filter(~L.is_disconnect_or_unknown())
        df = L.number_legs(df, orig=None, legid=None, kind="pipe_ctr_type", route=route)
        return df.select("contactid", SET_ID, "pipe_ctr_legid", "pipe_ctr_type")
    return H.by_heat(L.with_set_id(_core_legs(spark, folder)), F.col(SET_ID), build)


def entry_labels(spark: SparkSession, folder: str) -> DataFrame:
    """How each leg began and ended."""
    return _legs(spark, folder).select("contactid", leg_label().alias("pipe_inout_first"))


def exit_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per set: legs and the label of its final leg (null for a one-leg set)."""
    df = L.with_set_id(_core_legs(spark, folder))
    out = df.groupBy(SET_ID).agg(F.count(F.lit(1)).alias("legs"), F.max_by(leg_label(), L.leg_key()).alias("_last"))
    return out.select(SET_ID, "legs", F.when(F.col("legs") > 1, F.col("_last")).alias("pipe_inout_final"))


def sets_with_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Per set: legs, TRANSFER legs and whether it has any."""
    df = L.with_set_id(_legs(spark, folder))
    out = df.groupBy(SET_ID).agg(F.count(F.lit(1)).alias("legs"),
                                 F.count_if(F.col("initiationmethod") == "TRANSFER").alias("transfers"))
    return out.withColumn("has_transfer", F.col("transfers") > 0)


def classify_call_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per set: INBOUND if any leg is, else OUTBOUND if any is, else OTHER."""
    df = L.with_set_id(_legs(spark, folder))
    out = df.groupBy(SET_ID).agg(F.count_if(F.col("initiationmethod") == "INBOUND").alias("_in"),
                                 F.count_if(F.col("initiationmethod") == "OUTBOUND").alias("_out"))
    return out.select(SET_ID, F.when(F.col("_in") > 0, "INBOUND").when(F.col("_out") > 0, "OUTBOUND")
                      .otherwise("OTHER").alias("pipe_call_type"))


def carry_call_start(spark: SparkSession, folder: str) -> DataFrame:
    """Each leg with the start time of its set's first leg."""
    df = L.with_set_id(_legs(spark, folder))
    df = L.with_set_facts(df, {"call_start": F.min("initiationtimestamp")})
    return df.select("contactid", SET_ID, "call_start")


def distinct_call_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct call-set ids."""
    return R.distinct_call_sets(_legs(spark, folder))


def first_calls(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` smallest set ids with their leg counts."""
    return R.first_calls(_legs(spark, folder), n)


def link_contact_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Each contact with the customer journey it belongs to, also across legs that were never exported."""
    return J.link_contact_journeys(_legs(spark, folder))


def trace_calls(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Raw legs of chosen calls (default: the three smallest set ids) with leg numbers."""
    return R.trace_calls(_core_legs(spark, folder), ids)


# ---------------------------------------------------------------------------
# Calls


def promote_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Legs of inbound sets with TRANSFER legs made calls of their own."""
    return C.promote_transfers(_core_legs(spark, folder))


def queue_path(spark: SparkSession, folder: str) -> DataFrame:
    """Per set: ordered queues, their waits and the total wait, DISCONNECT legs ignored."""
    df = L.with_set_id(_core_legs(spark, folder)).filter(~L.is_disconnect_or_unknown())
    df = df.withColumn("_order", L.leg_key())
    return df.groupBy(SET_ID).agg(
        C._ordered_list("queue_name", order="_order").alias("pipe_queue_hops"),
        C._ordered_list("queue_duration", order="_order").alias("pipe_queue_duration"),
        C._total_wait().alias("pipe_queue_total"))


def stitch_first_final(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-leg sets collapsed: early columns from the first leg, late ones from the final leg."""
    df = L.with_set_id(_legs(spark, folder))
    from switchboard.schema import V2_FINAL_LEG_COLUMNS, V2_FIRST_LEG_COLUMNS
    out = df.groupBy(SET_ID).agg(
        F.count(F.lit(1)).alias("legs"),
        F.min_by(F.struct(*V2_FIRST_LEG_COLUMNS), L.leg_key()).alias("_first"),
        F.max_by(F.struct(*V2_FINAL_LEG_COLUMNS), L.leg_key()).alias("_final"))
    return out.filter(F.col("legs") > 1).select(
        SET_ID, "legs", *[F.col(f"_first.{c}").alias(c) for c in V2_FIRST_LEG_COLUMNS],
        *[F.col(f"_final.{c}").alias(c) for c in V2_FINAL_LEG_COLUMNS])


def collapse_outbound(spark: SparkSession, folder: str) -> DataFrame:
    """Outbound sets reduced to their first leg with entry and exit labels."""
    return C.collapse_outbound(_core_legs(spark, folder))


def collapse_inbound(spark: SparkSession, folder: str) -> DataFrame:
    """Second rule set: inbound calls after promotion, exit labels, DISCONNECT removal and stitching."""
    calls = C.build_calls_v2(_legs(spark, folder))
    return calls.filter(F.col("pipe_call_type") != "OUTBOUND")


def build_calls_v2(spark: SparkSession, folder: str) -> DataFrame:
    """One row per call under the live second rule set."""
    return C.build_calls_v2(_legs(spark, folder))


def build_calls_v1(spark: SparkSession, folder: str, semantics: str = "reference") -> DataFrame:
    """One row per call under the first rule set, with junk counts and reasons."""
    return C.build_calls_v1(_legs(spark, folder), semantics)


def collapse_calls_v1(spark: SparkSession, folder: str) -> DataFrame:
    """First rule set collapse: the call table of :func:`build_calls_v1`."""
    return C.build_calls_v1(_legs(spark, folder))


def remove_junk_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Kept legs of the first rule set with per-set junk counts and last-leg reason."""
    return C.remove_junk_v1(_core_legs(spark, folder)).select(
        "contactid", SET_ID, "pipe_ctr_junk", "pipe_ctr_junk_reason", "split")


def quarantine_junk_v0(spark: SparkSession, folder: str) -> DataFrame:
    """Legs the oldest rule set quarantines, with their reasons; clean and junk legs are kept as tables."""
    return P.quarantine_junk(_legs(spark, folder), fresh_dir(spark, "quarantine"))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Legs and sets kept and dropped at each cleaning stage of the second rule set."""
    return R.stage_counts(_core_legs(spark, folder))


# ---------------------------------------------------------------------------
# Per-call measures (each leg row treated as a call)


def calendar_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fields of each start time."""
    df = M.calendar_fields(_legs(spark, folder))
    return df.select("contactid", *[c for c in df.columns if c.startswith("pipe_when_")])


def clock_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Time of day of nine event times."""
    df = M.clock_fields(_legs(spark, folder))
    return df.select("contactid", *[c for c in df.columns if c.startswith("pipe_tm_")])


def elapsed_time(spark: SparkSession, folder: str, semantics: str = "reference") -> DataFrame:
    """Seconds from start to disconnection."""
    return M.elapsed_time(_legs(spark, folder), semantics).select("contactid", "pipe_time_total")


def talk_time(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled talk, wrap-up and hold seconds and their sum."""
    return M.talk_time(_legs(spark, folder)).select("contactid", *M.TALK_COLUMNS, "pipe_talk_total")


def outcome_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday, queueing, answer, abandonment and direction flags."""
    df = M.outcome_flags(_legs(spark, folder))
    return df.select("contactid", "pipe_flag_weekday", "pipe_flag_queued", "pipe_flag_queuednot", "pipe_flag_answer",
                     "pipe_flag_queued_abandoned", "pipe_flag_inbound", "pipe_flag_outbound", "pipe_flag_other")


def threshold_flags(spark: SparkSession, folder: str, semantics: str = "reference") -> DataFrame:
    """Speed-of-answer, quick-abandonment and call-length flags."""
    df = M.threshold_flags(_legs(spark, folder), semantics)
    return df.select("contactid", "pipe_flag_answerin20", "pipe_flag_answerin30", "pipe_flag_answerin60",
                     "pipe_flag_queued_abandoned10", "pipe_flag_calllonger30", "pipe_flag_talk_abandoned5")


def survey_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Valid survey answers per question and overall."""
    df = M.survey_flags(_legs(spark, folder))
    return df.select("contactid", "q1", "q2", "q3", "q4", "q5", "pipe_flag_survey")


# ---------------------------------------------------------------------------
# Lookups and enrichment (each leg row treated as a call)


def _phone_periods(spark: SparkSession, folder: str, as_of) -> DataFrame:
    return K.phone_periods(Tables(spark, folder).phone_lookup, as_of)


def join_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Agent name, member centre and office of each call."""
    t = Tables(spark, folder)
    out = E.join_agents(t.legs(), K.broadcast_checked(t.agents))
    return out.select("contactid", "agent_username", "ref_okta_advisername", "ref_okta_member", "ref_okta_office")


def join_members(spark: SparkSession, folder: str) -> DataFrame:
    """Full and short member-centre name of each call."""
    t = Tables(spark, folder)
    out = E.join_members(t.legs(), K.broadcast_checked(K.member_lookup(t.members)))
    return out.select("contactid", "attributes_formember", "ref_lss_fullname", "ref_lss_shortname")


def join_phone_service(spark: SparkSession, folder: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """The service that held each call's dialled number on the call date."""
    t = Tables(spark, folder)
    calls = t.legs().withColumn("pipe_when_date", date_of_text("initiationtimestamp"))
    out = E.join_phone_service(calls, K.broadcast_checked(_phone_periods(spark, folder, as_of)))
    return out.select("contactid", "systemendpoint_address", "pipe_when_date", "ref_phone_service")


def join_transfer_service(spark: SparkSession, folder: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """The service that held each call's transfer number on the call date."""
    t = Tables(spark, folder)
    calls = t.legs().withColumn("pipe_when_date", date_of_text("initiationtimestamp"))
    out = E.join_transfer_service(calls, K.broadcast_checked(_phone_periods(spark, folder, as_of)))
    return out.select("contactid", "transferredtoendpoint_address", "ref_transfer_service")


def join_queues(spark: SparkSession, folder: str) -> DataFrame:
    """Queue service and description of each call."""
    t = Tables(spark, folder)
    out = E.join_queues(t.legs(), K.broadcast_checked(t.queue_lookup))
    return out.select("contactid", "queue_name", "ref_queue_service", "ref_queue_description")


def join_advice_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Advice group of the member centre called and of the agent's member centre."""
    t = Tables(spark, folder)
    with_agent = E._left_lookup(t.legs(), K.broadcast_checked(t.agents), "agent_username", "okta_id",
                                {"ref_okta_member": "ref_okta_member"})
    out = E.join_advice_groups(with_agent, K.broadcast_checked(t.advice_groups))
    return out.select("contactid", "ref_okta_member", "ref_formember_advicegroup", "ref_okta_advicegroup")


def join_single_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Single-service group of each call's queue."""
    t = Tables(spark, folder)
    out = E.join_single_queue(t.legs(), K.broadcast_checked(t.single_queues))
    return out.select("contactid", "queue_name", "ref_single_group")


def join_sub_service(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-service of each call's dialled number."""
    t = Tables(spark, folder)
    out = E.join_sub_service(t.legs(), K.broadcast_checked(K.sub_service_lookup(t.sub_services)))
    return out.select("contactid", "systemendpoint_address", "ref_alink_service")


def guard_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lookup keys that calls use; enrichment refuses to run while any exist."""
    t = Tables(spark, folder)
    lookups = E.LookupSet(phone=t.phone_lookup, queues=t.queue_lookup, agents=t.agents,
                          members=K.member_lookup(t.members), advice_groups=t.advice_groups,
                          single_queues=t.single_queues, sub_services=K.sub_service_lookup(t.sub_services))
    return E.guard_join_fanout(t.legs(), lookups)


def service_flags(spark: SparkSession, folder: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Per call row: each catalogue flag set by its dialled number's or its queue's service.

    The calls are never shuffled.  Dialled-number periods are expanded to
    one row per number and day holding the set of flags of that day
    (overlapping periods merge there, so each flag appears once per call
    row), and queues to one row per queue; both are small and joined by
    size-checked broadcast.  The catalogue is joined to both, so several
    services may set one flag.
    """
    t = Tables(spark, folder)
    calls = t.legs().select("contactid", "systemendpoint_address", "queue_name",
                            date_of_text("initiationtimestamp").alias("pipe_when_date"))
    catalog = t.service_catalog.filter(F.col("flag_name").isNotNull()).select("valid_service", "flag_name")
    phone_days = (K.expand_phone_validity(t.phone_lookup, as_of)
                  .join(catalog, F.col("ref_phone_service") == F.col("valid_service"))
                  .groupBy("ref_phone", "ref_phone_date").agg(F.collect_set("flag_name").alias("_phone_flags")))
    queues = (t.queue_lookup.join(catalog, F.col("ref_queue_service") == F.col("valid_service"))
              .groupBy("ref_queue").agg(F.collect_set("flag_name").alias("_queue_flags")))
    joined = (calls
              .join(K.broadcast_checked(phone_days),
                    (calls["systemendpoint_address"] == phone_days["ref_phone"])
                    & (calls["pipe_when_date"] == phone_days["ref_phone_date"]), "left")
              .join(K.broadcast_checked(queues), calls["queue_name"] == queues["ref_queue"], "left"))
    none = F.array().cast("array<string>")
    flags = F.array_union(F.coalesce("_phone_flags", none), F.coalesce("_queue_flags", none))
    return joined.select("contactid", F.explode(flags).alias("flag_name"))


def enrich_calls(spark: SparkSession, folder: str, as_of: _dt.date | str = AS_OF,
                 on_conflict: str = "stop") -> DataFrame:
    """Second-rule-set calls with every lookup attribute, guarded against fan-out."""
    t = Tables(spark, folder)
    legs = t.legs()
    calls = C.build_calls_v2(legs).withColumn("pipe_when_date", date_of_text("initiationtimestamp"))
    return E.enrich_calls(calls, E.LookupSet.from_tables(t, as_of), on_conflict=on_conflict, legs=legs)


def analysis_table(spark: SparkSession, folder: str, as_of: _dt.date | str = AS_OF,
                   semantics: str = "reference", on_conflict: str = "stop") -> DataFrame:
    """The analysis table of the second rule set."""
    return P.analysis_from_tables(Tables(spark, folder), "v2", semantics, as_of, on_conflict)


# ---------------------------------------------------------------------------
# Lookup maintenance


def expand_phone_validity(spark: SparkSession, folder: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """One row per day of each dialled-number validity period."""
    return K.expand_phone_validity(Tables(spark, folder).phone_lookup, as_of)


def load_phone_lookup(spark: SparkSession, folder: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """The dialled-number lookup with date bounds; refuses overlapping periods."""
    return K.load_phone_lookup(Tables(spark, folder).phone_lookup, as_of)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys listed more than once in each keyed lookup."""
    t = Tables(spark, folder)
    frames = {"agents": t.agents, "members": t.members, "advice_groups": t.advice_groups,
              "single_queues": t.single_queues, "sub_services": K.sub_service_lookup(t.sub_services),
              "queue_lookup": t.queue_lookup}
    parts = [K.repeated_keys(df, K.LOOKUP_KEYS[name]).select(F.lit(name).alias("lookup"), "key", "n")
             for name, df in frames.items()]
    return R.union_all(parts)


def find_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping validity periods in the phone and queue sheets."""
    t = Tables(spark, folder)
    return V.find_overlaps(t.phone_sheet, V.PHONE_SHEET).unionByName(V.find_overlaps(t.queue_sheet, V.QUEUE_SHEET))


def queue_peak_waiting(spark: SparkSession, folder: str) -> DataFrame:
    """Per queue and day: the most callers who waited at once, when, and all seconds waited."""
    return QW.queue_peak_waiting(_legs(spark, folder))


def find_invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows whose start or finish is not a real date."""
    t = Tables(spark, folder)
    return V.find_invalid_dates(t.phone_sheet, V.PHONE_SHEET).unionByName(
        V.find_invalid_dates(t.queue_sheet, V.QUEUE_SHEET))


def check_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct sheet service labelled ``ok`` or ``new``."""
    t = Tables(spark, folder)
    return V.check_vocabulary(t.phone_sheet, V.PHONE_SHEET, t.service_catalog).unionByName(
        V.check_vocabulary(t.queue_sheet, V.QUEUE_SHEET, t.service_catalog))


def validate_phone_sheet(spark: SparkSession, folder: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Rows of the first failing check of the phone sheet (none when it passes)."""
    t = Tables(spark, folder)
    return V.validate_sheet(t.phone_sheet, V.PHONE_SHEET, t.service_catalog, as_of).violations


def validate_queue_sheet(spark: SparkSession, folder: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Rows of the first failing check of the queue sheet (none when it passes)."""
    t = Tables(spark, folder)
    return V.validate_sheet(t.queue_sheet, V.QUEUE_SHEET, t.service_catalog, as_of).violations


def diff_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Rows new in the sheets or vanished from the published lookups."""
    t = Tables(spark, folder)
    return V.diff_lookup(t.phone_sheet, t.phone_lookup, V.PHONE_SHEET).unionByName(
        V.diff_lookup(t.queue_sheet, t.queue_lookup, V.QUEUE_SHEET))


def publish_lookup(spark: SparkSession, folder: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Publish decision per lookup; publishes (with backup) into a fresh folder."""
    return P.publish_lookup(Tables(spark, folder), fresh_dir(spark, "published"), as_of)


def refresh_lookups(spark: SparkSession, folder: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """The scheduled lookup refresh, writing into a fresh folder; returns a status per lookup."""
    return P.refresh_lookups(Tables(spark, folder), fresh_dir(spark, "lookups"), as_of)


# ---------------------------------------------------------------------------
# Reports


def count_by(spark: SparkSession, folder: str,
             columns: tuple[str, ...] = ("systemendpoint_address", "attributes_servicename")) -> DataFrame:
    """Rows per distinct combination of ``columns``."""
    return R.count_by(_legs(spark, folder), list(columns))


def pivot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Legs by method against position in their set."""
    return R.pivot_counts(_core_legs(spark, folder))


def crosstab(spark: SparkSession, folder: str, side: str = "initiationmethod",
             header: str = "disconnectreason") -> DataFrame:
    """Two-way counts of two leg columns with totals and N/A for nulls, one row per cell."""
    return R.crosstab(_legs(spark, folder), side, header)


def largest_call_sets(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The call sets with the most legs and their share of all legs."""
    return R.largest_call_sets(_legs(spark, folder), k)


def profile_columns(spark: SparkSession, folder: str, elem_max: int = 20) -> DataFrame:
    """Profile of every leg column."""
    return R.profile_columns(_legs(spark, folder).select(*LEG_COLUMNS), elem_max=elem_max)


def top_values(spark: SparkSession, folder: str, column: str = "queue_name", k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of a leg column."""
    return R.top_values(_legs(spark, folder), column, k)


def _v1_v2_calls(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    legs = _core_legs(spark, folder)
    v1 = M.calendar_fields(C.build_calls_v1(legs))
    v2 = M.calendar_fields(C.build_calls_v2(legs))
    return v1, v2


def compare_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per date under the first and second rule sets, side by side."""
    v1, v2 = _v1_v2_calls(spark, folder)
    return R.compare_daily_counts(v1, v2)


def compare_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Call counts of the first and second rule sets and their difference."""
    v1, v2 = _v1_v2_calls(spark, folder)
    return R.compare_totals(v1, v2)


def reconcile_call_ids(spark: SparkSession, folder: str, semantics: str = "reference") -> DataFrame:
    """Raw set ids lined up with the call ids of both rule sets."""
    legs = _core_legs(spark, folder)
    return R.reconcile_call_ids(legs, C.build_calls_v1(legs), C.build_calls_v2(legs), semantics)


def count_call_id_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """How many ids differ between the raw sets and the calls of either rule set."""
    return R.reconcile_summary(reconcile_call_ids(spark, folder))


def daily_queue_service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and queue: inbound calls queued, answered and abandoned (second rule set)."""
    calls = C.build_calls_v2(_core_legs(spark, folder))
    return R.daily_queue_service_levels(M.derive_analysis(calls, "reference", "v2"))


def agent_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent and day: legs and seconds of talk, hold and wrap-up."""
    return R.agent_daily_activity(_legs(spark, folder))


def survey_response_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per question slot and response: answers and validity."""
    return R.survey_response_summary(_legs(spark, folder))


def hourly_queue_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per dialled number, date and hour: legs queued, answered and abandoned."""
    return R.hourly_queue_load(_legs(spark, folder))


def count_rule_set_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """How many call ids the raw legs and the calls of the first and second rule sets share or miss."""
    legs = _core_legs(spark, folder)
    return R.count_shared_ids(legs, C.build_calls_v1(legs), C.build_calls_v2(legs))


#: What the monthly service report reads of a call's legs: for its flags, talk time and services.
SERVICE_REPORT_COLUMNS = ["initiationmethod", "systemendpoint_address", "queue_name", "initiationtimestamp", "agent_connectedtoagenttimestamp",
                          "queue_enqueuetimestamp", *M.TALK_COLUMNS]


def service_monthly_performance(spark: SparkSession, folder: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Per month and service: inbound calls queued, answered and abandoned, service level and talk time."""
    t = Tables(spark, folder)
    calls = M.outcome_flags(M.talk_time(M.calendar_fields(C.build_calls_v2(t.legs(), columns=SERVICE_REPORT_COLUMNS))))
    calls = E.join_phone_service(calls, K.broadcast_checked(_phone_periods(spark, folder, as_of)))
    return R.service_monthly_performance(E.join_queues(calls, K.broadcast_checked(t.queue_lookup)))
