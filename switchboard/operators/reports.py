"""Audit and report tables: frequencies, crosstabs, profiles, reconciliations.

Every report here is a distributed aggregation.  Grouping keys such as the
dialled number or the queue are heavily skewed (one number carries a tenth of
all calls), which partial (map-side) aggregation absorbs: each task sends one
row per key it saw, never the key's rows.  Nothing is collected to the
driver except where a report's *columns* depend on the data (crosstab header
values), and that list is bounded and checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from switchboard.functions.dates import date_of_text
from switchboard.functions.numbers import zero_filled
from switchboard.operators.legs import fingerprint, first_method, number_legs, with_previous, with_set_id
from switchboard.operators.lookups import broadcast_checked
from switchboard.schema import INBOUND, LEG_COLUMNS, OUTBOUND, RESPONSE_COLUMNS, SET_ID

POSITIONS = ("only", "first", "middle", "final")
VALID_RESPONSES = ("1", "2", "3", "4", "5")


def count_by(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per distinct combination of ``columns`` (null is a group): ``*columns, n``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def pivot_counts(legs: DataFrame) -> DataFrame:
    """Legs by method against position in their set: ``initiationmethod, only, first, middle, final``."""
    positioned = number_legs(with_set_id(legs), orig=None, legid=None, kind="pipe_ctr_type")
    return (positioned.groupBy("initiationmethod").pivot("pipe_ctr_type", list(POSITIONS))
            .agg(F.count(F.lit(1))).fillna(0, subset=list(POSITIONS))
            .select("initiationmethod", *[F.col(p).cast("bigint").alias(p) for p in POSITIONS]))


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values: ``rank, value, n``; ties in value order, null last."""
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("value").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "value", "n")


def largest_call_sets(legs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` call sets with the most legs: ``rank, pipe_ctr_setid, legs, share``.

    A call set is one telephone call, so its legs are few; a set id holding a
    large share of all legs points at an export that files unrelated legs
    under one id (the rule sets build such a set by a global sort rather than
    in one task, but its calls are still suspect).  Counting combines
    map-side, and only the top ``k`` rows are ordered.
    ``share`` is the set's legs as a fraction of all legs.
    """
    counts = with_set_id(legs).groupBy(SET_ID).agg(F.count(F.lit(1)).alias("legs"))
    total = legs.count()
    top = counts.orderBy(F.col("legs").desc(), F.col(SET_ID).asc()).limit(k)
    w = Window.orderBy(F.col("legs").desc(), F.col(SET_ID).asc())
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), SET_ID, "legs",
                      (F.col("legs") / F.lit(max(total, 1))).alias("share"))


def first_calls(legs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest set ids with their leg counts, for inspection."""
    sets = with_set_id(legs).groupBy(SET_ID).agg(F.count(F.lit(1)).alias("legs"))
    return sets.orderBy(F.col(SET_ID).asc()).limit(n)


def distinct_call_sets(legs: DataFrame) -> DataFrame:
    return with_set_id(legs).select(SET_ID).distinct()


def trace_calls(legs: DataFrame, ids: list[str] | DataFrame | None = None) -> DataFrame:
    """Raw legs of chosen sets with leg numbers and set sizes.

    A set is chosen when its set id, or the contact id of any of its legs, is
    one of ``ids`` (a list, or a one-column DataFrame).  By default the three
    smallest set ids are traced.
    """
    spark = legs.sparkSession
    df = with_set_id(legs)
    if ids is None:
        chosen = F.broadcast(df.select(F.col(SET_ID).alias("id")).distinct().orderBy("id").limit(3))
    elif isinstance(ids, DataFrame):
        chosen = broadcast_checked(ids.toDF("id").distinct())
    else:
        chosen = F.broadcast(spark.createDataFrame([(i,) for i in sorted(set(ids))], "id string"))
    by_set = df.join(chosen, df[SET_ID] == chosen["id"], "left_semi").select(SET_ID)
    by_leg = df.join(chosen, df["contactid"] == chosen["id"], "left_semi").select(SET_ID)
    sets = by_set.unionByName(by_leg).distinct()
    picked = df.join(sets, SET_ID, "left_semi")
    numbered = number_legs(picked, kind=None)
    return numbered.select(SET_ID, "contactid", "initiationmethod", "initiationtimestamp", "pipe_ctr_legid",
                           "pipe_ctr_orig")


def stage_counts(legs: DataFrame) -> DataFrame:
    """Legs and sets kept and dropped at each cleaning stage of the second rule set.

    Each set is summarised once (its legs, whether it is typed, its legs left
    after deduplication), then the per-set rows are added up.
    """
    df = with_previous(with_set_id(legs).withColumn("dup_check", fingerprint()), "dup_check", "_prev")
    dup = F.coalesce(F.col("dup_check") == F.col("_prev"), F.lit(False))
    per_set = df.groupBy(SET_ID).agg(
        F.count(F.lit(1)).alias("raw"),
        first_method().isin(INBOUND, OUTBOUND).alias("typed"),
        F.sum((~dup).cast("bigint")).alias("dedup"),
    ).withColumn("typed", F.coalesce(F.col("typed"), F.lit(False)))
    totals = per_set.agg(
        F.sum("raw").alias("raw_legs"), F.count(F.lit(1)).alias("raw_sets"),
        F.sum(F.when(F.col("typed"), F.col("raw")).otherwise(0)).alias("typed_legs"),
        F.count_if(F.col("typed")).alias("typed_sets"),
        F.sum(F.when(F.col("typed"), F.col("dedup")).otherwise(0)).alias("dedup_legs"),
    )
    stages = F.expr(
        "stack(3, 'raw', raw_legs, raw_sets, 0L, "
        "'typed', typed_legs, typed_sets, raw_legs - typed_legs, "
        "'deduplicated', dedup_legs, typed_sets, typed_legs - dedup_legs) as (stage, legs, sets, dropped_legs)")
    return totals.select(stages).select(
        "stage", F.coalesce(F.col("legs"), F.lit(0)).cast("bigint").alias("legs"),
        F.col("sets").cast("bigint").alias("sets"),
        F.coalesce(F.col("dropped_legs"), F.lit(0)).cast("bigint").alias("dropped_legs"))


def crosstab(df: DataFrame, side: str, header: str, na_text: str = "N/A") -> DataFrame:
    """Two-way counts with totals and an ``na_text`` row and column for nulls, one row per cell.

    Output: ``side`` and ``header`` as text, ``side_kind``, ``header_kind`` and ``n``. A kind is 0 for a
    total, 1 for a value and 2 for null, so values that read ``TOTAL`` or ``na_text`` stay apart from
    the markers. Cells without rows are absent. Any number of different values fits.
    """
    cells = df.select(F.col(side).cast("string").alias("s"), F.col(header).cast("string").alias("h")).cube("s", "h").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("s").alias("all_s"), F.grouping("h").alias("all_h"))
    kind = lambda value, total: F.when(F.col(total) == 1, 0).when(F.col(value).isNull(), 2).otherwise(1)
    label = lambda value, total: F.when(F.col(total) == 1, F.lit("TOTAL")).otherwise(F.coalesce(value, F.lit(na_text)))
    return cells.select(label("s", "all_s").alias("side"), kind("s", "all_s").alias("side_kind"),
                        label("h", "all_h").alias("header"), kind("h", "all_h").alias("header_kind"), "n")


def profile_columns(df: DataFrame, columns: list[str] | None = None, elem_max: int = 20) -> DataFrame:
    """Per column: a summary row, then its ``elem_max`` most frequent values.

    Output: ``seq, source, info, dataset, total, pcent``.  The summary's total
    is the number of distinct values (null included).  Values are counted in
    one pass over an unpivoted table with partial aggregation.  One pass over
    the counts then keeps ``elem_max`` values per column without sorting all
    distinct values (beyond 128 columns Spark does sort them).  There are no
    rows if ``elem_max`` is under 1.
    """
    columns = columns or df.columns
    # The position stands for the column's name, which would take room beside every distinct value.
    pairs = F.array(*[F.struct(F.lit(i).alias("pos"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)])
    # Values come first in the key: counts that outgrow a task's memory are sorted by it, and few positions tell rows apart.
    counts = (df.select(F.inline(pairs)).where(F.lit(elem_max > 0))
              .groupBy("value", "pos").agg(F.count(F.lit(1)).alias("total")))
    rank = F.struct((-F.col("total")).alias("less"), F.isnull("value").alias("absent"), "value")
    # The counts of a column add up to all rows.
    profiles = counts.groupBy("pos").agg(F.count(F.lit(1)).alias("uniques"), F.sum("total").alias("n"),
                                         InternalFunction.collect_top_k(rank, max(elem_max, 1), True).alias("top"))
    summary = F.struct(
        F.concat(F.lit("summary - datatype :character, uniques : "), F.col("uniques").cast("string"),
                 F.when(F.col("uniques") > elem_max, F.lit(f", max printed : {elem_max}")).otherwise(F.lit("")))
        .alias("info"),
        F.lit("").alias("dataset"), F.col("uniques").alias("total"), F.lit("").alias("pcent"))
    elements = F.transform("top", lambda value: F.struct(
        F.lit("element").alias("info"), value["value"].alias("dataset"), (-value["less"]).alias("total"),
        F.concat(F.bround(-value["less"] * 100.0 / F.col("n"), 0).cast("bigint").cast("string"), F.lit(" %")).alias("pcent")))
    lines = profiles.select("pos", F.posexplode(F.concat(F.array(summary), elements)).alias("_sub", "_line"))
    return lines.select(F.row_number().over(Window.orderBy("pos", "_sub")).cast("bigint").alias("seq"),
                        F.array(*map(F.lit, columns))[F.col("pos")].alias("source"), "_line.*")


# ---------------------------------------------------------------------------
# Comparing two call tables


def compare_daily_counts(first: DataFrame, second: DataFrame, date: str = "pipe_when_date",
                         names: tuple[str, str] = ("v1", "v2")) -> DataFrame:
    """Calls per date in each of two call tables, side by side."""
    a, b = names
    tagged = first.select(F.col(date).alias("date"), F.lit(a).alias("_t")).unionByName(
        second.select(F.col(date).alias("date"), F.lit(b).alias("_t")))
    return tagged.groupBy("date").agg(F.count_if(F.col("_t") == a).alias(f"calls_{a}"),
                                      F.count_if(F.col("_t") == b).alias(f"calls_{b}"))


def compare_totals(first: DataFrame, second: DataFrame, names: tuple[str, str] = ("v1", "v2")) -> DataFrame:
    """Both row counts and their absolute difference."""
    a, b = names
    tagged = first.select(F.lit(a).alias("_t")).unionByName(second.select(F.lit(b).alias("_t")))
    return tagged.agg(F.count_if(F.col("_t") == a).alias(f"rows_{a}"), F.count_if(F.col("_t") == b).alias(f"rows_{b}")) \
        .withColumn("difference", F.abs(F.col(f"rows_{a}") - F.col(f"rows_{b}")))


def reconcile_call_ids(legs: DataFrame, first: DataFrame, second: DataFrame, semantics: str = "reference",
                       names: tuple[str, str] = ("v1", "v2")) -> DataFrame:
    """Line up raw set ids with the call ids of two call tables.

    Reference mode joins both tables on the raw id (a promoted transfer, whose
    call id is not a raw set id, shows as unmatched rows); a missing id is
    written ``-``.  Output: ``ctr, <a>, <b>, ctr_not_<a>, ctr_not_<b>, <a>_<b>``.
    Corrected mode gives one row per id with presence flags.
    """
    a, b = names
    raw = distinct_call_sets(legs).select(F.col(SET_ID).alias("ctr"))
    ta = first.select(F.col(SET_ID).alias(a))
    tb = second.select(F.col(SET_ID).alias(b))
    if semantics == "corrected":
        ids = (raw.select(F.col("ctr").alias("id"), F.lit(1).alias("_r"), F.lit(0).alias("_a"), F.lit(0).alias("_b"))
               .unionByName(ta.select(F.col(a).alias("id"), F.lit(0).alias("_r"), F.lit(1).alias("_a"), F.lit(0).alias("_b")))
               .unionByName(tb.select(F.col(b).alias("id"), F.lit(0).alias("_r"), F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
        return ids.groupBy("id").agg(F.max("_r").cast("boolean").alias("in_raw"),
                                     F.max("_a").cast("boolean").alias(f"in_{a}"),
                                     F.max("_b").cast("boolean").alias(f"in_{b}"))
    j = raw.join(ta, raw["ctr"] == ta[a], "full_outer")
    j = j.join(tb, j["ctr"] == tb[b], "full_outer")
    return j.select(
        "ctr", F.coalesce(F.col(a), F.lit("-")).alias(a), F.coalesce(F.col(b), F.lit("-")).alias(b)).select(
        "ctr", a, b,
        (F.col("ctr") != F.col(a)).alias(f"ctr_not_{a}"),
        (F.col("ctr") != F.col(b)).alias(f"ctr_not_{b}"),
        (F.col(a) == F.col(b)).alias(f"{a}_{b}"))


def reconcile_summary(lined_up: DataFrame, names: tuple[str, str] = ("v1", "v2")) -> DataFrame:
    """Counts of each combination of the two mismatch flags."""
    a, b = names
    return count_by(lined_up, [f"ctr_not_{a}", f"ctr_not_{b}"])


# ---------------------------------------------------------------------------
# Operational aggregates over legs and calls


def _distinct_rows(legs: DataFrame) -> DataFrame:
    """Rows equal in every leg column counted once."""
    return legs.select(*LEG_COLUMNS).dropDuplicates()


def agent_daily_activity(legs: DataFrame) -> DataFrame:
    """Per agent and day: legs handled and seconds of talk, hold and wrap-up."""
    df = _distinct_rows(legs).filter(F.col("agent_username").isNotNull())
    day = date_of_text(F.coalesce(F.col("agent_connectedtoagenttimestamp"), F.col("initiationtimestamp")))
    return df.groupBy("agent_username", day.alias("day")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(zero_filled("agent_agentinteractionduration")).alias("talk_seconds"),
        F.sum(zero_filled("agent_customerholdduration")).alias("hold_seconds"),
        F.sum(zero_filled("agent_aftercontactworkduration")).alias("wrap_seconds"),
        F.sum(zero_filled("agent_numberofholds")).alias("holds"),
    )


def survey_response_summary(legs: DataFrame) -> DataFrame:
    """Per question slot and response text: answers given and whether the response is valid."""
    df = _distinct_rows(legs)
    answers = F.array(*[F.struct(F.lit(k).alias("question"), F.col(c).alias("response"))
                        for k, c in enumerate(RESPONSE_COLUMNS, start=1)])
    long = df.select(F.inline(answers)).filter(F.col("response").isNotNull())
    return long.groupBy("question", "response").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "valid", F.col("response").isin(*VALID_RESPONSES))


def hourly_queue_load(legs: DataFrame) -> DataFrame:
    """Per dialled number, date and hour: legs queued, answered and abandoned."""
    df = _distinct_rows(legs).filter(F.col("queue_enqueuetimestamp").isNotNull())
    enq = F.col("queue_enqueuetimestamp")
    out = df.groupBy("systemendpoint_address", date_of_text(enq).alias("date"),
                     F.substring(enq, 12, 2).try_cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("queued"),
        F.count_if(F.col("agent_connectedtoagenttimestamp").isNotNull()).alias("answered"))
    return out.withColumn("abandoned", F.col("queued") - F.col("answered"))


def daily_queue_service_levels(analysis: DataFrame) -> DataFrame:
    """Per call date and queue: inbound calls, and how many were queued, answered, abandoned."""
    inbound = analysis.filter(F.col("pipe_call_type") == INBOUND)
    return inbound.groupBy("pipe_when_date", "queue_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("pipe_flag_queued").cast("bigint").alias("queued"),
        F.sum("pipe_flag_answer").cast("bigint").alias("answered"),
        F.sum("pipe_flag_queued_abandoned").cast("bigint").alias("abandoned"),
        F.sum("pipe_flag_answerin20").cast("bigint").alias("answered_in_20s"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda x, y: x.unionByName(y), frames)


def count_shared_ids(legs: DataFrame, v1: DataFrame, v2: DataFrame) -> DataFrame:
    """How many call ids the raw legs and both rule sets share or miss: ``in_legs, in_v1, in_v2, ids``."""
    lists = {"in_legs": with_set_id(legs), "in_v1": v1, "in_v2": v2}
    rows = reduce(DataFrame.union, (df.select(SET_ID, *(F.lit(name == own).alias(name) for name in lists)) for own, df in lists.items()))
    ids = rows.where(F.col(SET_ID).isNotNull()).groupBy(SET_ID).agg(*(F.max(name).alias(name) for name in lists))
    return ids.groupBy(*lists).agg(F.count(F.lit(1)).alias("ids"))


def service_monthly_performance(calls: DataFrame, within: int = 20) -> DataFrame:
    """Per month and service: inbound calls queued, answered and abandoned, the service level and mean talk time.

    ``calls`` has the derived measures and the services of its numbers and queues; a call's service is that of the
    dialled number, else of its queue, else null. The service level is the share of queued calls that were
    answered after at most ``within`` seconds in queues.
    """
    queued = F.col("pipe_flag_queued") == 1
    answered = queued & (F.col("pipe_flag_answer") == 1)
    in_time = answered & (F.col("pipe_queue_total").try_cast("double") <= within)
    count = lambda which: F.count(F.when(which, 1))
    service = F.coalesce("ref_phone_service", "ref_queue_service").alias("service")
    return calls.where(F.col("initiationmethod") == INBOUND).groupBy(F.col("pipe_when_month").alias("month"), service).agg(
        F.count(F.lit(1)).alias("calls"), count(queued).alias("queued"), count(answered).alias("answered"),
        (count(queued) - count(answered)).alias("abandoned"), count(in_time).alias("answered_in_20"),
        F.try_divide(count(in_time), count(queued)).alias("service_level"),
        F.avg(F.when(answered, F.col("pipe_talk_total"))).alias("mean_talk_seconds"))
