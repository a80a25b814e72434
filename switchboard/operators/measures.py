"""Per-call measures: calendar and clock fields, durations, flags, survey.

Every function here is a projection: it adds or replaces columns and never
changes the row count, so a chain of them is one whole-stage-codegen span.

``semantics='reference'`` reproduces the established figures exactly,
including their known oddities; ``'corrected'`` gives the evident intent:

* elapsed time ignores the date in reference mode (negative across
  midnight); corrected uses full timestamps;
* waits are compared as text in reference mode (``'100' < '21'``);
  corrected compares whole seconds;
* survey-prompt rules containing a newline never fire in reference mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.functions.dates import (
    clock_seconds,
    clock_text,
    date_of_text,
    epoch_seconds,
    week_of_year_monday,
)
from switchboard.functions.numbers import flag, whole_number, zero_filled
from switchboard.functions.prompts import apply_rules, clean_prompt
from switchboard.schema import CLOCK_SOURCES, INBOUND, OUTBOUND, QUESTION_COLUMNS, RESPONSE_COLUMNS

VALID_RESPONSES = ("1", "2", "3", "4", "5")
TALK_COLUMNS = ("agent_agentinteractionduration", "agent_aftercontactworkduration", "agent_customerholdduration")

# Thresholds, in whole seconds, of the service-level flags.
ANSWER_WITHIN = {"pipe_flag_answerin20": 21, "pipe_flag_answerin30": 31, "pipe_flag_answerin60": 61}
ABANDONED_WITHIN = 11
CALL_LONGER_THAN = 30
TALK_SHORTER_THAN = 6


def _check(semantics: str) -> None:
    if semantics not in ("reference", "corrected"):
        raise ValueError(f"unknown semantics {semantics!r}")


def start_text(ts: str = "initiationtimestamp") -> Column:
    """First 19 characters of the start with the first ``T`` turned into a space."""
    return F.regexp_replace(F.substring(F.col(ts), 1, 19), r"^([^T]*)T", "$1 ")


def calendar_fields(df: DataFrame, ts: str = "initiationtimestamp") -> DataFrame:
    """Date, week, weekday, month, time, hour, minute and second of the start."""
    s = start_text(ts)
    d = date_of_text(s)
    time = F.substring(s, 12, 8)
    known = d.isNotNull()
    return df.withColumns({
        "pipe_when_date": d,
        "pipe_when_week": week_of_year_monday(d),
        "pipe_when_day": F.when(known, F.date_format(d, "EEEE")),
        "pipe_when_month": F.when(known, F.date_format(d, "yyyy-MM")),
        "pipe_when_time": F.when(known, time),
        "pipe_when_hour": F.when(known, F.substring(time, 1, 2)),
        "pipe_when_minute": F.when(known, F.substring(time, 4, 2)),
        "pipe_when_second": F.when(known, F.substring(time, 7, 2)),
    })


def clock_fields(df: DataFrame) -> DataFrame:
    """Time of day (``HH:MM:SS``) of nine event times, no zone shift."""
    return df.withColumns({name: clock_text(src) for name, src in CLOCK_SOURCES})


def elapsed_time(df: DataFrame, semantics: str = "reference") -> DataFrame:
    """``pipe_time_total``: seconds from the start to the disconnection."""
    _check(semantics)
    start, end = "initiationtimestamp", "disconnecttimestamp"
    if semantics == "reference":
        total = clock_seconds(clock_text(end)) - clock_seconds(clock_text(start))
    else:
        total = epoch_seconds(end) - epoch_seconds(start)
    return df.withColumn("pipe_time_total", total.cast("bigint"))


def talk_time(df: DataFrame) -> DataFrame:
    """Zero-fill talk, wrap-up and hold seconds in place and add ``pipe_talk_total``."""
    df = df.withColumns({c: zero_filled(c) for c in TALK_COLUMNS})
    return df.withColumn("pipe_talk_total", sum((F.col(c) for c in TALK_COLUMNS[1:]), F.col(TALK_COLUMNS[0])))


def outcome_flags(df: DataFrame, ts: str = "initiationtimestamp") -> DataFrame:
    """Weekday, queued, not queued, answered, abandoned, inbound, outbound, other."""
    d = date_of_text(ts)
    queued = F.col("queue_enqueuetimestamp").isNotNull()
    answered = F.col("agent_connectedtoagenttimestamp").isNotNull()
    method = F.col("initiationmethod")
    return df.withColumns({
        "pipe_flag_weekday": flag(F.weekday(d) < 5),
        "pipe_flag_queued": flag(queued),
        "pipe_flag_queuednot": flag(~queued),
        "pipe_flag_answer": flag(answered),
        "pipe_flag_queued_abandoned": flag(queued & ~answered),
        "pipe_flag_inbound": flag(method == INBOUND),
        "pipe_flag_outbound": flag(method == OUTBOUND),
        "pipe_flag_other": flag(~F.coalesce(method.isin(INBOUND, OUTBOUND), F.lit(False))),
    })


def _below(value: Column, limit: int, as_text: bool) -> Column:
    """``value < limit``, compared as text in binary order or as whole numbers."""
    if as_text:
        return value.cast("string") < F.lit(str(limit))
    return whole_number(value) < F.lit(limit)


def threshold_flags(df: DataFrame, semantics: str = "reference", answer_wait: str = "queue_duration",
                    abandon_wait: str | Column = "queue_duration", abandon_as_text: bool | None = None) -> DataFrame:
    """Speed-of-answer, quick-abandonment and call-length flags.

    ``answer_wait`` and ``abandon_wait`` name the wait each flag reads; in
    reference mode they are compared as text unless ``abandon_as_text`` says
    the abandonment wait is a number.
    """
    _check(semantics)
    text = semantics == "reference"
    answered = F.col("agent_connectedtoagenttimestamp").isNotNull()
    abandoned = F.col("queue_enqueuetimestamp").isNotNull() & ~answered
    wait_a = F.col(answer_wait)
    wait_b = F.col(abandon_wait) if isinstance(abandon_wait, str) else abandon_wait
    abandon_text = text if abandon_as_text is None else (text and abandon_as_text)
    talk_total = sum((zero_filled(c) for c in TALK_COLUMNS[1:]), zero_filled(TALK_COLUMNS[0]))
    cols = {name: flag(answered & _below(wait_a, limit, text)) for name, limit in ANSWER_WITHIN.items()}
    cols.update({
        "pipe_flag_queued_abandoned10": flag(abandoned & _below(wait_b, ABANDONED_WITHIN, abandon_text)),
        "pipe_flag_calllonger30": flag(zero_filled("agent_agentinteractionduration") > CALL_LONGER_THAN),
        "pipe_flag_talk_abandoned5": flag(answered & (talk_total < TALK_SHORTER_THAN)),
    })
    return df.withColumns(cols)


def survey_flags(df: DataFrame) -> DataFrame:
    """``q1``..``q5`` mark a valid answer (exactly ``1``-``5``); ``pipe_flag_survey`` any."""
    qs = {f"q{k}": flag(F.col(c).isin(*VALID_RESPONSES)) for k, c in enumerate(RESPONSE_COLUMNS, start=1)}
    df = df.withColumns(qs)
    return df.withColumn("pipe_flag_survey", flag(F.greatest(*[F.col(q) for q in qs]) > 0))


#: Removal rules of survey prompts, as :func:`~switchboard.functions.prompts.read_rules` gives them.
Rules = Sequence[tuple[str, str]] | None


def clean_survey_prompts(df: DataFrame, semantics: str = "reference", rules: Rules = None) -> DataFrame:
    """Replace the five question texts with their cleaned wording, by ``rules`` or else by the established list.

    The rule chain is written once, as a lambda over the array of the five
    texts, rather than five times; that keeps the generated code of the
    projection small enough for whole-stage code generation.
    """
    _check(semantics)
    cleaned = F.transform(F.array(*[F.col(c) for c in QUESTION_COLUMNS]), lambda x: clean_prompt(x, semantics) if rules is None else apply_rules(x, rules))
    df = df.withColumn("_questions", cleaned)
    return df.withColumns({c: F.col("_questions")[i] for i, c in enumerate(QUESTION_COLUMNS)}).drop("_questions")


def derive_analysis(calls: DataFrame, semantics: str = "reference", rule_set: str = "v2", rules: Rules = None) -> DataFrame:
    """All derived columns of the analysis table; row count unchanged.

    In reference mode the second rule set's wait total is compared as text
    (an outbound call's empty total passing every threshold), while the older
    rule sets compare it as a number.
    """
    _check(semantics)
    df = calendar_fields(calls)
    df = clock_fields(df)
    df = elapsed_time(df, semantics)
    df = talk_time(df)
    df = outcome_flags(df)
    if semantics == "reference":
        if rule_set == "v2":
            total_text = (F.when(F.col("pipe_queue_total").isNotNull(), F.col("pipe_queue_total").cast("string"))
                          .when(F.col("pipe_queue_hops") == "", F.lit("")))
            df = threshold_flags(df, semantics, answer_wait="pipe_queue_duration", abandon_wait=total_text,
                                 abandon_as_text=True)
        else:
            df = threshold_flags(df, semantics, answer_wait="pipe_queue_duration", abandon_wait="pipe_queue_total",
                                 abandon_as_text=False)
    else:
        df = threshold_flags(df, semantics, answer_wait="pipe_queue_total", abandon_wait="pipe_queue_total")
    df = clean_survey_prompts(df, semantics, rules)
    return survey_flags(df)
