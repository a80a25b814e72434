"""Published lookups: loading, key checks and size-checked broadcasting.

Lookups are hand-kept dimension tables (dialled numbers, queues, agents,
member centres, groups).  Each is loaded through a declared key so that its
checks are uniform: the dialled-number lookup refuses overlapping validity
periods, the queue lookup refuses a repeated queue, and the others warn.
"""

from __future__ import annotations

import datetime as _dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.dates import as_date

log = logging.getLogger(__name__)

# Largest lookup, in rows, that is shipped whole to every task.  A lookup
# larger than this is joined with a shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000

# Key column of each keyed lookup.
LOOKUP_KEYS = {
    "agents": "okta_id",
    "members": "member_aws",
    "advice_groups": "member_aws",
    "single_queues": "single_queue",
    "sub_services": "ref_alink_phone",
    "queue_lookup": "ref_queue",
    "phone_lookup": "ref_phone",
}


class LookupCheckError(ValueError):
    """A lookup failed a check that makes it unusable for joining."""


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap
    for the small lookups it is meant for and bounded for large ones.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    log.warning("lookup of more than %d rows is joined with a shuffle", max_rows)
    return df


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in two or more rows (exact text, null one key): ``key, n``."""
    return df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def sub_service_lookup(sub_services: DataFrame) -> DataFrame:
    """Kept seed rows (``remove = 0``) of the sub-service lookup, without ``remove``."""
    return sub_services.filter(F.col("remove") == 0).drop("remove")


def member_lookup(members: DataFrame) -> DataFrame:
    """Member centres with a code; rows without one cannot be joined."""
    return members.filter(F.col("member_aws").isNotNull())


def phone_periods(phone_lookup: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Dialled-number periods with date bounds; an open finish is closed at ``as_of``."""
    as_of = as_date(as_of)
    return phone_lookup.select(
        "ref_phone",
        F.try_to_date(F.col("ref_phone_start"), "yyyy-MM-dd").alias("ref_phone_start"),
        F.coalesce(F.try_to_date(F.col("ref_phone_finish"), "yyyy-MM-dd"), F.lit(as_of)).alias("ref_phone_finish"),
        "ref_phone_service",
        "ref_phone_description",
    )


def phone_overlaps(periods: DataFrame) -> DataFrame:
    """Periods starting on or before the previous period's finish for the same number."""
    w = Window.partitionBy("ref_phone").orderBy(F.col("ref_phone_start").asc(), F.col("ref_phone_finish").asc())
    prev = F.lag("ref_phone_finish").over(w)
    return periods.withColumn("previous_finish", prev).filter(F.col("ref_phone_start") <= F.col("previous_finish"))


def load_phone_lookup(phone_lookup: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """The dialled-number lookup ready for joining; raises on overlapping periods."""
    periods = phone_periods(phone_lookup, as_of)
    bad = phone_overlaps(periods)
    if not bad.isEmpty():
        sample = [r["ref_phone"] for r in bad.select("ref_phone").limit(5).collect()]
        raise LookupCheckError(f"dialled-number lookup has overlapping periods, e.g. for {sample}")
    return periods


def load_queue_lookup(queue_lookup: DataFrame) -> DataFrame:
    """The queue lookup ready for joining; raises when a queue is listed twice."""
    dups = repeated_keys(queue_lookup, "ref_queue")
    if not dups.isEmpty():
        sample = [r["key"] for r in dups.limit(5).collect()]
        raise LookupCheckError(f"queue lookup lists queues more than once, e.g. {sample}")
    return queue_lookup


def warn_repeated_keys(lookups: dict[str, DataFrame]) -> list[str]:
    """Log a warning for each keyed lookup that repeats a key, and return their names; one job for all."""
    repeated = [repeated_keys(df.where(F.col(LOOKUP_KEYS[name]).isNotNull()), LOOKUP_KEYS[name]).select(F.lit(name).alias("lookup"))
                for name, df in lookups.items()]
    names = sorted(row["lookup"] for row in reduce(DataFrame.union, repeated).distinct().collect())
    for name in names:
        log.warning("lookup %s repeats keys; joins on them would repeat calls", name)
    return names


def expand_phone_validity(phone_lookup: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """One row per dialled number, service and day of each validity period."""
    periods = phone_periods(phone_lookup, as_of)
    days = F.sequence(F.col("ref_phone_start"), F.col("ref_phone_finish"), F.expr("INTERVAL 1 DAY"))
    return (periods.filter(F.col("ref_phone_finish") >= F.col("ref_phone_start"))
            .select(F.explode(days).alias("ref_phone_date"), "ref_phone", "ref_phone_service"))


def service_flag_map(service_catalog: DataFrame) -> dict[str, list[str]]:
    """``{flag_name: services}`` for catalogue services that set a flag; several may set the same one.

    The catalogue is the vocabulary of permitted services. It is read once, since each flag is a
    column of the analysis table.
    """
    rows = (service_catalog.filter(F.col("flag_name").isNotNull() & F.col("valid_service").isNotNull())
            .groupBy("flag_name").agg(F.sort_array(F.collect_set("valid_service")).alias("services"))
            .orderBy("flag_name").collect())
    return {r["flag_name"]: list(r["services"]) for r in rows}
