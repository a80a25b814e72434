"""End-to-end pipelines: calls, the analysis table, and the scheduled jobs.

Each pipeline is one lazy plan per output; the only jobs started before the
final write are the lookup gates (overlaps, repeated keys, sizes, fan-out)
and listings of what a rerun has already finished.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators.calls import build_calls_v0, build_calls_v1, build_calls_v2, mark_junk_v0, quarantine_v0
from switchboard.operators.enrich import LookupSet, analysis_layout, enrich_calls, service_flags
from switchboard.functions.dates import as_date
from switchboard.functions.prompts import read_rules
from switchboard.operators.legs import with_set_id
from switchboard.operators.lookups import service_flag_map
from switchboard.operators.measures import Rules, derive_analysis
from switchboard.operators.validate import SHEETS, count_changes, validate_sheet
from switchboard.schema import LEG_COLUMNS, SET_ID
from switchboard.sources.legs import MONTH, stage
from switchboard.sources.lookups import publish_with_backup, snapshot_lookups
from switchboard.sources.published import current_versions, publish

# End of the reporting period; open validity periods are closed here.
DEFAULT_AS_OF = _dt.date(2026, 6, 30)

def build_calls(legs: DataFrame, rule_set: str = "v2", semantics: str = "reference") -> DataFrame:
    """Calls from legs under a rule set (``v2``, ``v1`` or ``v0``)."""
    if rule_set == "v2":
        return build_calls_v2(legs)
    if rule_set == "v1":
        return build_calls_v1(legs, semantics)
    if rule_set == "v0":
        return build_calls_v0(legs)[0]
    raise ValueError(f"unknown rule set {rule_set!r}")


def analysis_table(calls: DataFrame, lookups: LookupSet, flags: dict[str, list[str]], semantics: str = "reference",
                   rule_set: str = "v2", on_conflict: str = "stop", legs: DataFrame | None = None,
                   rules: Rules = None) -> DataFrame:
    """Derived measures, lookup attributes and service flags, in the analysis layout.

    ``legs``, the calls' source legs, make the fan-out check cheap (see
    :func:`~switchboard.operators.enrich.check_fanout`).
    """
    derived = derive_analysis(calls, semantics, rule_set, rules)
    enriched = enrich_calls(derived, lookups, semantics, on_conflict=on_conflict, legs=legs)
    return analysis_layout(service_flags(enriched, flags), flags)


def analysis_from_tables(tables, rule_set: str = "v2", semantics: str = "reference",
                         as_of: _dt.date | str = DEFAULT_AS_OF, on_conflict: str = "stop") -> DataFrame:
    """The analysis table of every leg in a table folder."""
    legs = tables.legs()
    calls = build_calls(legs, rule_set, semantics)
    lookups = LookupSet.from_tables(tables, as_of)
    flags = service_flag_map(tables.service_catalog)
    return analysis_table(calls, lookups, flags, semantics, rule_set, on_conflict, legs, read_rules(tables.prompt_rules))


# ---------------------------------------------------------------------------
# Monthly refresh


ANALYSIS = "analysis/"


def call_months(legs: DataFrame) -> DataFrame:
    """Each call set with the month of its first start, its legs and a digest of them that ignores their order.

    A call belongs to one month as a whole, so none is cut at a month's edge.
    """
    digest = F.xxhash64(*LEG_COLUMNS).cast("decimal(38,0)")
    sets = with_set_id(legs.select(*LEG_COLUMNS)).groupBy(SET_ID).agg(
        F.min("initiationtimestamp").alias("start"), F.count(F.lit(1)).alias("legs"), F.sum(digest).alias("digest"))
    return sets.select(SET_ID, F.coalesce(F.substring("start", 1, 7), F.lit("unknown")).alias(MONTH), "legs", "digest")


@dataclass
class RefreshResult:
    output: str
    status: DataFrame


def monthly_call_refresh(spark: SparkSession, legs: DataFrame, lookups: LookupSet, flags: dict[str, list[str]],
                         root: str, rule_set: str = "v2", semantics: str = "reference",
                         on_conflict: str = "stop", redo: Collection[str] = (), rules: Rules = None) -> RefreshResult:
    """Bring the analysis table under ``root`` up to date with ``legs``, month by month.

    The log of published tables notes which legs each month was built from. A month is built if it is new, if
    its legs have changed since (late legs, corrections), or if ``redo`` names it, as after a change of the lookups; a
    month that has lost all its calls becomes empty. Each month is put in force once it is complete, so after a
    stop the next run builds what is missing, and readers (see :func:`read_analysis`) never meet half a month.

    ``status`` has one row per month: ``built``, ``skipped`` or ``emptied``.
    """
    work = f"{root.rstrip('/')}/work-{uuid.uuid4().hex[:12]}"
    sets = stage(call_months(legs), f"{work}/sets")
    settings = f"{rule_set} {semantics} {on_conflict}"
    found = {row[MONTH]: f"{settings} {row['legs']} {row['digest']}" for row in sets.groupBy(MONTH).agg(
        F.sum("legs").alias("legs"), F.sum("digest").alias("digest")).collect()}
    versions = current_versions(spark, root).where(F.col("name").startswith(ANALYSIS)).collect()
    built = {row["name"].removeprefix(ANALYSIS): row["note"] for row in versions}
    wanted = built.keys() | found.keys()
    changed = sorted(m for m in wanted if built.get(m) != found.get(m, settings) or m in redo)
    if changed:
        moved = with_set_id(legs.select(*LEG_COLUMNS)).join(
            sets.where(F.col(MONTH).isin(changed)).select(SET_ID, MONTH), SET_ID)
        staged = stage(moved.select(*LEG_COLUMNS, MONTH), f"{work}/legs", partition_by=[MONTH])
    for month in changed:
        month_legs = staged.where(F.col(MONTH) == month).select(*LEG_COLUMNS)
        table = analysis_table(build_calls(month_legs, rule_set, semantics), lookups, flags, semantics, rule_set, on_conflict, month_legs, rules)
        publish(table.withColumn(MONTH, F.lit(month)), root, ANALYSIS + month, found.get(month, settings))
    status = [(m, "skipped" if m not in changed else "built" if m in found else "emptied") for m in sorted(wanted)]
    return RefreshResult(root, spark.createDataFrame(status, "month string, status string"))


def read_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The analysis table that :func:`monthly_call_refresh` keeps under ``root``: all months in force."""
    versions = current_versions(spark, root).where(F.col("name").startswith(ANALYSIS)).orderBy("name").collect()
    if not versions:
        raise LookupError(f"no month is published under {root}")
    return spark.read.parquet(*(f"{root.rstrip('/')}/{row['version']}" for row in versions))


def quarantine_junk(legs: DataFrame, root: str) -> DataFrame:
    """Quarantine junk legs under the oldest rule set; returns their contact ids, set ids and reasons.

    All legs are written once, under ``root``: the clean ones in ``legs/quarantined=false``, the junk with its reasons
    in ``legs/quarantined=true``.
    """
    marked = mark_junk_v0(legs).drop("_rn").withColumn("quarantined", F.col("reason").isNotNull())
    return quarantine_v0(stage(marked, f"{root}/legs", partition_by=["quarantined"]).where("quarantined"))


# ---------------------------------------------------------------------------
# Lookup refresh


def refresh_lookups(tables, root: str, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Snapshot agents and members; validate, compare and republish phones and queues.

    Returns one row per lookup: ``lookup, status, rows, new_rows`` with status
    ``copied``, ``invalid``, ``published`` or ``unchanged``.  An invalid sheet
    publishes nothing; a published one is backed up first.
    """
    spark = tables.spark
    agents, members = tables.agents, tables.members
    snapshot_lookups(agents, members, root)
    rows = [("agents", "copied", agents.count(), 0), ("members", "copied", members.count(), 0)]
    pairs = {"phones": (tables.phone_sheet, tables.phone_lookup, SHEETS["phone"], "phone_lookup"),
             "queues": (tables.queue_sheet, tables.queue_lookup, SHEETS["queue"], "queue_lookup")}
    for label, (sheet, published, spec, name) in pairs.items():
        n_sheet = sheet.count()
        result = validate_sheet(sheet, spec, tables.service_catalog, as_of)
        if not result.ok:
            rows.append((label, "invalid", n_sheet, 0))
            continue
        change = count_changes(sheet, published, spec).first()
        if change["new_rows"] > 0:
            publish_with_backup(published, result.published, root, name, as_of)
            rows.append((label, "published", n_sheet, change["new_rows"]))
        else:
            rows.append((label, "unchanged", n_sheet, 0))
    return spark.createDataFrame(rows, "lookup string, status string, rows bigint, new_rows bigint")


def publish_lookup(tables, root: str, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Republish each of phones and queues from its sheet when the sheet has new rows.

    Returns ``lookup, new_rows, vanished_rows, published``; vanished rows
    never cause or block publishing.  When published, the old table is first
    written as a backup named by ``as_of``, then replaced by the sheet rows
    stamped with ``as_of``.
    """
    spark = tables.spark
    pairs = [("phone", tables.phone_sheet, tables.phone_lookup, "phone_lookup"),
             ("queue", tables.queue_sheet, tables.queue_lookup, "queue_lookup")]
    out = []
    for lookup, sheet, published, name in pairs:
        spec = SHEETS[lookup]
        change = count_changes(sheet, published, spec).first()
        if change["published"]:
            stamped = (sheet.select(*[F.col(s).alias(d) for s, d in zip(spec.headers, spec.published_columns)])
                       .withColumn("runningwb_date", F.lit(as_date(as_of))))
            publish_with_backup(published, stamped, root, name, as_of)
        out.append((lookup, change["new_rows"], change["vanished_rows"], change["published"]))
    return spark.createDataFrame(out, "lookup string, new_rows bigint, vanished_rows bigint, published boolean")
