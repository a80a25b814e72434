"""Checking hand-edited lookup sheets before they replace a published lookup.

Phones and queues are maintained by hand in sheets, one row per key and
validity period.  Before a sheet is published it must pass, in order:

1. ``headers`` -- every required column is present;
2. ``dates`` -- each start is a real date, each finish is absent or real;
3. ``overlap`` -- no period starts on or before the previous period's finish
   for the same key (periods compared as stored text);
4. ``vocabulary`` -- every service is exactly a permitted catalogue name.

Checks 2-4 return the offending rows as DataFrames; the gate that stops at the
first failing check is the only place a job is started.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.dates import as_date, is_real_date
from switchboard.operators.lookups import broadcast_checked

_STR = "string"


@dataclass(frozen=True)
class SheetSpec:
    """How a hand-edited sheet maps onto its published lookup."""

    lookup: str            # 'phone' or 'queue'
    key: str               # key column of the sheet
    published_prefix: str  # 'ref_phone' or 'ref_queue'

    @property
    def headers(self) -> list[str]:
        return [self.key, "added_by", "date_added", "date_removed", "service", "description"]

    @property
    def published_columns(self) -> list[str]:
        p = self.published_prefix
        return [p, f"{p}_author", f"{p}_start", f"{p}_finish", f"{p}_service", f"{p}_description"]


PHONE_SHEET = SheetSpec("phone", "phone_number", "ref_phone")
QUEUE_SHEET = SheetSpec("queue", "queue", "ref_queue")
SHEETS = {"phone": PHONE_SHEET, "queue": QUEUE_SHEET}


def normalise_headers(sheet: DataFrame) -> DataFrame:
    """Lower-case the headers and write spaces as ``_``."""
    return sheet.toDF(*[c.strip().lower().replace(" ", "_") for c in sheet.columns])


def missing_headers(sheet: DataFrame, spec: SheetSpec) -> list[str]:
    cols = set(normalise_headers(sheet).columns)
    return [h for h in spec.headers if h not in cols]


def find_invalid_dates(sheet: DataFrame, spec: SheetSpec) -> DataFrame:
    """Bad start or finish texts: ``lookup, key, which, value``.

    A start must be a real date; a finish only when present.
    """
    s = normalise_headers(sheet)
    bad_start = s.filter(~F.coalesce(is_real_date(F.col("date_added")), F.lit(False))).select(
        F.lit(spec.lookup).alias("lookup"), F.col(spec.key).cast(_STR).alias("key"), F.lit("start").alias("which"),
        F.col("date_added").alias("value"))
    bad_finish = s.filter(F.col("date_removed").isNotNull() & ~is_real_date(F.col("date_removed"))).select(
        F.lit(spec.lookup).alias("lookup"), F.col(spec.key).cast(_STR).alias("key"), F.lit("finish").alias("which"),
        F.col("date_removed").alias("value"))
    return bad_start.unionByName(bad_finish)


def find_overlaps(sheet: DataFrame, spec: SheetSpec) -> DataFrame:
    """Periods whose start text is on or before the previous period's finish text.

    Within a key, periods are ordered by start text; ties are broken by
    finish, then author and description, so the result is repeatable.
    """
    s = normalise_headers(sheet)
    w = Window.partitionBy(spec.key).orderBy(
        F.col("date_added").asc_nulls_last(), F.col("date_removed").asc_nulls_last(),
        F.col("added_by").asc_nulls_last(), F.col("service").asc_nulls_last(), F.col("description").asc_nulls_last())
    prev = F.lag("date_removed").over(w)
    return (s.withColumn("previous_finish", prev)
            .filter(F.col("date_added") <= F.col("previous_finish"))
            .select(F.lit(spec.lookup).alias("lookup"), F.col(spec.key).alias("key"),
                    F.col("date_added").alias("start"), F.col("date_removed").alias("finish"), "previous_finish"))


def check_vocabulary(sheet: DataFrame, spec: SheetSpec, service_catalog: DataFrame) -> DataFrame:
    """Each distinct service of the sheet with status ``ok`` (exactly permitted) or ``new``."""
    services = normalise_headers(sheet).select(F.col("service")).distinct()
    valid = broadcast_checked(service_catalog.select(F.col("valid_service")).distinct())
    joined = services.join(valid, services["service"] == valid["valid_service"], "left")
    return joined.select(F.lit(spec.lookup).alias("lookup"), F.col("service"),
                         F.when(F.col("valid_service").isNotNull(), "ok").otherwise("new").alias("status"))


def _violations(rows: DataFrame, check: str, key: str, value: str) -> DataFrame:
    return rows.select(F.lit(check).alias("check"), F.col(key).cast(_STR).alias("key"),
                       F.col(value).cast(_STR).alias("value"))


@dataclass
class Validation:
    """The outcome of validating a sheet.

    ``violations`` holds the rows of the first failing check (empty when
    the sheet passes); ``published`` is the sheet renamed to the published
    columns and stamped with the run date, or ``None`` when it failed.
    """

    check: str | None
    violations: DataFrame
    published: DataFrame | None

    @property
    def ok(self) -> bool:
        return self.check is None


def validate_sheet(sheet: DataFrame, spec: SheetSpec, service_catalog: DataFrame,
                   as_of: _dt.date | str) -> Validation:
    """Run the four checks in order and stop at the first that fails."""
    spark = sheet.sparkSession
    empty = spark.createDataFrame([], "check string, key string, value string")
    missing = missing_headers(sheet, spec)
    if missing:
        rows = spark.createDataFrame([("headers", None, m) for m in missing], "check string, key string, value string")
        return Validation("headers", rows, None)
    s = normalise_headers(sheet)
    checks = [
        ("dates", lambda: _violations(find_invalid_dates(s, spec), "dates", "key", "value")),
        ("overlap", lambda: _violations(find_overlaps(s, spec), "overlap", "key", "start")),
        ("vocabulary", lambda: _violations(
            check_vocabulary(s, spec, service_catalog).filter(F.col("status") == "new")
            .withColumn("key", F.lit(None).cast(_STR)), "vocabulary", "key", "service")),
    ]
    for name, build in checks:
        rows = build()
        if not rows.isEmpty():
            return Validation(name, rows, None)
    published = s.select(*[F.col(src).alias(dst) for src, dst in zip(spec.headers, spec.published_columns)]) \
        .withColumn("runningwb_date", F.lit(as_date(as_of)))
    return Validation(None, empty, published)


def _triples(df: DataFrame, key: str, start: str, service: str) -> DataFrame:
    return df.select(F.col(key).cast(_STR).alias("key"), F.col(start).cast(_STR).alias("start"),
                     F.col(service).cast(_STR).alias("service"))


def _absent(left: DataFrame, right: DataFrame) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in ("key", "start", "service")])
    return left.join(right, cond, "left_anti")


def diff_lookup(sheet: DataFrame, published: DataFrame, spec: SheetSpec) -> DataFrame:
    """Triples (key, start, service) on one side only: ``lookup, change, key, start, service``.

    ``new`` rows are only in the sheet, ``vanished`` rows only in the published
    lookup.  Finish dates and descriptions are not compared.
    """
    s = _triples(normalise_headers(sheet), spec.key, "date_added", "service").distinct()
    p = spec.published_prefix
    pub = _triples(published, p, f"{p}_start", f"{p}_service").distinct()
    new = _absent(s, pub).select(F.lit(spec.lookup).alias("lookup"), F.lit("new").alias("change"), "*")
    gone = _absent(pub, s).select(F.lit(spec.lookup).alias("lookup"), F.lit("vanished").alias("change"), "*")
    return new.unionByName(gone)


def count_changes(sheet: DataFrame, published: DataFrame, spec: SheetSpec) -> DataFrame:
    """One row: ``lookup, new_rows, vanished_rows, published``.

    ``new_rows`` counts sheet rows whose triple is not published;
    ``vanished_rows`` counts published rows whose triple left the sheet.
    Only new rows cause publishing.
    """
    s = _triples(normalise_headers(sheet), spec.key, "date_added", "service")
    p = spec.published_prefix
    pub = _triples(published, p, f"{p}_start", f"{p}_service")
    new = _absent(s, pub).agg(F.count(F.lit(1)).alias("new_rows"))
    gone = _absent(pub, s).agg(F.count(F.lit(1)).alias("vanished_rows"))
    # Two one-row aggregates side by side.
    return (new.withColumn("_j", F.lit(1)).join(gone.withColumn("_j", F.lit(1)), "_j")
            .select(F.lit(spec.lookup).alias("lookup"), "new_rows", "vanished_rows",
                    (F.col("new_rows") > 0).alias("published")))
