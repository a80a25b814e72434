"""Call sets too large for one task, and leg order that stays distributed for them.

The rule sets order legs with windows partitioned by the call-set id, so all
legs of one set meet in one task.  A set is normally a handful of legs, but an
export that files unrelated legs under one id (a reused or default id, a replay
loop) can put a large share of all legs in one set, and that one task would
then carry the whole share.

Such *hot* sets are found first and taken down a separate path:

1. :func:`find_hot_sets` runs a frequent-items pass over the two id columns
   (one scan, map-side combined, no shuffle), then counts the candidates
   exactly.  Only sets above ``min_rows`` legs are returned; there are at most
   ``1 / support`` candidates, so the list has a proven bound.
2. :func:`rank_legs` numbers the legs of hot sets in leg order with a global
   sort: range partitioning samples the whole sort key (set id *and* leg
   order), so one set's legs spread over many tasks.  Each task numbers its own
   rows; the rows of the same set in earlier tasks are counted from a table of
   one row per (task, set), which holds at most ``tasks + sets`` rows.
3. Everything the window path reads from leg order is then a join on
   (set id, leg number) or an aggregate that combines map-side, so no task
   holds a whole hot set.

Routing is exact either way: both paths compute the same result, the path only
decides how the work is spread.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.operators.lookups import broadcast_checked
from switchboard.session import fresh_dir

log = logging.getLogger(__name__)

# A set with more legs than this is taken off the window path.  A task can sort
# and scan a million packed legs comfortably; beyond that it spills and stalls.
HOT_SET_ROWS = 1_000_000

# Smallest support Spark's frequent-items pass accepts.  On very large tables
# it bounds which sets can be found: a set must hold at least this share of
# all legs (one in ten thousand) as well as more than ``HOT_SET_ROWS`` legs.
MIN_SUPPORT = 1e-4

# Routing choices for the rule sets: find hot sets, take every set down the
# window path, or take every set down the ranked path.
ROUTES = ("auto", "windows", "ranked")


def find_hot_sets(legs: DataFrame, key: Column, min_rows: int = HOT_SET_ROWS) -> list:
    """Values of ``key`` (a set id) held by more than ``min_rows`` legs.

    A table with no more than ``min_rows`` legs cannot hold such a set, so
    only its row count is taken.  Otherwise a frequent-items pass with
    support ``min_rows / legs`` (at least :data:`MIN_SUPPORT`) names at most
    ``1 / support`` candidates, which are then counted exactly.
    """
    ids = legs.select(key.alias("_key"))
    total = ids.count()
    if total <= min_rows:
        return []
    support = min(1.0, max(MIN_SUPPORT, min_rows / total))
    found = ids.stat.freqItems(["_key"], support).first()
    candidates = [c for c in (found[0] if found else []) if c is not None]
    if not candidates:
        return []
    counted = (ids.filter(F.col("_key").isin(candidates)).groupBy("_key")
               .agg(F.count(F.lit(1)).alias("legs")).filter(F.col("legs") > min_rows))
    hot = [r["_key"] for r in counted.collect()]
    if hot:
        log.warning("%d call sets hold more than %d legs each; they are ranked by a global sort",
                    len(hot), min_rows)
    return sorted(hot)


def split_by_heat(legs: DataFrame, key: Column, route: str = "auto",
                  min_rows: int = HOT_SET_ROWS) -> tuple[DataFrame | None, DataFrame | None]:
    """``(ordinary legs, hot legs)`` by the set id ``key``; a side is ``None`` when it holds no set."""
    if route not in ROUTES:
        raise ValueError(f"route must be one of {ROUTES}, not {route!r}")
    if route == "windows":
        return legs, None
    if route == "ranked":
        return None, legs
    hot = find_hot_sets(legs, key, min_rows)
    if not hot:
        return legs, None
    is_hot = key.isin(hot)
    return legs.filter(~is_hot), legs.filter(is_hot)


def by_heat(legs: DataFrame, key: Column, build: Callable[[DataFrame, str], DataFrame], route: str = "auto",
            min_rows: int = HOT_SET_ROWS) -> DataFrame:
    """Split once by heat and build each side with its route fixed (``"windows"`` or ``"ranked"``).

    For multi-step jobs: later steps see a subset of the same sets, so one
    detection on the input serves them all.
    """
    ordinary, hot = split_by_heat(legs, key, route, min_rows)
    return union_parts(None if ordinary is None else build(ordinary, "windows"),
                       None if hot is None else build(hot, "ranked"))


def union_parts(*parts: DataFrame | None) -> DataFrame:
    """The union (by column name) of the parts that are not ``None``."""
    present = [p for p in parts if p is not None]
    out = present[0]
    for p in present[1:]:
        out = out.unionByName(p)
    return out


def rank_legs(legs: DataFrame, keys: list[str], order: list[Column],
              partitions: int | None = None) -> DataFrame:
    """Add ``_rn`` (row number by ``order`` within ``keys``) and ``_n`` (rows in the group).

    Equal to ``row_number`` and ``count`` over a window partitioned by
    ``keys``, but no task holds a whole group.  The sorted, task-numbered rows
    are written as Parquet under the shared checkpoint folder and read back,
    so the per-task counts and the rows they are added to come from the same
    materialised rows (and the counts read three columns, not whole legs).
    """
    spark = legs.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [*(F.col(k).asc() for k in keys), *order]
    numbered = (legs.repartitionByRange(parts, *sort).sortWithinPartitions(*sort)
                .withColumns({"_task": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}))
    path = fresh_dir(spark, "ranked-legs")
    numbered.write.parquet(path)
    staged = spark.read.parquet(path)
    blocks = staged.groupBy("_task", *keys).agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_start"))
    group = Window.partitionBy(*keys)
    blocks = blocks.withColumns({
        "_before": F.coalesce(F.sum("_rows").over(group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)),
        "_n": F.sum("_rows").over(group),
    })
    # One row per (task, group): groups are contiguous in the sorted order, so
    # at most tasks + groups - 1 rows, whatever the number of legs.
    blocks = broadcast_checked(blocks.select("_task", *keys, "_before", "_start", "_n"))
    return (staged.join(blocks, ["_task", *keys])
            .select(*legs.columns, (F.col("_before") + (F.col("_pos") - F.col("_start")) + 1).alias("_rn"), "_n"))


def per_set(facts: DataFrame) -> DataFrame:
    """A table of one row per set, broadcast when its size is checked to be small."""
    return broadcast_checked(facts)
