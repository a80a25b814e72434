"""Comparing replicas of web archives by Merkle trees, to find damage without comparing every record.

The records of an archive lie at byte offsets. A leaf of its tree covers a range of offsets and hashes
the records that begin there; a node above covers a fixed number of neighbouring ranges and hashes
theirs in order. Equal roots prove equal archives. Below unequal nodes only those children that
differ are followed, down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm.staging import stage

#: Bytes of an archive under a leaf, and children of a node.
RANGE_BYTES = 1 << 20
CHILDREN = 16


def _digest_in_order(place: str) -> Column:
    """One hash of the digests of a group, taken by their place."""
    return F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(place, "digest"))),
                                           lambda x: F.concat_ws(":", x[place], x["digest"])), ","), 256).alias("digest")


def record_digests(records: DataFrame) -> DataFrame:
    """``(archive, offset, digest)`` of ``records`` (``archive``, ``offset``, ``record``); null records count as empty."""
    return records.select(F.col("archive").cast("string"), F.col("offset").cast("long"),
                          F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("digest")).where(
        "archive is not null and offset is not null")


def merkle_tree(digests: DataFrame, height: int) -> list[DataFrame]:
    """The levels of the trees of all archives, from leaves to roots, as ``(archive, place, digest)``."""
    leaves = digests.groupBy("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("place")).agg(_digest_in_order("offset"))
    levels = [stage(leaves, "merkle-level")]
    for _ in range(height):
        above = levels[-1].select("archive", "place", "digest", F.floor(F.col("place") / CHILDREN).alias("above"))
        levels.append(stage(above.groupBy("archive", "above").agg(_digest_in_order("place")).withColumnRenamed(
            "above", "place"), "merkle-level"))
    return levels


def _differing(ours: DataFrame, theirs: DataFrame, place: str) -> DataFrame:
    """Places whose digests differ or that one side lacks."""
    return ours.withColumnRenamed("digest", "expected").join(
        theirs.withColumnRenamed("digest", "found"), ["archive", place], "full").where(~F.col("expected").eqNullSafe(F.col("found")))


def _under(level: DataFrame, suspects: DataFrame, place: str, span: int) -> DataFrame:
    above = suspects.select("archive", F.col("place").alias("above"))
    return level.withColumn("above", F.floor(F.col(place) / span)).join(above, ["archive", "above"], "left_semi").drop("above")


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which a replica differs from the primary copy.

    Both tables have ``archive``, ``offset`` and ``record``. Returns ``archive``, ``offset``,
    ``status`` (``changed``, ``missing`` from the replica or ``added`` to it) and the digests
    ``expected`` and ``found``. Records at one offset are compared as a sorted list, so repeated rows
    count. Rows without an archive or offset have no place to be compared at and are left out. Equal
    or empty tables give no rows.
    """
    sides = [stage(record_digests(side), "record-digests") for side in (primary, replica)]
    last = max(side.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for side in sides) // RANGE_BYTES
    height = 0
    while last:
        last, height = last // CHILDREN, height + 1
    ours, theirs = (merkle_tree(side, height) for side in sides)
    suspects = stage(_differing(ours[-1], theirs[-1], "place").select("archive", "place"), "merkle-suspects")
    for a, b in zip(ours[-2::-1], theirs[-2::-1]):
        suspects = stage(_differing(_under(a, suspects, "place", CHILDREN), _under(b, suspects, "place", CHILDREN),
                                    "place").select("archive", "place"), "merkle-suspects")
    records = [_under(side, suspects, "offset", RANGE_BYTES).groupBy("archive", "offset").agg(
        F.array_join(F.sort_array(F.collect_list("digest")), ",").alias("digest")) for side in sides]
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return _differing(*records, "offset").select("archive", "offset", status.alias("status"), "expected", "found")
