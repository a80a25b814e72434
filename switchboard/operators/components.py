"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.session import fresh_dir


def _kept(edges: DataFrame) -> DataFrame:
    """Distinct edges without loops, written to the shared folder and read back."""
    path = fresh_dir(edges.sparkSession, "links")
    edges.where("a <> b").distinct().write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _to_least_neighbour(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node among its neighbours and itself."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _to_least_below(edges: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the least of those neighbours."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    across = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return across.union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` of every node that has a link to another one; the root is the component's least node.

    ``edges`` has two columns of one ordered type; nulls and loops are ignored, direction doesn't matter. Links never
    grow in number; each round stages them in the shared folder, and only their count and a checksum reach the
    driver. It ends when each component is a star around its root.
    """
    now, seen = _kept(edges.toDF("a", "b")), None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return now.union(now.select("b", "b")).distinct().toDF("node", "root")
        seen, now = mark, _kept(_to_least_below(_kept(_to_least_neighbour(now))))
