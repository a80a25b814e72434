"""A Merkle manifest of a corpus: one digest for all of it, and for each document a proof that it belongs.

Documents are the leaves of one tree per source, and the roots of these are the leaves of the tree of the
whole corpus. Leaves are ranked within their source; the digits of the rank to the base ``WIDTH`` say where a
leaf hangs. Grouping the last digit away turns each run of children into one nested row, and so on up to a
bounded block. A block's row therefore holds all that the proofs inside it need: opening it again emits them
without joining documents. Only one small row for each block is joined with the proof of what lies above it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm.staging import stage
from switchboard.operators.hot_sets import rank_legs

#: Children of a node.
WIDTH = 16
#: Levels of the tree that one row nests: at most ``WIDTH ** LEVELS`` leaves.
LEVELS = 2

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def record_digest(values: Sequence[Column]) -> Column:
    """The digest of a record: each value as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [value.cast("string") for value in values]
    return _digest(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts))


def _nest(nodes: DataFrame) -> DataFrame:
    """One row per block with the nested ``node`` of all its nodes: ``tree``, ``size``, ``block``, ``node``.

    ``nodes`` has ``tree``, ``size`` (nodes of the tree on this level), ``at`` (their place, from 0) and ``node``,
    a struct with a ``digest``. A level that has one node left is carried up as it is.
    """
    digits = [f"digit{level}" for level in range(LEVELS)]
    keys = ["tree", "size", "block", *reversed(digits)]
    rows = nodes.select("tree", "size", F.expr(f"at div {WIDTH ** LEVELS}").alias("block"), "node", *(
        F.expr(f"at div {WIDTH ** level} % {WIDTH}").alias(digit) for level, digit in enumerate(digits)))
    for level in range(LEVELS):
        digit = keys.pop()
        rows = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("ranked"))
        kids = F.col("ranked.node")
        digest = F.when(F.col("size") > WIDTH ** level, F.sha2(F.array_join(kids["digest"], ""), 256)).otherwise(kids[0]["digest"])
        rows = rows.select(*keys, F.struct(digest.alias("digest"), kids.alias("kids")).alias("node"))
    return rows


def _open(blocks: DataFrame) -> DataFrame:
    """The nodes that ``_nest`` put into blocks, one row each; the digests beside them lead their ``proof``."""
    for level in reversed(range(LEVELS)):
        beside = F.col("node.kids.digest")
        kids = F.transform("node.kids", lambda kid, at: F.struct(kid.alias("node"), F.when(F.col("size") > WIDTH ** level, F.struct(
            F.array_join(F.slice(beside, F.lit(1), at), "").alias("before"),
            F.array_join(F.slice(beside, at + 2, F.lit(WIDTH)), "").alias("after"))).alias("beside")))
        rest = [name for name in blocks.columns if name not in ("node", "proof")]
        blocks = blocks.select(*rest, "proof", F.posexplode(kids).alias(f"at{level}", "kid")).select(
            *rest, f"at{level}", F.col("kid.node").alias("node"), F.array_compact(F.concat(F.array("kid.beside"), "proof")).alias("proof"))
    place = sum((F.col(f"at{level}") * WIDTH ** level for level in range(LEVELS)), F.col("block") * WIDTH ** LEVELS)
    return blocks.withColumn("at", place).drop("block", *(f"at{level}" for level in range(LEVELS)))


def _climb(nodes: DataFrame) -> DataFrame:
    """Every node with the ``root`` of its tree and its ``proof``; ``nodes`` is as for ``_nest``.

    While a tree has several blocks, their digests are the nodes of the next round, each round having
    ``WIDTH ** LEVELS`` times fewer. One number for each round reaches the driver.
    """
    blocks = stage(_nest(nodes), "manifest-blocks")
    if (blocks.agg(F.max("block")).first()[0] or 0) == 0:
        return _open(blocks.select("*", F.col("node.digest").alias("root"), F.array().cast(
            "array<struct<before:string,after:string>>").alias("proof")))
    roots = blocks.select("tree", F.ceil(F.col("size") / WIDTH ** LEVELS).alias("size"), F.col("block").alias("at"),
                          F.struct("node.digest").alias("node"))
    above = _climb(roots).select("tree", F.col("at").alias("block"), "root", "proof")
    return _open(blocks.join(above, ["tree", "block"]))


def _ranked(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``at`` and ``size``: the place of a row in its ``tree``, from 0, and the rows of that tree."""
    return rank_legs(rows, ["tree"], list(order)).withColumns({"at": F.col("_rn") - 1, "size": F.col("_n")}).drop("_rn", "_n")


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", group_col: str = "source",
             received: Mapping[str, str] | None = None) -> DataFrame:
    """The place of every document in the corpus's Merkle tree.

    Returns ``doc_id``, ``leaf`` (digest of the document's ``fields``), ``subroot`` (of its source), ``root`` (of
    the corpus), ``received`` and ``proof``: from the leaf up, the joined digests ``before`` and ``after`` a
    node among its parent's children. All digests are SHA-256 in lowercase hex.

    ``received`` maps fields to the columns of ``docs`` that hold them as a copy has them; the column of that
    name is the digest of the copy, equal to ``leaf`` where the copy is.

    Leaves ascend by id within their source, and sources by their bytes; null comes first in both. Rows that
    share an id are ordered by their digests, so the root doesn't depend on the order of rows. An empty table
    gives no rows.
    """
    copies = received or {}
    leaf = record_digest([F.col(name) for name in fields])
    copy = record_digest([F.col(copies.get(name, name)) for name in fields]) if copies else leaf
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # the empty text stands for null
    leaves = stage(docs.select(tree.alias("tree"), F.col(id_col).alias("doc_id"), leaf.alias("leaf"), copy.alias("copy")), "manifest-leaves")
    ranked = _ranked(leaves, [F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("copy")])
    inside = _climb(ranked.select("tree", "size", "at", F.struct(F.col("leaf").alias("digest"), "doc_id", "copy").alias("node")))
    inside = inside.withColumnRenamed("root", "subroot")

    sources = stage(inside.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), "subroot"), "manifest-sources")
    sources = _ranked(sources, [F.col("source")])
    whole = _climb(sources.select("tree", "size", "at", F.struct(F.col("subroot").alias("digest"), "source").alias("node")))
    whole = whole.select(F.col("node.source").alias("tree"), "root", F.col("proof").alias("above"))
    return inside.join(whole, "tree").select(
        "node.doc_id", F.col("node.digest").alias("leaf"), "subroot", "root", F.col("node.copy").alias("received"),
        F.concat("proof", "above").alias("proof"))


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf leads to by a proof; any change of the document changes it."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, beside: _digest(beside["before"], node, beside["after"]))


def audit(docs: DataFrame, received: Mapping[str, str] | None = None, **options) -> DataFrame:
    """Whether the copy of each document still belongs to the corpus, by its proof.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of the proof's digests in their order),
    ``folded_root`` (where the copy leads to) and ``verified``. Takes what ``manifest`` takes.
    """
    rows = manifest(docs, received=received, **options)
    digests = F.array_join(F.transform("proof", lambda beside: F.concat(beside["before"], beside["after"])), "")
    rows = rows.select("doc_id", "leaf", "subroot", "root", F.sha2(digests, 256).alias("proof_sha256"), folded("received", "proof").alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
