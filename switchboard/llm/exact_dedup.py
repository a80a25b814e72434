"""Exact deduplication of documents that stays even when one text holds much of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts into which the copies of one text are dealt before their winners are combined; the bits of a long tell them apart.
SALTS = 64


def _combined(rows: DataFrame, *keys: str) -> DataFrame:
    """The largest id, the number of rows and the parts of each key; each task combines its own rows first."""
    return rows.groupBy(*keys).agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("n"), F.bit_or("parts").alias("parts"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = SALTS) -> DataFrame:
    """One row per document with the copy of its text that stays; ``salts`` is at most 64.

    Returns ``doc_id``, ``keep_id`` (the largest id among equal texts), ``group_size``, ``kept``
    and ``text_sha256`` (lowercase hex of the UTF-8 text). Texts are equal when they are identical;
    a null text counts as empty.

    Rows are combined within each task, then within salted parts of each digest, then over the
    parts, and the result goes back to each part, so no task holds all copies of a text. The text itself is a key at each of these steps, so full contents are compared, not
    digests alone. Two different texts under one SHA-256 would stop the job rather than be merged.

    Rows that repeat an id share its fate. A null id never stays while a copy has an id; if no copy
    has one, ``keep_id`` is null and ``kept`` is true. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumns({"text_sha256": F.sha2("text", 256), "salt": F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int")})
    parts = _combined(
        rows.select("text_sha256", "text", "salt", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("n"),
                    F.expr("shiftleft(1L, salt)").alias("parts")),
        "text_sha256", "text", "salt")
    texts = _combined(parts, "text_sha256", "text")
    groups = texts.groupBy("text_sha256").agg(
        F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.bit_or("parts").alias("parts"))
    salt = F.explode(F.expr(f"filter(sequence(0, {salts - 1}), s -> getbit(parts, s) = 1)")).alias("salt")
    groups = groups.select("text_sha256", salt, "keep_id", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
        F.raise_error(F.lit("two different texts have one SHA-256"))).cast("long").alias("group_size"))
    return rows.select("doc_id", "text_sha256", "salt").join(groups, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, less the documents whose text stays under a larger id.

    Rows with a null id are dropped only if a copy of their text has an id.
    """
    lost = duplicate_groups(docs, id_col, text_col).where("not kept").select("doc_id", "text_sha256").distinct()
    same = (F.col("lost.doc_id").eqNullSafe(F.col(f"docs.{id_col}"))
            & (F.col("lost.text_sha256") == F.sha2(F.coalesce(f"docs.{text_col}", F.lit("")), 256)))
    return docs.alias("docs").join(lost.alias("lost"), same, "left_anti")
