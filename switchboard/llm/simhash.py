"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in a few bits.

Fingerprints are compared through an inverted index on their byte positions. Three differing bits
touch at most three of the eight bytes, so near fingerprints share at least five. Five of eight
bytes put three into one half, hence a posting list for each combination of three bytes within a
half (eight lists per fingerprint) meets every near pair. Within a list, shared positional bytes
are tallied per pair; pairs that reach the guaranteed minimum are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from switchboard.llm.ids import map_with_ids
from switchboard.llm.staging import stage
from switchboard.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints of a posting list that are compared at once; longer lists are cut into such blocks.
BLOCK = 512

BIT_TABLE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
LISTS = [half for start in (0, 4) for half in combinations(range(start, start + 4), 3)]


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, unsigned; texts without words have fingerprint zero.

    Letters A-Z are lower-cased and words are parted by ASCII white space. Shingles count as often
    as they occur; a text of fewer words is one shingle.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(map(len, parts), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    hashes = np.frombuffer(
        b"".join([xxh64_digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[min(words, len(parts)) - 1:])]),
        np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ BIT_TABLE for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; the 64 bits are held in a signed long."""
    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(text, words) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_with_ids(rows, mapped, "doc_id long, fingerprint long", "doc_id")


def _linked(left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints of ``left`` and ``right`` are near each other, as a matrix."""
    shared = sum((a[:, None] == b[None, :]).astype(np.uint8)
                 for a, b in zip(left.view(np.uint8).reshape(-1, 8).T, right.view(np.uint8).reshape(-1, 8).T))
    rows, cols = np.nonzero(shared >= 8 - max_bits)
    near = np.zeros(shared.shape, bool)
    near[rows, cols] = np.bitwise_count((left[rows] ^ right[cols]).view(np.uint64)) <= max_bits
    return near


def _spanning_links(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is linked between two blocks, fewer than there are members.

    Labels spread over the near pairs until they settle; each member is then linked to the member
    that gave it its label.
    """
    near = _linked(left, right, max_bits)
    members, n = np.concatenate([left, right]), len(left)
    labels = np.arange(len(members))
    while True:
        old = labels.copy()
        low = np.where(near, labels[None, n:], len(members)).min(axis=1)
        labels[:n] = np.minimum(labels[:n], low)
        low = np.where(near, labels[:n, None], len(members)).min(axis=0)
        labels[n:] = np.minimum(labels[n:], low)
        if (labels == old).all():
            moved = members != members[labels]
            return members[moved], members[labels[moved]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that join all that differ in few bits.

    Links within each posting list are thinned to a spanning forest, so their number stays below
    that of the index entries even if one list holds a large share of all fingerprints. Such lists
    are cut into blocks, and each pair of blocks is compared in a row, and so a task, of its own.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees its matches for at most 3 differing bits")
    byte = [F.shiftrightunsigned("fingerprint", 56 - 8 * i).bitwiseAND(F.lit(255)) for i in range(8)]
    keys = F.array(*(
        F.lit(number << 24).cast("long") + byte[i] * 65536 + byte[j] * 256 + byte[k]
        for number, (i, j, k) in enumerate(LISTS)))
    entries = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("list"))
    sizes = entries.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    block = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("n") / BLOCK)).alias("block")
    blocks = stage(entries.join(sizes, "list").select("list", block, "fingerprint").groupBy("list", "block").agg(
        F.collect_list("fingerprint").alias("members")), "posting-lists")
    pairs = blocks.alias("l").join(blocks.alias("r"), "list").where("l.block <= r.block").select(
        F.col("l.members").alias("left"), F.col("r.members").alias("right"))

    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_spanning_links(np.asarray(a, np.int64), np.asarray(b, np.int64), max_bits)
                     for a, b in zip(batch["left"], batch["right"])]
            if found:
                yield pd.DataFrame({"a": np.concatenate([x for x, _ in found]),
                                    "b": np.concatenate([y for _, y in found])})

    return pairs.mapInPandas(mapped, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document with the group of near duplicates it belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``: the smallest
    id that is reachable over links between fingerprints of at most ``max_bits`` differing bits,
    itself included. Null and empty texts have fingerprint zero and are linked like any other.
    Null ids keep their row and never name a group unless no member has an id. An empty table gives
    an empty result.
    """
    prints = stage(fingerprints(docs, id_col, text_col, words), "fingerprints")
    roots = connected_components(near_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = stage(distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "fingerprint-groups")
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, less the near duplicates of a document with a smaller id."""
    groups = near_duplicate_groups(docs, id_col, text_col)
    lost = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("lost_id")).distinct()
    return docs.join(lost, docs[id_col] == lost["lost_id"], "left_anti")
