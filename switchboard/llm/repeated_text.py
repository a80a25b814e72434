"""Removing byte strings that repeat across documents, by distributed suffix sorting.

Equal strings have the same least hash among the short grams they hold, so suffixes are dealt by that
hash and all equal ones meet. Grams held by one document alone are sorted out before any text
moves. What remains is sorted deep-shallow: a multikey quicksort orders suffixes to a shallow
depth, and blind tries order those that share a longer prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from switchboard.llm.ids import map_with_ids
from switchboard.llm.staging import stage

#: Bytes of a string that counts as repeated, and of the grams by which strings are dealt.
LENGTH = 50
GRAM = 16
#: Suffixes at most that one block of text stands for.
BLOCK_SUFFIXES = 64
#: Text per group of documents, which sets how many groups there are.
GROUP_BYTES = 8_000_000
#: Documents whose grams are put together before they are sent.
SENT_TOGETHER = 4_000
#: Groups of text blocks for each group of documents.
FINER = 4
#: Eight-byte words that the quicksort looks at, and the size from which it leaves a range to a plain sort.
SHALLOW_WORDS = 2
SMALL_RANGE = 2_000
LAST = np.iinfo(np.int64).max
MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes with one least gram: its hash, the first suffix and the end of each run.

    Only suffixes of ``LENGTH`` bytes or more count.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, size = (data.astype(np.uint64) + np.uint64(1)) * MIX, 1
    while size < GRAM:
        hashes = (hashes[:-size] ^ (hashes[:-size] >> np.uint64(31))) * MIX + hashes[size:]
        size *= 2
    hashes ^= hashes >> np.uint64(29)
    hashes *= MIX
    span, size = LENGTH - GRAM + 1, 1
    least = hashes
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:len(least) - (span - size)], least[span - size:])
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    ends = np.r_[starts[1:], len(least)]
    if (ends - starts).max() > BLOCK_SUFFIXES:
        starts = np.concatenate([np.arange(a, b, BLOCK_SUFFIXES) for a, b in zip(starts, ends)])
        ends = np.minimum(np.r_[starts[1:], len(least)], starts + BLOCK_SUFFIXES)
    return least[starts], starts, ends


def _shallow_sort(words: np.ndarray) -> np.ndarray:
    """The order of rows of words by a multikey quicksort, with words as its characters."""
    order = np.arange(len(words))
    waiting = [(0, len(words), 0)]
    while waiting:
        begin, end, depth = waiting.pop()
        own = order[begin:end]
        if len(own) <= SMALL_RANGE:
            order[begin:end] = own[np.lexsort(words[own, depth:].T[::-1])]
            continue
        column = words[own, depth]
        drawn = column[:: len(column) // 99 + 1]
        pivot = np.partition(drawn, len(drawn) // 2)[len(drawn) // 2]
        below, same = column < pivot, column == pivot
        order[begin:end] = np.concatenate([own[below], own[same], own[~(below | same)]])
        one, two = begin + below.sum(), begin + below.sum() + same.sum()
        waiting += [(a, b, d) for a, b, d in ((begin, one, depth), (one, two, depth + 1), (two, end, depth))
                    if b - a > 1 and d < words.shape[1]]
    return order


def _blind_trie_classes(strings: list[bytes]) -> list[int]:
    """The class of equal strings that each string belongs to, named by its first member.

    A leaf is a string; an inner node holds the place at which its strings part and a branch for each
    byte there. A new string follows the branches without looking at what lies between, is compared
    with the leaf it meets, and is put in where the two part.
    """
    root: int | list = 0
    classes = [0]
    for new, text in enumerate(strings[1:], 1):
        node = root
        while isinstance(node, list):
            place, branches = node
            node = branches[text[place]] if text[place] in branches else next(iter(branches.values()))
        other = strings[node]
        if other == text:
            classes.append(node)
            continue
        classes.append(new)
        parting = next(i for i, (a, b) in enumerate(zip(text, other)) if a != b)
        above, node = None, root
        while isinstance(node, list) and node[0] < parting:
            above, node = node, node[1][text[node[0]]]
        if isinstance(node, list) and node[0] == parting:
            node[1][text[parting]] = new
        elif above is None:
            root = [parting, {other[parting]: node, text[parting]: new}]
        else:
            above[1][text[above[0]]] = [parting, {other[parting]: node, text[parting]: new}]
    return classes


def least_owners(strings: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each row of ``LENGTH`` bytes, the least owner of an equal row, by deep-shallow sorting."""
    words = np.ascontiguousarray(strings[:, :8 * SHALLOW_WORDS]).view(">u8").astype(np.uint64)
    order = _shallow_sort(words)
    near = words[order]
    starts = np.flatnonzero(np.r_[True, (near[1:] != near[:-1]).any(axis=1)])
    ends = np.r_[starts[1:], len(order)]
    several = ends - starts > 1
    least = owners.copy()
    for a, b in zip(starts[several].tolist(), ends[several].tolist()):
        own = order[a:b]
        classes = np.array(_blind_trie_classes([row.tobytes() for row in strings[own]]))
        lowest = np.full(len(own), LAST)
        np.minimum.at(lowest, classes, owners[own])
        least[own] = lowest[classes]
    return least


def _texts(docs: DataFrame, groups: int, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text)
    rows = rows.withColumn("tag", F.xxhash64("data")).withColumn("docs", F.pmod(F.xxhash64("doc_id", "tag"), F.lit(groups)).cast("int"))
    # As text, since pandas turns long ids beside a null into floats.
    return rows.withColumn("doc_id", F.col("doc_id").cast("string"))


def _short(grams: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The group that each gram is dealt to, and 32 bits that tell it from others there.

    Two grams may look alike. That only brings together text that the sort then tells apart.
    """
    return (grams % np.uint64(groups)).astype(np.int64), (grams // np.uint64(groups)).astype(np.uint32)


def _dealt(keys: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the keys that go to each group, by their remainder."""
    dealt = (keys % np.uint64(groups)).astype(np.int64)
    order = np.argsort(dealt, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(dealt[order])) + 1) if len(order) else []:
        yield int(dealt[rows[0]]), rows


def _shared_grams(texts: DataFrame, groups: int) -> DataFrame:
    """``(docs, dealt, grams)``: the grams of a group of documents that occur in two documents or more."""
    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[i:i + SENT_TOGETHER] for b in batches for i in range(0, len(b), SENT_TOGETHER)):
            own = [np.unique(gram_runs(np.frombuffer(data, np.uint8))[0]) for data in batch["data"]]
            grams = np.concatenate([np.zeros(0, np.uint64), *own])
            if not len(grams):
                continue
            docs = np.repeat(batch["docs"].to_numpy(np.int32), [len(x) for x in own])
            # A gram is sent once for each group of documents; twice if two documents of one hold it.
            order = np.lexsort((docs, grams))
            grams, docs = grams[order], docs[order]
            same = np.r_[False, (grams[1:] == grams[:-1]) & (docs[1:] == docs[:-1])]
            kept = ~(same & np.r_[False, same[:-1]])
            dealt, short = _short(grams[kept], groups)
            docs = docs[kept]
            for group, rows in _dealt(dealt.astype(np.uint64), groups):
                rows = rows[np.argsort(docs[rows], kind="stable")]
                found, counts = np.unique(docs[rows], return_counts=True)
                yield pd.DataFrame({"dealt": [group], "grams": [short[rows].tobytes()], "docs": [found.tobytes()],
                                    "counts": [counts.astype(np.int32).tobytes()]})

    def shared(batch: pd.DataFrame) -> pd.DataFrame:
        grams, docs, counts = (np.frombuffer(b"".join(batch[c]), kind) for c, kind in (
            ("grams", np.uint32), ("docs", np.int32), ("counts", np.int32)))
        docs = np.repeat(docs, counts)
        order = np.lexsort((docs, grams))
        grams, docs = grams[order], docs[order]
        same = grams[1:] == grams[:-1]
        kept = np.r_[False, same] | np.r_[same, False]
        kept &= np.r_[True, ~(same & (docs[1:] == docs[:-1]))]
        grams, docs = grams[kept], docs[kept]
        parts = [(group, batch["dealt"].iloc[0], grams[rows].tobytes()) for group, rows in _dealt(docs.astype(np.uint64), groups)]
        return pd.DataFrame(parts, columns=["docs", "dealt", "grams"])

    sent = texts.select("docs", "data").mapInPandas(held, "dealt int, grams binary, docs binary, counts binary")
    return sent.groupBy("dealt").applyInPandas(shared, "docs int, dealt int, grams binary")


def _copies(texts: DataFrame) -> DataFrame:
    """Rows whose whole text a document with a smaller id has: ``(docs, doc_id, tag, size)``."""
    rows = texts.select("docs", "doc_id", "tag", F.octet_length("data").alias("size"), F.sha2("data", 256).alias("digest"))
    number = F.col("doc_id").cast("long")
    least = rows.groupBy("digest").agg(F.min(number).alias("least"))
    copies = rows.join(least, "digest").where((F.col("size") >= LENGTH) & (F.coalesce(number, F.lit(LAST)) > F.col("least")))
    return copies.select("docs", "doc_id", "tag", "size")


def _row_keys(own: pd.DataFrame) -> list[tuple[int, int]]:
    """Id and tag of each row; a null id counts as the largest."""
    return list(zip((LAST if pd.isna(i) else int(i) for i in own["doc_id"].astype(object)), own["tag"].tolist()))


def _blocks(texts: DataFrame, known: DataFrame, groups: int) -> DataFrame:
    """The text around each shared gram, dealt by the gram.

    ``owners`` lists documents and their tags. ``rows`` has the number of the owner, the first suffix,
    the number of suffixes, and the number of the block in the compressed ``data``, which holds equal blocks once;
    ``grams`` has the gram of each block. Whole copies of smaller documents are left out.
    """
    def cut(own: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        held = known[known["grams"].notna()]
        shared = np.sort(np.concatenate([np.zeros(0, np.uint64), *(
            np.frombuffer(grams, np.uint32).astype(np.uint64) * np.uint64(groups) + np.uint64(dealt)
            for dealt, grams in zip(held["dealt"], held["grams"]))]))
        copies = set(_row_keys(known[known["grams"].isna()]))
        owners = _row_keys(own)
        rows, found, pieces = [], [], []
        for number, (owner, data) in enumerate(zip(owners, own["data"])):
            if not len(shared) or owner in copies:
                continue
            least, starts, ends = gram_runs(np.frombuffer(data, np.uint8))
            dealt, short = _short(least, groups)
            key = short.astype(np.uint64) * np.uint64(groups) + dealt.astype(np.uint64)
            kept = shared[np.minimum(np.searchsorted(shared, key), len(shared) - 1)] == key
            starts, ends = starts[kept], ends[kept]
            pieces += [data[a:b] for a, b in zip(starts.tolist(), (ends + LENGTH - 1).tolist())]
            found.append(key[kept])
            rows.append(np.stack([np.full(len(starts), number), starts, ends - starts]).astype(np.int32))
        out, packer = [], ZstdCompressor(level=1)
        if pieces:
            table, keys, named = np.concatenate(rows, axis=1), np.concatenate(found), np.array(owners, np.int64)
            for group, at in _dealt(keys, FINER * groups):
                names: dict[bytes, int] = {}
                block = np.array([names.setdefault(pieces[i], len(names)) for i in at.tolist()], np.int32)
                grams = np.zeros(len(names), np.uint32)
                grams[block] = keys[at] // np.uint64(FINER * groups)
                used, owner = np.unique(table[0, at], return_inverse=True)
                out.append((group, own["docs"].iloc[0], named[used].tobytes(), np.vstack([owner, table[1:, at], block]).astype(np.int32).tobytes(),
                            grams.tobytes(), packer.compress(b"".join(names))))
        return pd.DataFrame(out, columns=["dealt", "docs", "owners", "rows", "grams", "data"])

    return texts.groupBy("docs").cogroup(known.groupBy("docs")).applyInPandas(
        cut, "dealt int, docs int, owners binary, rows binary, grams binary, data binary")


def _repeats(blocks: DataFrame) -> DataFrame:
    """``(docs, runs)``: runs of bytes whose strings also start in smaller documents, as document, tag, begin and end."""
    def sort(batch: pd.DataFrame) -> pd.DataFrame:
        # Equal blocks hold equal suffixes: one of them is sorted, for the smallest of their documents.
        names: dict[bytes, int] = {}
        tables, owners, groups, known = [], [], [], 0
        block_grams: list[np.ndarray] = []
        unpacker = ZstdDecompressor()
        for docs, owner, packed, grams, data in zip(*(batch[c] for c in ("docs", "owners", "rows", "grams", "data"))):
            table = np.frombuffer(packed, np.int32).reshape(4, -1).astype(np.int64)
            first = np.unique(table[3], return_index=True)[1]
            ends = np.cumsum(table[2, first] + LENGTH - 1).tolist()
            before, data = len(names), unpacker.decompress(data)
            number = np.array([names.setdefault(data[a:b], len(names)) for a, b in zip([0, *ends], ends)])
            block_grams.append(np.frombuffer(grams, np.uint32)[number >= before])
            table[3] = number[table[3]]
            table[0] += known
            owners.append(np.frombuffer(owner, np.int64).reshape(-1, 2))
            groups.append(np.full(len(owners[-1]), docs))
            known += len(owners[-1])
            tables.append(table)
        owner, first, count, block = np.concatenate(tables, axis=1)
        doc, tag = np.concatenate(owners)[owner].T
        docs, grams = np.concatenate(groups)[owner], np.concatenate(block_grams)
        sizes = np.zeros(len(names), np.int64)
        sizes[block] = count
        least = np.full(len(names), LAST)
        np.minimum.at(least, block, doc)
        offsets = np.cumsum(sizes) - sizes
        holder = np.repeat(np.arange(len(names)), sizes)
        lowest = least[holder]
        # A block whose gram no other block has shares its suffixes with none.
        _, inverse, times = np.unique(grams, return_inverse=True, return_counts=True)
        met = np.flatnonzero((times[inverse] > 1)[holder])
        if len(met):
            text = np.frombuffer(b"".join(names), np.uint8)
            begins = np.cumsum(sizes + LENGTH - 1) - sizes - LENGTH + 1
            at = begins[holder[met]] + met - offsets[holder[met]]
            lowest[met] = least_owners(np.lib.stride_tricks.sliding_window_view(text, LENGTH)[at], lowest[met])

        each = np.repeat(np.arange(len(doc)), count)
        within = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
        hit = lowest[offsets[block[each]] + within] < doc[each]
        each, place = each[hit], (first[each] + within)[hit]
        begin = np.flatnonzero(np.r_[True, (each[1:] != each[:-1]) | (place[1:] != place[:-1] + 1)]) if len(each) else each
        end = np.r_[begin[1:], len(each)][:len(begin)] - 1
        runs = np.stack([doc[each[begin]], tag[each[begin]], place[begin], place[end] + LENGTH])
        return pd.DataFrame([(g, runs[:, r].tobytes()) for g, r in _dealt(docs[each[begin]].astype(np.uint64), 1 << 31)],
                            columns=["docs", "runs"])

    return blocks.groupBy("dealt").applyInPandas(sort, "docs int, runs binary")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the byte spans that repeat strings of documents with smaller ids.

    Returns ``doc_id``, ``data`` (the text in UTF-8) and ``spans``: maximal runs ``(begin, end)`` of
    bytes covered by strings of ``LENGTH`` bytes that also start in a document with a smaller id.
    Strings never cross documents and are judged on the input as it is. Null and empty texts have no
    spans. A null id counts as the largest; rows that share an id do not repeat each other.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    groups = max(1, math.ceil(size / GROUP_BYTES))
    texts = _texts(docs, groups, id_col, text_col)
    copies = stage(_copies(texts), "whole-copies")
    # Rows that need no tag have one all the same: pandas turns long numbers beside a null into floats.
    tagged = lambda rows: rows.withColumn("tag", F.lit(0).cast("long")).unionByName(copies, allowMissingColumns=True)
    known = tagged(_shared_grams(texts, groups))
    found = tagged(stage(_repeats(_blocks(texts, known, groups)), "repeated-runs"))

    def mark(own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        runs: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for packed in found["runs"].dropna():
            for doc, tag, begin, end in np.frombuffer(packed, np.int64).reshape(4, -1).T.tolist():
                runs.setdefault((doc, tag), []).append((begin, end))
        whole = found[found["runs"].isna()]
        runs.update({key: [(0, int(size))] for key, size in zip(_row_keys(whole), whole["size"])})
        spans = []
        for key in _row_keys(own):
            merged: list[dict] = []
            for begin, end in sorted(runs.get(key, ())):
                if merged and begin <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"begin": begin, "end": end})
            spans.append(merged)
        return pd.DataFrame({"doc_id": own["doc_id"], "data": own["data"], "spans": spans})

    return texts.groupBy("docs").cogroup(found.groupBy("docs")).applyInPandas(
        mark, "doc_id string, data binary, spans array<struct<begin: long, end: long>>").withColumn("doc_id", F.col("doc_id").cast("long"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes outside all repeated spans."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for data, spans in zip(batch["data"], batch["spans"]):
                edges = [0, *(edge for span in spans for edge in (span["begin"], span["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["data"].map(len), "kept": kept,
                                "n_spans": batch["spans"].map(len)})

    cleaned = map_with_ids(repeated_spans(docs, id_col, text_col), cut, "doc_id long, n_bytes long, kept binary, n_spans long", "doc_id")
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", "kept")
