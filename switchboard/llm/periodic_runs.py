"""Finding and removing text that repeats itself over and over, such as looped phrases.

A run is a stretch of words that repeats with some period. Every run holds a Lyndon word as long as its period,
in one of the two orders of the alphabet, as the longest one that starts there. The first phase of Baier's
suffix sorter groups suffixes by exactly these words, so it yields them for both orders without sorting the
suffixes; equal neighbours are then extended to whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a run has at least, and how many times its period.
MIN_WORDS = 6
MIN_TIMES = 4


class Run(NamedTuple):
    """A stretch of words that repeats every ``period`` words and can't be extended."""

    start: int
    length: int
    period: int


def lyndon_groups(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the length of the longest Lyndon word that starts there, and a number that stands for the word.

    Groups begin as the places of one code. They are taken from the highest down; each place of a group extends the
    nearest place before it that is still waiting, and those extended alike move to a new group just above
    their old one. Takes time in proportion to the number of codes.
    """
    n = len(codes)
    letters, first = np.unique(codes, return_inverse=True)
    group = first.tolist()
    by_code = np.split(np.argsort(first, kind="stable"), np.cumsum(np.bincount(first))[:-1]) if n else []
    members = [places.tolist() for places in by_code]
    lengths = [1] * len(letters)
    below, above = list(range(-1, len(letters) - 1)), list(range(1, len(letters) + 1))
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    now = len(letters) - 1
    while now >= 0:
        times: dict[int, int] = {}
        for place in members[now]:
            if group[place] != now:
                continue
            left, right = before[place], after[place]
            if left >= 0:
                after[left] = right
                times[left] = times.get(left, 0) + 1
            if right < n:
                before[right] = left
        moved: dict[tuple[int, int], list[int]] = {}
        for place, count in times.items():
            moved.setdefault((count, group[place]), []).append(place)
        for (count, old), places in sorted(moved.items(), reverse=True):
            new, higher = len(members), above[old]
            members.append(places)
            lengths.append(lengths[old] + count * lengths[now])
            below.append(old)
            above.append(higher)
            above[old], below[higher] = new, new
            for place in places:
                group[place] = new
        members[now] = []
        now = below[now]
    found = np.asarray(group, np.int64)
    return np.asarray(lengths, np.int64)[found] if n else found, found


def _common(one: np.ndarray, other: np.ndarray) -> int:
    """How many codes two sequences have in common from their start."""
    most, done, step = min(len(one), len(other)), 0, 64
    while done < most:
        differ = np.flatnonzero(one[done:min(done + step, most)] != other[done:min(done + step, most)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return most


def _candidates(codes: np.ndarray, times: int) -> tuple[np.ndarray, np.ndarray]:
    """The places that a run may hold and their codes: those in a run of three codes that occurs at least ``times - 1`` times.

    A run of six codes or more, and ``times`` periods, has each of its threes that often. Taking other places
    out splits the text, which may leave further threes too rare, so this is repeated until nothing changes.
    A place between two kept stretches stays as a separator with a code of its own.
    """
    places = np.arange(len(codes))
    while len(codes) >= MIN_WORDS:
        threes = codes[:-2]
        for later in (codes[1:-1], codes[2:]):
            _, threes = np.unique(threes * (int(codes.max()) + 1) + later, return_inverse=True)
        often = np.bincount(threes)[threes] >= times - 1
        held = np.zeros(len(codes), bool)
        for shift in range(3):
            held[shift:len(codes) - 2 + shift] |= often
        ends = np.concatenate([[False], held[:-1]]) & ~held
        kept = held | ends
        if kept.all():
            return places, codes
        places, codes = places[kept], np.where(ends, codes.max() + 1 + np.arange(len(codes)), codes)[kept]
        _, codes = np.unique(codes, return_inverse=True)
    return places[:0], codes[:0]


def find_runs(codes: np.ndarray, min_times: int = MIN_TIMES, min_words: int = MIN_WORDS) -> list[Run]:
    """All runs of at least ``min_words`` codes and ``min_times`` periods, by start and period.

    ``codes`` are small whole numbers, equal where words are. ``min_times`` must be at least 4 and ``min_words``
    at least 6.
    """
    if min_times < 4 or min_words < MIN_WORDS:
        raise ValueError("runs of fewer than 4 periods or 6 words aren't looked for")
    places, text = _candidates(codes, min_times)
    if not len(places):
        return []
    backwards, runs = text[::-1], set()
    for order in (text, text.max() - text):
        lengths, words = lyndon_groups(order)
        second, third = np.arange(len(text)) + lengths, np.arange(len(text)) + 2 * lengths
        inside = np.flatnonzero(third < len(text))
        repeated = inside[(words[second[inside]] == words[inside]) & (words[third[inside]] == words[inside])]
        earlier = repeated - lengths[repeated]
        for place in repeated[(earlier < 0) | (words[np.maximum(earlier, 0)] != words[repeated])].tolist():
            period = int(lengths[place])
            ahead = _common(text[place:], text[place + period:])
            behind = _common(backwards[len(text) - place:], backwards[len(text) - place - period:])
            length = behind + period + ahead
            if length >= max(min_words, min_times * period):
                runs.add(Run(int(places[place - behind]), length, period))
    return sorted(runs, key=lambda run: (run.start, run.period))


def most_repeated(runs: list[Run]) -> Run:
    """The run with the most periods; of equals the one that starts first, then the one with the shorter period."""
    return min(runs, key=lambda run: (-Fraction(run.length, run.period), run.start, run.period))


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by one space, without those that repeat what a run began with."""
    change = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        change[run.start + run.period] += 1
        change[run.start + run.length] -= 1
    if runs:
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_times: int = MIN_TIMES,
                  min_words: int = MIN_WORDS) -> DataFrame:
    """Every document with its runs and its text without their repetitions.

    Returns ``doc_id``, ``runs`` (structs of ``start``, the number of the first word from 0, ``length`` and ``period`` in
    words) by start and period, ``strongest``, the one with the most periods (null without runs), and
    ``collapsed``: the words left, joined by one space. Words are what stands between
    ASCII white space and are compared as they are. Each document is judged on its own, whatever its length.

    Null, empty and blank texts have no runs and leave an empty text. Rows with null or repeated ids are treated
    like any other; an empty table gives no rows.
    """
    run_type = pa.struct([(name, pa.int64()) for name in Run._fields])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(start, 500) for start in range(0, batch.num_rows, 500)):
                found, strongest, left = [], [], []
                for text in part.column("text"):
                    words = (text.as_py() or b"").split()
                    runs = []
                    if len(words) >= min_words:
                        runs = find_runs(pd.factorize(np.array(words, object))[0], min_times, min_words)
                    found.append([run._asdict() for run in runs])
                    strongest.append(most_repeated(runs)._asdict() if runs else None)
                    left.append(collapse(words, runs))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, pa.list_(run_type)), pa.array(strongest, run_type), pa.array(left, pa.binary())],
                    ["doc_id", "runs", "strongest", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    run = "struct<start:long,length:long,period:long>"
    found = rows.mapInArrow(mapped, f"doc_id long, runs array<{run}>, strongest {run}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """What ``collapse_runs`` finds in each document, its lists and texts as digests.

    Returns ``doc_id``, ``n_runs``, the ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a
    period) of the strongest run, ``runs_sha256`` (a line of start, length and period for each run) and
    ``collapsed_sha256``.
    """
    line = lambda run: F.concat(F.array_join(F.array(run["start"], run["length"], run["period"]), ","), F.lit("\n"))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
