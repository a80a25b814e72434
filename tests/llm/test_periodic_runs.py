"""Runs of repeated words against a plain search over all periods."""

import random

import numpy as np
import pytest

from switchboard.llm.periodic_runs import collapse_runs, find_runs, lyndon_groups, run_digests
from tests.llm.rows import ODD_TEXTS, documents


def plain_runs(codes):
    found = []
    for period in range(1, len(codes) // 4 + 1):
        start = 0
        while start + period < len(codes):
            end = start
            while end + period < len(codes) and codes[end] == codes[end + period]:
                end += 1
            length = end - start + period
            stretch = codes[start:start + length]
            if length >= max(6, 4 * period) and not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def looped(rng):
    """A made-up sequence of a few codes in which phrases repeat."""
    codes, letters = [], rng.randint(1, 4)
    for _ in range(rng.randint(0, 9)):
        codes += [rng.randrange(letters) for _ in range(rng.randint(1, 5))] * rng.choice((1, 1, 2, 4, 5, 7))
    return codes


def test_lyndon_words_match_their_definition():
    rng = random.Random(3)
    for _ in range(300):
        codes = looped(rng)
        least = [next((j for j in range(i + 1, len(codes)) if codes[j:] < codes[i:]), len(codes)) - i for i in range(len(codes))]
        lengths, words = lyndon_groups(np.array(codes, np.int64))
        assert lengths.tolist() == least
        assert len({(word, tuple(codes[i:i + least[i]])) for i, word in enumerate(words.tolist())}) == len(set(words.tolist()))


def test_runs_match_a_plain_search():
    rng = random.Random(5)
    for _ in range(1500):
        codes = looped(rng)
        assert [tuple(run) for run in find_runs(np.array(codes, np.int64))] == plain_runs(codes)


def test_documents(spark):
    rng = random.Random(7)
    texts = [" ".join("abcd"[c] for c in looped(rng)) for _ in range(60)] + ODD_TEXTS + ["x y " * 9 + "\t\n z", "a b " * 100_000]
    rows = collapse_runs(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 5000 else [(0, len(words), 1 if words[0] == words[1] else 2)]
        assert [tuple(run) for run in row["runs"]] == runs
        lost = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in lost)
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=None)
        assert (row["strongest"] and tuple(row["strongest"])) == best


def test_ids_and_odd_tables(spark):
    big = (1 << 60) + 1
    docs = documents(spark, ["go " * 8, None, "go " * 8], [big, None, big]).selectExpr("*", "1 as runs", "2 as start", "3 as collapsed")
    rows = run_digests(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_runs"], r["start"], r["exponent_milli"]) for r in rows if r["doc_id"]) == [(big, 1, 0, 8000)] * 2
    assert [tuple(r)[:6] for r in rows if r["doc_id"] is None] == [(None, 0, None, None, None, None)]
    assert run_digests(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_runs(np.zeros(9, np.int64), min_times=2)
