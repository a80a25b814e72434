import random

import numpy as np
import pytest

from switchboard.llm import repeated_text
from switchboard.llm.repeated_text import LENGTH, least_owners, remove_repeats
from tests.llm.rows import ODD_TEXTS, babble, documents


def plain(rows):
    """Bytes, removed bytes, spans and kept text of each document, by comparing all strings."""
    data = [(i, (t or "").encode()) for i, t in rows]
    least = {}
    for i, text in data:
        for k in range(len(text) - LENGTH + 1):
            key = text[k:k + LENGTH]
            least[key] = min(i, least.get(key, i))
    for i, text in data:
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - LENGTH + 1):
            if least[text[k:k + LENGTH]] < i:
                gone[k:k + LENGTH] = True
        yield i, len(text), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), bytes(b for b, g in zip(text, gone) if not g)


@pytest.mark.parametrize("group_bytes", [3_000, 16_000_000])
def test_matches_a_comparison_of_all_strings(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(repeated_text, "SMALL_RANGE", 40)
    rng = random.Random(4)
    passages = [babble(900 + i, 25) for i in range(8)] + ["a" * 130, "ab" * 60, "é" * 40]
    texts = [*ODD_TEXTS, *(babble(i, 30) + rng.choice(passages) + rng.choice(passages)[rng.randrange(40):] + babble(-i, 9) for i in range(60))]
    texts += [texts[20], texts[20], texts[30][:200], texts[31][7:], "x" * 49, "x" * 50, "x" * 51]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = documents(spark, [t for _, t in rows], [i for i, _ in rows])
    got = sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(docs).collect())
    assert got == sorted(plain(rows))


def test_deep_shallow_sorting_finds_the_least_owner():
    rng = np.random.default_rng(5)
    strings = rng.integers(97, 99, (6_000, LENGTH)).astype(np.uint8)
    strings[:, :44] = strings[rng.integers(0, 9, 6_000), :44]
    owners = rng.integers(0, 1_000, 6_000)
    want = {}
    for row, owner in zip(strings, owners.tolist()):
        want[row.tobytes()] = min(owner, want.get(row.tobytes(), owner))
    assert least_owners(strings, owners).tolist() == [want[row.tobytes()] for row in strings]


def test_empty_table_null_ids_and_clashing_columns(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    docs = documents(spark, ["y" * 60, "y" * 60, "y" * 60], [None, 5, 5]).selectExpr("*", "1 as docs", "2 as tag", "3 as data")
    got = sorted(((r["doc_id"], r["n_removed"]) for r in remove_repeats(docs).collect()), key=str)
    assert got == [(5, 0), (5, 0), (None, 60)]
