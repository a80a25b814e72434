"""Small tables that the tests make up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up texts: absent, empty, blank, repeated, with odd white space and letters beyond ASCII.
ODD_TEXTS = [None, "", " \t\n", "one", "one two", "The same text.", "The same text.", "the same  text.",
             "Été 漢字 \U0001f600 x\u0000y", "a " * 3000]


def documents(spark, texts, ids=None):
    """A documents table with these texts; ids count from 0 unless given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, DOCS)


def babble(seed, words, vocabulary=400):
    """Made-up prose of so many words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(1 + rng.randrange(vocabulary) % 7)) for _ in range(words))
