"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single terms. A factorization machine also learns how terms
act together, such as an insult next to the name of a group, from a short vector for each term.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm.ids import map_with_ids
from switchboard.llm.staging import stage

#: Labelled documents that a model is fitted on, about; of more, a fixed share is drawn by a hash of the id.
MAX_TRAINING_ROWS = 40_000
#: Hashed terms kept for the model: those most associated with the label.
MAX_TERMS = 2_000
#: Documents of the training rows that must hold a term.
MIN_DOCUMENTS = 3
#: Least chi-square of a kept term.
MIN_ASSOCIATION = 15.0
THRESHOLD = 0.7

FACTORS = 4
BATCH = 512
EPOCHS = 8
LEAST_STEPS = 300
RATE = 0.03
DECAY = 1e-4
#: Taken off every weight at each step, so that terms of no use end at zero however long a text is.
SHRINK = 3e-3

BUCKETS = 1 << 24
STEMS = (4, 5, 6)
WORD = re.compile(r"\w+")
#: Words whose hashed terms are remembered by a task; the memory is emptied when it is full.
REMEMBERED = 500_000


def hashed_terms(word: str) -> tuple[int, ...]:
    """The word and its stems as hash buckets, so unseen endings of a known stem still count."""
    stems = (f"{word[:n]}-" for n in STEMS if len(word) > n)
    return tuple(crc32(term.encode("utf-8", "replace")) % BUCKETS for term in (word, *stems))


def document_terms(text: str | None, known: dict[str, tuple[int, ...]], index: dict[int, int] | None = None) -> set[int]:
    """The distinct terms of a text; with ``index``, only those it holds, as their positions there.

    ``known`` remembers the terms of words between calls.
    """
    found: set[int] = set()
    for word in set(WORD.findall((text or "").lower())):
        terms = known.get(word)
        if terms is None:
            if len(known) >= REMEMBERED:
                known.clear()
            terms = hashed_terms(word)
            known[word] = terms = terms if index is None else tuple(index[t] for t in terms if t in index)
        if terms:
            found.update(terms)
    return found


class ToxicityModel(NamedTuple):
    """Bounded by ``MAX_TERMS``: the index of hashed terms, and a weight and a vector for each."""

    index: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: set[int]) -> float:
        """The probability of a toxic text that holds these terms (positions in the index)."""
        at = np.fromiter(terms, np.int64, len(terms))
        vectors = self.factors[at]
        pairs = 0.5 * (vectors.sum(axis=0) ** 2 - (vectors ** 2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -500, 500))))


def training_rows(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                  max_rows: int) -> DataFrame:
    """``(text, toxic)`` of labelled documents, about ``max_rows`` of them at most.

    An id labelled more than once is toxic if any label says so.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    marked = marked.groupBy("id").agg(F.max("toxic").alias("toxic"))
    share = max_rows / max(marked.count(), 1)
    drawn = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(drawn), "id").select("text", "toxic")  # of about max_rows rows: no other text is moved


def _with_terms(rows: DataFrame) -> DataFrame:
    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            yield pd.DataFrame({"terms": [sorted(document_terms(t, known)) for t in batch["text"]],
                                "toxic": batch["toxic"]})

    return rows.select("text", "toxic").mapInPandas(mapped, "terms array<int>, toxic int")


def _associated_terms(rows: DataFrame, total: int, toxic: int, max_terms: int) -> list[int]:
    """The terms most associated with the label by chi-square, strongest first."""
    seen = rows.select(F.explode("terms").alias("term"), "toxic").groupBy("term").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("t")).where(F.col("n") >= MIN_DOCUMENTS)
    expected = F.col("n") * toxic / total
    spread = expected * (1 - toxic / total) * (1 - F.col("n") / (total + 1))
    association = ((F.col("t") - expected) ** 2 / spread).alias("association")
    top = seen.select("term", association).where(F.col("association") >= MIN_ASSOCIATION).orderBy(
        F.desc("association"), "term").limit(max_terms)
    return [row["term"] for row in top.collect()]


def _dense(held: list[np.ndarray], width: int) -> np.ndarray:
    dense = np.zeros((len(held), width))
    for row, at in enumerate(held):
        dense[row, at] = 1
    return dense


def _descend(held: list[np.ndarray], toxic: np.ndarray, width: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors by Adam on the logistic loss, in batches; both labels weigh the same."""
    rng = np.random.default_rng(7)
    theta = np.concatenate([np.zeros((width + 1, 1)), rng.normal(0, 0.01, (width + 1, FACTORS))], axis=1)
    theta[-1] = 0
    weigh = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    mean, square, step = np.zeros_like(theta), np.zeros_like(theta), 0
    epochs = max(EPOCHS, -(-LEAST_STEPS * BATCH // len(held)))
    for _ in range(epochs):
        order = rng.permutation(len(held))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            x, vectors = _dense([held[i] for i in batch], width), theta[:-1, 1:]
            sums = x @ vectors
            logit = theta[-1, 0] + x @ theta[:-1, 0] + 0.5 * (sums ** 2 - x @ vectors ** 2).sum(axis=1)
            error = weigh[batch] * (1 / (1 + np.exp(-np.clip(logit, -500, 500))) - toxic[batch]) / len(batch)
            slope = DECAY * theta
            slope[-1, 0] = error.sum()
            slope[:-1, 0] += x.T @ error
            slope[:-1, 1:] += x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * vectors
            step += 1
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            theta -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
            theta[:-1] = np.sign(theta[:-1]) * np.maximum(np.abs(theta[:-1]) - SHRINK, 0)
    return float(theta[-1, 0]), theta[:-1, 0], theta[:-1, 1:]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", max_rows: int = MAX_TRAINING_ROWS, max_terms: int = MAX_TERMS) -> ToxicityModel:
    """Fit a model on the labelled documents among ``docs``.

    Spark finds the terms of the drawn documents and counts them; the fit itself sees no text, only
    which of the kept terms each of at most about ``max_rows`` documents holds. Without rows of both
    labels, or without a term that tells them apart, every text gets the share of toxic rows.
    """
    rows = stage(_with_terms(training_rows(docs, labels, id_col, text_col, label_col, max_rows)), "toxicity-training")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    terms = _associated_terms(rows, total, toxic, max_terms) if 0 < toxic < total else []
    if not terms:
        share = min(max(toxic / max(total, 1), 1e-6), 1 - 1e-6)
        return ToxicityModel({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, 1)))
    index = {term: at for at, term in enumerate(terms)}

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"held": [[index[t] for t in held if t in index] for held in batch["terms"]],
                                "toxic": batch["toxic"]})

    drawn = rows.mapInPandas(kept, "held array<int>, toxic int").orderBy(F.xxhash64("held", "toxic")).toPandas()
    held = [np.asarray(x, np.int64) for x in drawn["held"]]
    return ToxicityModel(index, *_descend(held, drawn["toxic"].to_numpy(float), len(index)))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row; only the text is read, and a null text counts as empty."""
    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [
                model.score(document_terms(text, known, model.index)) for text in batch["text"]]})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_with_ids(rows, mapped, "doc_id long, score double", "doc_id")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure the model on: a third, by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents that are not held out, and score every document.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD``).
    Null ids are scored but never trained on.
    """
    model = fit(docs, labels.where(~is_held_out()))
    return score(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with all its columns, less the documents predicted to be toxic."""
    toxic = stage(score_documents(docs, labels).where("predicted = 1").select(
        F.col("doc_id").alias("toxic_id")).distinct(), "toxic-documents")
    return docs.join(toxic, docs["doc_id"] == toxic["toxic_id"], "left_anti")
