"""Ids beyond 2^53 stay exact when a null id is near."""

import os

import numpy as np
import pytest

from switchboard.llm import byte_bpe, repeated_text, simhash, toxicity
from tests.llm.rows import documents

LARGE = 2 ** 60 + 1


@pytest.mark.parametrize("step", [
    simhash.fingerprints, repeated_text.remove_repeats,
    pytest.param(byte_bpe.round_trip, marks=pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a ranks file")),
    lambda docs: toxicity.score(docs, toxicity.ToxicityModel({}, 0.0, np.zeros(0), np.zeros((0, 1))))])
def test_large_ids_beside_a_null(spark, step):
    docs = documents(spark, ["one", "two", "three"], [LARGE, None, 7]).coalesce(1)
    assert {r["doc_id"] for r in step(docs).collect()} == {LARGE, None, 7}
