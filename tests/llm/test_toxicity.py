import random

import pytest

from switchboard.llm.toxicity import drop_toxic, fit, score, score_documents
from tests.llm.rows import ODD_TEXTS, babble, documents

LABELS = "doc_id long, quality int, toxic int"


def labelled(spark, texts, toxic):
    return documents(spark, texts), spark.createDataFrame([(i, 1, t) for i, t in enumerate(toxic)], LABELS)


def test_held_out_rows_are_told_apart(spark):
    rng = random.Random(1)
    toxic = [int(rng.random() < 0.2) for _ in range(600)]
    # Made-up insults with varied endings, hidden in made-up prose of up to 2,000 words.
    texts = [f"{babble(i, rng.choice([5, 50, 2000]))} {'zorgh' + rng.choice('abcdef') if t else 'calm'} {babble(-i, 20)}"
             for i, t in enumerate(toxic)]
    docs, labels = labelled(spark, texts, toxic)
    got = score_documents(docs, labels).where("held_out").collect()
    right = sum(r["predicted"] == toxic[r["doc_id"]] for r in got)
    assert len(got) > 150 and right >= 0.97 * len(got)
    assert drop_toxic(docs, labels).columns == docs.columns


def test_terms_count_together(spark):
    # Made-up terms: each is harmless alone, and the pair is toxic.
    rng = random.Random(2)
    kinds = [rng.choice(["qqqa", "qqqb", "qqqa qqqb", ""]) for _ in range(900)]
    toxic = [int(k == "qqqa qqqb") for k in kinds]
    docs, labels = labelled(spark, [f"{babble(i, 10)} {k}" for i, k in enumerate(kinds)], toxic)
    probe = documents(spark, ["qqqa", "qqqb", "qqqa qqqb", "ab"])
    got = [r["score"] for r in score(probe, fit(docs, labels)).orderBy("doc_id").collect()]
    assert got[2] > 0.7 > max(got[0], got[1], got[3])


@pytest.mark.parametrize("toxic", [[], [0] * 10, [None] * 10])
def test_without_both_labels_every_text_gets_the_base_rate(spark, toxic):
    docs, labels = labelled(spark, ODD_TEXTS, toxic)
    got = score_documents(docs, labels).collect()
    assert len(got) == len(ODD_TEXTS) and {r["predicted"] for r in got} == {0}
    assert all(0 <= r["score"] < 0.01 for r in got)


def test_empty_table_and_null_ids(spark):
    docs, labels = labelled(spark, [], [1, 0])
    assert score_documents(docs, labels).count() == 0
    docs = documents(spark, ["a", None], [None, None])
    assert [r["held_out"] for r in score_documents(docs, labels).collect()] == [False, False]
    assert drop_toxic(docs, labels).count() == 2
