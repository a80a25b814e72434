import hashlib
from collections import defaultdict

from switchboard.llm.exact_dedup import drop_duplicates, duplicate_groups
from tests.llm.rows import ODD_TEXTS, babble, documents


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, best[t or ""], len(groups[t or ""]), i == best[t or ""],
                    hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows), key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_groups_match_a_plain_walk(spark):
    texts = [*ODD_TEXTS, *[babble(i % 7, 30) for i in range(40)], *["hot"] * 300]
    rows = list(enumerate(texts))
    assert found(duplicate_groups(documents(spark, texts), salts=4)) == expected(rows)


def test_repeated_and_null_ids(spark):
    ids, texts = [1, 1, None, 2, None, None], ["a", "a", "a", "b", "c", "c"]
    assert found(duplicate_groups(documents(spark, texts, ids))) == expected(list(zip(ids, texts)))


def test_empty_table_and_clashing_columns(spark):
    assert duplicate_groups(documents(spark, [])).count() == 0
    docs = documents(spark, ["a", "a", "b"]).selectExpr(
        "*", "1 as keep_id", "'x' as text_sha256", "2 as n", "3 as salt")
    assert [r["kept"] for r in duplicate_groups(docs).orderBy("doc_id").collect()] == [False, True, True]
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]
