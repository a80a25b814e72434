import re

import numpy as np
import xxhash

from switchboard.llm import simhash
from switchboard.operators.components import connected_components
from switchboard.llm.simhash import fingerprint, keep_one_of_each_group, near_duplicate_groups, near_links
from tests.llm.rows import ODD_TEXTS, babble, documents


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, near):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if near(values[i], values[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_fingerprint_matches_its_definition():
    for text in [*ODD_TEXTS, babble(1, 2), babble(2, 500).upper()]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_groups_match_brute_force(spark):
    base = babble(5, 400).split()
    texts = [*ODD_TEXTS, *(" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 400, 7)),
             *(babble(100 + k, 60) for k in range(40))]
    prints = [plain_fingerprint(t) for t in texts]
    want = plain_components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    got = near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["fingerprint"] for r in got] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in got] == want
    kept = keep_one_of_each_group(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want))


def test_long_posting_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = np.random.default_rng(3)
    values = [int(0x1234567890ABCDEF ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7)))) for _ in range(150)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = near_links(spark.createDataFrame([(i, v) for i, v in enumerate(signed)], "doc_id long, fingerprint long"))
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    want = plain_components(values, lambda a, b: (a ^ b).bit_count() <= 3)
    groups = {}
    for value, root in zip(signed, want):
        groups.setdefault(root, set()).add(roots.get(value, value))
    assert all(len(found) == 1 for found in groups.values())
    assert len({next(iter(found)) for found in groups.values()}) == len(groups)


def test_components_of_chains_stars_and_nothing(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, 201 + i) for i in range(50)] + [(7, 7), (1, 0), (None, 3)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert roots == {**{i: 0 for i in range(101)}, **{i: 200 for i in range(200, 251)}}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_empty_table_null_ids_and_clashing_columns(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    docs = documents(spark, ["x y z", "x y z", None], [None, 4, None]).selectExpr("*", "1 as fingerprint", "2 as root")
    got = sorted(((r["doc_id"], r["component_id"]) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == [(4, 4), (None, 4), (None, None)]
    assert keep_one_of_each_group(docs).columns == docs.columns
