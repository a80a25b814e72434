"""The Merkle manifest against a plain walk over the same documents."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from switchboard.llm.merkle_manifest import audit, manifest
from tests.llm.rows import DOCS, ODD_TEXTS, documents


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])))


def climb(nodes):
    """The root of a list of digests, and for each the digests beside its way up."""
    ways, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, below = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for at in range(len(run)):
                for i in held[start + at]:
                    ways[i].append((run[:at], run[at + 1:]))
            up.append(sha(*run))
            below.append([i for h in held[start:start + 16] for i in h])
        nodes, held = up, below
    return nodes[0], ways


def expected(rows, received):
    trees = defaultdict(list)
    for row in rows:
        trees[row[3]].append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    climbed = {}
    for source in order:
        trees[source].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        climbed[source] = climb([leaf(row) for row in trees[source]])
    root, above = climb([climbed[source][0] for source in order])
    out = []
    for source, upper in zip(order, above):
        subroot, ways = climbed[source]
        for row, way in zip(trees[source], ways):
            way = way + upper
            node = leaf(received(row))
            for before, after in way:
                node = sha(*before, node, *after)
            out.append((row[0], leaf(row), subroot, root, sha(*(d for before, after in way for d in before + after)), node, node == root))
    return sorted(out, key=str)


def lowered(row):
    return (row[0], row[1] and row[1].replace("A", "a"), *row[2:])


def check(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).withColumn("back", F.replace("text", F.lit("A"), F.lit("a")))
    found = sorted((tuple(r) for r in audit(docs, received={"text": "back"}).collect()), key=str)
    assert found == expected(rows, lowered)
    return found


def test_sources_of_every_height(spark):
    sizes = {None: 1, "": 2, "b": 16, "é": 17, "a": 256, "hot": 4200}
    rows = [(i * 7 % 5003, f"text {i} {'A' * (i % 3)}", None if i % 5 else "en", source, i)
            for source, size in sizes.items() for i in range(size)]
    found = check(spark, rows)
    assert {row[-1] for row in found} == {True, False}


def test_many_sources(spark):
    check(spark, [(i, "A", "en", f"s{i}", 1) for i in range(300)])


def test_odd_rows(spark):
    check(spark, [(i if i % 4 else None, text, None, None if i % 2 else "web", None) for i, text in enumerate(ODD_TEXTS + ["x" * 500_000])])
    check(spark, [(1, "A", "en", "web", 1)] * 20)
    check(spark, [((1 << 60) + 1, None, None, None, None)])


def test_empty_table_and_clashing_columns(spark):
    assert audit(documents(spark, [])).count() == 0
    docs = documents(spark, ["a", "b"]).selectExpr("*", "1 as tree", "2 as leaf", "3 as at", "4 as size", "5 as node", "6 as proof")
    assert manifest(docs).select("root").distinct().count() == 1
    assert all(row["verified"] for row in audit(docs).collect())
