import re

from pyspark.sql import functions as F

from switchboard.llm.licences import TEMPLATES, UNKNOWN, _terms, prose_terms, scan
from switchboard.llm.staging import stage
from tests.llm.rows import ODD_TEXTS, babble, documents


def test_notices_are_named_and_other_talk_of_rights_is_unknown(spark):
    notices = [("apache-2.0", "licensed under the Apache License, version 2.0"), ("mit", "Code is released under the MIT License"),
               ("gpl-3.0", "This program is licensed under the GNU General Public License, version 3."),
               ("cc-by-nc-4.0", "Text: licensed under CC BY-NC 4.0"), (UNKNOWN, "Her fishing licence was valid for one river only."),
               (UNKNOWN, "The copyright exhibition opens on Monday.")]
    notices += [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    texts = [f"{babble(i, 60)}\n{notice}\n{babble(-i, 20)}" for i, (_, notice) in enumerate(notices)]
    got = {r["doc_id"]: r for r in scan(documents(spark, [*texts, *ODD_TEXTS, *[babble(500 + i, 80) for i in range(30)]])).collect()}
    assert {i: got[i]["family"] for i in got} == {i: family for i, (family, _) in enumerate(notices)}
    assert all(r["paragraph"] == 1 for r in got.values())


def test_empty_table_null_ids_and_clashing_columns(spark):
    assert scan(documents(spark, [])).count() == 0
    docs = documents(spark, ["Released under the MIT License."] * 2, [None, 1]).selectExpr("*", "1 as label", "2 as notice", "3 as features")
    assert [r["family"] for r in scan(docs).collect()] == ["mit", "mit"]


def test_all_prose_of_the_corpus_is_learned(spark):
    docs = documents(spark, [f"line{i}x\nPermission came late.\nReleased under the MIT License." for i in range(4_000)] + [None])
    counts = {tuple(row["terms"]): row["n"] for row in prose_terms(docs, "text").collect()}
    assert counts == {(): 4_000, ("permission",): 4_000}


def test_the_scan_is_made_of_spark_expressions_only(spark):
    docs = documents(spark, [f"{babble(i, 30)}\nReleased under the MIT License." for i in range(4)]).select("doc_id", "text")
    stored = stage(docs, "licence-plan")
    for found in (prose_terms(stored, "text"), scan(stored)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow", plan), plan


def test_terms_keep_version_numbers_and_stop_at_other_signs(spark):
    # Invented lines; the words between underscores, points and foreign letters are told apart.
    lines = {"apache_License,  Version 2.0.": ["2.0", "apache", "apache license", "apache license version", "license", "license version",
                                               "license version 2.0", "version", "version 2.0"],
             "épermission xcc0 mit́": ["mit"], "GPL—v3..": ["gpl", "gpl v3", "v3"], "1" + ".1" * 20_000: [], "-" * 50_000: []}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {row["text"]: row["terms"] for row in docs.select("text", _terms(F.lower("text")).alias("terms")).collect()}
    assert found == lines
