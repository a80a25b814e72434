"""Finding licence notices in documents with a paragraph classifier trained on notice templates.

A sparse logistic regression over word n-grams names the licence family of each paragraph that
speaks of rights or resembles a template. Its unknown class is learned from all prose of the corpus itself, and a family
counts only if one of its templates confirms it.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.staging import stage

#: What a paragraph that grants or reserves rights speaks of, in lower case.
MARKERS = ("licenc", "licens", "copyright", "©", "all rights reserved", "public domain", "creative commons", "redistribut", "warrant")
UNKNOWN = "unknown"
FEATURES = 1 << 14
#: Share of unknown paragraphs that may reach the probability from which a family counts.
FALSE_ALARMS = 0.005
#: Share of the shorter text's word pairs that paragraph and template must have in common.
CONFIRMED = 0.6

#: Words so common in prose that they say little about a licence.
COMMON_WORDS = set("a all an and any are as at be by for from has in is it its may not of on or that the this to under use with work you your".split())

#: Notices by which works commonly name their licence.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license."],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "either version 3 of the License, or (at your option) any later version of the GNU General Public License",
        "Distributed under the GNU GPL v3."],
    "gpl-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "either version 2 of the License, or (at your option) any later version of the GNU General Public License",
        "Distributed under the GNU GPL v2."],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license."],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0."],
    "cc-by-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc0": [
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights and dedicated the work to the public domain."],
    UNKNOWN: [
        "You must renew your driving licence every ten years.", "The restaurant has lost its licence to sell alcohol.",
        "Please read the license agreement before you install the product.", "Copyright law differs from country to country.",
        "All rights reserved.", "The judge signed a warrant for the search of the house.", "The aid was redistributed among the villages.",
        "The warranty of this device ends after two years.", "The licence fee pays for public broadcasting."],
}


TEMPLATE_WORDS = {text: [word for word in re.split(r"[^a-z0-9.]+|[.](?!\d)", text.lower()) if word]
                  for texts in TEMPLATES.values() for text in texts}
#: What the classifier knows a paragraph by: runs of one to three words of a notice, one of them telling.
TERMS = frozenset(" ".join(run) for words in TEMPLATE_WORDS.values() for n in (1, 2, 3)
                  for run in zip(*(words[at:] for at in range(n))) if not COMMON_WORDS.issuperset(run))
#: A word of a term; version numbers keep their points.
TERM_WORD = r"[\p{L}\p{N}]++(?:[.]\p{Nd}[\p{L}\p{N}]*+)*+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|[.](?!\d)"), lambda word: word != "")


def _ngrams(words: Column, n: int) -> Column:
    """Each run of ``n`` words, joined by spaces."""
    def joined(own: Column) -> Column:
        from_word = lambda at: F.slice(own, at, F.greatest(F.size(own) - (n - 1), F.lit(0)))
        return reduce(lambda runs, at: F.zip_with(runs, from_word(at), lambda run, word: F.concat_ws(" ", run, word)),
                      range(2, n + 1), from_word(1))
    # Bound by a transform, so that a long text is split once and not again for each of its words.
    return F.transform(F.array(words), joined)[0]


def _common(own: Column, other: Column) -> Column:
    """Share of the shorter text's word pairs that both texts have."""
    return F.size(F.array_intersect(own, other)) / F.greatest(F.lit(1), F.least(F.size(own), F.size(other)))


def _telling_pairs(template: list[str]) -> list[str]:
    """The rarest word pairs of a template, so many that no text can have ``CONFIRMED`` of all pairs without one."""
    pairs = sorted(set(zip(template, template[1:])), key=lambda pair: (sum(word in COMMON_WORDS for word in pair), -len("".join(pair)), pair))
    return [" ".join(pair) for pair in pairs[:len(pairs) - math.ceil(CONFIRMED * len(pairs)) + 1]]


#: The telling pairs of all known families. Each has a word that is not common, so it is one of the ``TERMS``.
TELLING_PAIRS = frozenset(pair for family, texts in TEMPLATES.items() if family != UNKNOWN
                          for text in texts for pair in _telling_pairs(TEMPLATE_WORDS[text]))


def _resembles_template(text: Column, terms: Column) -> Column:
    """Whether a template of a known family could confirm the text, whatever words it uses.

    A text of a template's length or more that has ``CONFIRMED`` of its word pairs has at least one of its rarest, as too
    few others are left. All pairs are compared only where the text's ``terms`` hold such a telling pair; a shorter text
    without one is a scrap of common words.
    """
    templates = F.array(*(F.array(*(F.lit(f"{a} {b}") for a, b in zip(TEMPLATE_WORDS[template], TEMPLATE_WORDS[template][1:])))
                          for family, texts in TEMPLATES.items() if family != UNKNOWN for template in texts))
    alike = F.exists(F.transform(F.array(_ngrams(_words(text), 2)), lambda own: F.exists(
        templates, lambda other: _common(own, other) >= CONFIRMED)), lambda found: found)
    return F.exists(terms, lambda term: term.isin(*TELLING_PAIRS)) & alike


def _terms(lower: Column) -> Column:
    """The ``TERMS`` that a lower-case text has, each once and in order."""
    def found(words: Column) -> Column:
        def around(word: Column, at: Column) -> Column:
            runs = (F.concat_ws(" ", *(F.get(words, at + step) for step in range(first, first + n))) for n in (1, 2, 3) for first in range(1 - n, 1))
            return F.when(word.isin(*TERMS), F.filter(F.array(*runs), lambda run: run.isin(*TERMS))).otherwise(F.array())
        # Each term has a telling word, which is a term too.
        return F.sort_array(F.array_distinct(F.flatten(F.transform(words, around))))
    # Bound by a transform, so that the words are found once.
    return F.transform(F.array(F.regexp_extract_all(lower, F.lit(TERM_WORD), F.lit(0))), found)[0]


def _paragraphs(docs: DataFrame, text: str, *keep: str) -> DataFrame:
    """``paragraph`` (its line, from 0), ``notice``, ``marked`` (has one of the ``MARKERS``) and ``terms`` of each line of a text."""
    def read(line: Column, lower: Column) -> Column:
        marked = reduce(lambda one, other: one | other, (lower.contains(marker) for marker in MARKERS))
        return F.struct(line.alias("notice"), marked.alias("marked"), _terms(lower).alias("terms"))
    # Read before the lines become rows, so that filters on what was found don't search the text again.
    lines = F.zip_with(F.split(text, r"\n"), F.split(F.lower(text), r"\n"), read)
    return docs.select(*keep, F.posexplode(lines).alias("paragraph", "line")).select(*keep, "paragraph", "line.*")


def _speaks_of_rights() -> Column:
    """Whether a paragraph has one of the ``MARKERS`` or resembles a template."""
    return F.col("marked") | _resembles_template(F.col("notice"), F.col("terms"))


def notice_templates(spark: SparkSession) -> DataFrame:
    """``(family, label, template)`` of every notice."""
    rows = [F.struct(F.lit(family).alias("family"), F.lit(float(label)).alias("label"), F.lit(text).alias("template"))
            for label, (family, texts) in enumerate(TEMPLATES.items()) for text in texts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def prose_terms(docs: DataFrame, text_col: str) -> DataFrame:
    """``(terms, n)``: how many of all paragraphs that do not speak of rights have just these ``TERMS``."""
    return _paragraphs(docs, text_col).where(~_speaks_of_rights()).groupBy("terms").agg(F.count(F.lit(1)).alias("n"))


def fit(docs: DataFrame, text_col: str) -> tuple[PipelineModel, float]:
    """The fitted classifier and the probability from which a family counts.

    It learns each notice whole and with words missing at either end, and as unknown every paragraph of the corpus
    that does not speak of rights. Paragraphs with the same terms are one row that weighs as much as they are many;
    all together weigh as much as the notices. They also set the probability.
    """
    words = F.split("template", " ")
    cuts = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.floor(F.size(words) / 3).cast("int")), lambda cut: F.array(
        F.slice(words, cut + 1, F.size(words)), F.slice(words, 1, F.size(words) - cut)))))
    notices = stage(notice_templates(docs.sparkSession).select("label", F.explode(cuts).alias("part")).select(
        "label", _terms(F.lower(F.array_join("part", " "))).alias("terms"), F.lit(1).cast("bigint").alias("n")), "licence-notices")
    prose = stage(prose_terms(docs, text_col), "licence-prose")
    paragraphs = prose.agg(F.sum("n")).first()[0] or 1
    rows = notices.withColumn("weight", F.lit(1.0)).union(prose.select(
        F.lit(float(len(TEMPLATES) - 1)), "terms", "n", F.col("n") * (notices.count() / paragraphs)))
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(maxIter=40, regParam=1e-3, elasticNetParam=0.5, family="multinomial", weightCol="weight")
    model = PipelineModel([hashing, regression.fit(hashing.transform(rows))])
    # Rounded up, so that few different values are held however large the corpus is.
    alarm = model.transform(prose).select("n", (F.ceil(_best_family()[0] * 10_000) / 10_000).alias("p")).agg(
        F.percentile("p", F.lit(1 - FALSE_ALARMS), F.col("n"))).first()[0]
    return model, max(0.5, alarm or 0.0)


def _best_family() -> tuple[Column, Column]:
    """Probability and label of the likeliest known family."""
    known = F.slice(vector_to_array("probability"), 1, len(TEMPLATES) - 1)
    return F.array_max(known), (F.array_position(known, F.array_max(known)) - 1).cast("double")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per paragraph that speaks of rights or names a licence, with the licence it names.

    Returns ``doc_id``, ``paragraph`` (its line, from 0), ``family``, ``probability``, ``similarity`` to
    the family's closest template, and ``notice``, the paragraph. The family is ``unknown`` if its
    probability is too low or no template confirms it. Null and empty texts have no paragraphs; rows
    with a null id and repeated rows are scanned like any other; an empty table gives no rows.
    """
    model, least = fit(docs, text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    paragraphs = _paragraphs(rows, "text", "doc_id").where(_speaks_of_rights())
    probability, label = _best_family()
    named = model.transform(paragraphs).select(
        "doc_id", "paragraph", "notice", "marked", probability.alias("probability"), label.alias("label"))

    templates = notice_templates(docs.sparkSession).groupBy("label", "family").agg(
        F.collect_list(_ngrams(_words(F.col("template")), 2)).alias("templates"))
    pairs = _ngrams(_words(F.col("notice")), 2)
    compared = named.withColumn("pairs", pairs).join(F.broadcast(templates), "label").withColumn(
        "similarity", F.array_max(F.transform("templates", lambda other: _common(F.col("pairs"), other))))
    counts = (F.col("probability") >= least) & (F.col("similarity") >= CONFIRMED)
    return compared.where(counts | F.col("marked")).select("doc_id", "paragraph", F.when(counts, F.col("family")).otherwise(UNKNOWN).alias("family"),
                           "probability", "similarity", "notice")
