"""Finding benchmark questions in a corpus, also when their numbers, names or units were changed.

Texts are put into canonical form: numbers with their units and names become typed slots. Windows of
consecutive words in that form start at every word of a document and of a question and are joined
by hash. They span at most half a question, so that one changed word leaves a whole window on one
side of it. Each match is then compared word by word, also where words were added or dropped, and
its slots with it: a re-parameterised question replaces each value by one value throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm.staging import stage

#: Words in a window; questions of n words, under 14, use windows of n / 2, and those of 3 words windows of 2.
WINDOW = 7
#: Benchmark windows, or ids of documents with a match, that every executor may hold; more are joined as Spark sees fit.
HELD_ROWS = 2_000_000
#: Share of a question's words that a document must hold, in their places.
COVERAGE = 0.7

#: Places by which words may have moved within a question, as others were added or dropped before them.
MOVED = 3

#: Units that may follow a number.
UNITS = ("%", "km", "cm", "mm", "m", "kg", "mg", "g", "ml", "l", "h", "s", "ms", "min", "mph", "km/h",
         "°C", "°F", "€", "$", "£", "USD", "EUR", "miles?", "feet", "foot", "inch(?:es)?", "met(?:er|re)s?",
         "grams?", "lit(?:er|re)s?", "hours?", "minutes?", "seconds?", "days?", "weeks?", "months?",
         "years?", "dollars?", "euros?", "cents?", "percent")

#: Private-use characters that open a slot, and those between a number and its unit and between names.
NUMBER, NAME, UNIT, AND = "\ue000", "\ue001", "\ue002", "\ue003"
NUMBER_PATTERN = rf"(\d+(?:[.,]\d+)*)(?:\s?({'|'.join(u.replace('$', '[$]') for u in UNITS)})(?![\p{{L}}\d]))?"
#: A capitalised word inside a sentence.
NAME_PATTERN = r"(\p{Lu}(?<=[\p{Ll}\d,;:] .)\p{Ll}+)"
#: A slot with its value, or a word in lower case: what stands between white space and punctuation up to U+00BF.
#: The class names what it takes, as one that names what it leaves out is many times slower.
WORD_PATTERN = rf"[{NUMBER}{NAME}][^ ]*+|[a-z\xC0-\x{{10FFFF}}0-9\xAA\xB5\xBA]++"


def canonical_words(text: Column) -> Column:
    """The words of a text in lower case; those that fill a slot begin with the slot's character.

    A number and its unit fill one slot, and so do names in a row.
    """
    named = F.regexp_replace(F.coalesce(text, F.lit("")), NAME_PATTERN, f" {NAME}$1 ")
    named = F.replace(named, F.lit(f"   {NAME}"), F.lit(AND))
    slotted = F.regexp_replace(named, NUMBER_PATTERN, f" {NUMBER}$1{UNIT}$2 ")
    return F.regexp_extract_all(F.lower(slotted), F.lit(WORD_PATTERN), F.lit(0))


def _windows(words: Column) -> Column:
    """For each word, the run of ``WINDOW`` words that it begins, without the values of slots; shorter at the end."""
    template = F.concat_ws(" ", F.transform(words, _without_value))
    return F.regexp_extract_all(template, F.lit(rf"(?=([^ ]++(?: [^ ]++){{0,{WINDOW - 1}}}))[^ ]++"), F.lit(1))


def _is_slot(word: Column) -> Column:
    return word.between(NUMBER, NAME + "\uffff")


def _without_value(word: Column) -> Column:
    return F.when(_is_slot(word), F.substring(word, 1, 1)).otherwise(word)


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The telling windows of each question: at least half of their words are not slots.

    A question without such a window keeps all that hold a word.
    """
    items = benchmark.select(F.col(id_col).alias("item_id"), canonical_words(F.col(text_col)).alias("item_words"))
    n = F.size("item_words")
    items = items.where(n > 0).withColumn(
        "width", F.when(n <= 3, F.floor((n + 1) / 2)).otherwise(F.least(F.floor(n / 2), F.lit(WINDOW))).cast("int"))
    windows = F.transform(F.sequence(F.lit(0), n - F.col("width")), lambda at: F.struct(
        at.alias("item_at"), F.slice("item_words", at + 1, F.col("width")).alias("piece")))
    literal = lambda window: F.size(F.filter(window["piece"], lambda word: ~_is_slot(word)))
    items = items.withColumn("worded", F.filter(windows, lambda window: literal(window) > 0))
    telling = F.filter("worded", lambda window: 2 * literal(window) >= F.col("width"))
    kept = items.withColumn("telling", telling).select(
        "item_id", "item_words", "width", F.inline(F.when(F.size("telling") > 0, F.col("telling")).otherwise(F.col("worded"))))
    return kept.select("item_id", "item_words", "width", "item_at",
                       F.xxhash64(F.concat_ws(" ", F.transform("piece", _without_value))).alias("hash"))


def _held(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= HELD_ROWS else rows


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark question that it holds.

    Returns ``doc_id``, ``item_id``, ``matched`` (words of the question found at the best spot of the
    document; slots match by type) and ``words`` (those the question has). A word counts in its place,
    or up to ``MOVED`` places off together with a neighbour. Questions are reported from ``COVERAGE`` of
    their words, if each value in their slots stands for one value of the document.

    Null and empty texts hold nothing and are not held by anything; questions made of slots alone
    are never reported. Rows with a null id cannot be named and are left out. Repeated rows are
    reported once.
    """
    items = stage(benchmark_windows(benchmark, item_id_col, item_text_col), "benchmark-windows")
    widths = [row["width"] for row in items.select("width").distinct().collect()]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    # The outer form spares a filter on empty lists, which would cut every text once more.
    begun = texts.select("doc_id", F.posexplode_outer(_windows(canonical_words(F.col("text")))).alias("at", "window"))
    found = begun.select("doc_id", "at", F.explode(F.array(*(
        F.xxhash64(F.substring_index("window", " ", n)) for n in widths or [WINDOW]))).alias("hash"))
    known = items.select("hash", "item_id", "item_at")
    spots = found.join(_held(known), "hash").select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    questions = items.select("item_id", "item_words").distinct()
    spots = stage(spots.join(questions, "item_id"), "benchmark-spots")
    # Few documents have a match, and only their texts are moved to meet it.
    texts = texts.join(_held(spots.select("doc_id").distinct()), "doc_id", "left_semi")

    # The document's words from MOVED places before the question to MOVED places after it.
    start = F.col("shift") - MOVED
    before = F.array_repeat(F.lit(""), F.greatest(-start, F.lit(0)).cast("int"))
    around = F.slice(F.concat(before, canonical_words(F.col("text"))), F.greatest(start, F.lit(0)) + 1, F.size("item_words") + 2 * MOVED)
    compared = texts.join(spots, "doc_id").select("doc_id", "item_id", "item_words", around.alias("around"))
    compared = compared.withColumn("ours", F.transform("item_words", _without_value)).withColumn(
        "theirs", F.transform("around", _without_value))
    places = F.sequence(F.lit(0), F.size("ours") - 1)
    met = lambda at, moved: F.coalesce(F.get("ours", at) == F.get("theirs", at + MOVED + moved), F.lit(False))
    moves = sorted(range(-MOVED, MOVED + 1), key=abs)
    place = lambda at: F.coalesce(*(F.when(
        met(at, moved) & (F.lit(moved == 0) | met(at - 1, moved) | met(at + 1, moved)), at + MOVED + moved) for moved in moves))
    pairs = F.transform(places, lambda at: F.struct(F.get("item_words", at).alias("ours"), F.get("around", place(at)).alias("theirs")))
    same = compared.select("doc_id", "item_id", F.size("ours").alias("words"),
                           F.filter(pairs, lambda pair: pair["theirs"].isNotNull()).alias("same"))
    slots = same.withColumn("slots", F.array_distinct(F.filter("same", lambda pair: _is_slot(pair["ours"]))))
    # Judged within the aggregate: as a filter it would move below the steps above and repeat them for each use.
    consistent = F.size(F.array_distinct("slots.ours")) == F.size("slots")
    return slots.groupBy("doc_id", "item_id").agg(
        F.max(F.when(consistent, F.size("same"))).alias("matched"), F.first("words").alias("words")).where(
        F.col("matched") >= COVERAGE * F.col("words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all its columns, less the documents that hold a benchmark question."""
    held = stage(contaminated(docs, benchmark).select(F.col("doc_id").alias("held_id")).distinct(), "contaminated")
    return docs.join(held, docs["doc_id"] == held["held_id"], "left_anti")
