from switchboard.llm.decontamination import contaminated, drop_contaminated
from tests.llm.rows import ODD_TEXTS, babble, documents

# Made-up questions and their variants.
QUESTION = ("On the farm, a boy called Anton has 12 red apples and gives 5 apples to his friend Berta. "
            "How many apples does Anton have now, if each apple weighs 100 g and none are eaten?")
CHANGED = ("On the farm, a boy called Celia has 90 red apples and gives 7 apples to his friend Dario. "
           "How many apples does Celia have now, if each apple weighs 3 kg and none are eaten?")
MUDDLED = CHANGED.replace("does Celia", "does Emilia").replace("has 90", "has 7")


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def hits(df):
    return sorted((r["doc_id"], r["item_id"]) for r in df.collect())


def test_whole_and_reworked_questions_are_found(spark):
    prose = [babble(i, 200) for i in range(6)]
    docs = documents(spark, [*ODD_TEXTS, prose[0], f"{prose[1]}. {QUESTION} {prose[2]}", CHANGED.upper().lower(),
                             f"{prose[3]}.\n{CHANGED}", MUDDLED, f"{QUESTION} {CHANGED}"])
    n = len(ODD_TEXTS)
    got = hits(contaminated(docs, benchmark(spark, [QUESTION, babble(50, 30), None, ""])))
    assert (n + 1, 0) in got and (n + 3, 0) in got and (n + 5, 0) in got
    assert not [d for d, _ in got if d <= n] and (n + 4, 0) not in got
    kept = drop_contaminated(docs, benchmark(spark, [QUESTION]))
    assert kept.columns == docs.columns and n + 1 not in {r["doc_id"] for r in kept.collect()}


def test_short_questions_match_as_a_whole(spark):
    docs = documents(spark, ["so: who wrote Goethe then", "who wrote it", "12 kg"])
    assert hits(contaminated(docs, benchmark(spark, ["Who wrote Faust?", "7 km"]))) == [(0, 0)]


def test_questions_full_of_numbers_are_found_at_every_word(spark):
    # Made-up questions.
    items = ["What is 12 plus 30 minus 7 plus 5 times 2?", "Anna buys 12 pens and 30 books, how much is it?",
             "Add 3, 5, 8, 13, 21, 34, 55, 89", "How fast is 90 km/h or 20 °C or 5 % for 30 minutes, 7 kg and 4 $ each?"]
    texts = [f"{babble(at, at)}. {item} {babble(-at, 20)}" for item in items for at in range(8)]
    got = hits(contaminated(documents(spark, texts), benchmark(spark, items)))
    assert got == [(i, i // 8) for i in range(len(texts))]


def test_one_changed_word_hides_no_question(spark):
    for size in (5, 13, 16):
        words = babble(size, size).split()
        texts = [" ".join([babble(at, 9), *words[:at], "zzz", *words[at + 1:], babble(-at, 9)]) for at in range(size)]
        assert hits(contaminated(documents(spark, texts), benchmark(spark, [" ".join(words)]))) == [(i, 0) for i in range(size)]


def test_added_and_dropped_words_longer_names_and_equal_values_hide_no_question(spark):
    # Made-up reworkings of the question.
    texts = [QUESTION.replace("apples to his", "apples then to his"), QUESTION.replace("gives 5 apples to", "gives 5 apples"),
             QUESTION.replace("Anton", "Anna Maria"), QUESTION.replace("12 red", "8 red").replace("5 apples", "8 apples"),
             QUESTION.replace("a boy", "a small boy").replace("to his", "over to his").replace("now, if", "if")]
    items = [QUESTION, "If Tom has 12 apples and 5 pears, how many fruits are there?"]
    texts += [f"{babble(1, 30)}. If Tom has 8 apples and 8 pears, how many fruits are there?"]
    assert hits(contaminated(documents(spark, texts), benchmark(spark, items))) == [(0, 0), (1, 0), (2, 0), (3, 0), (4, 0), (5, 1)]


def test_every_planted_item_is_found_and_nothing_else(spark):
    items = [babble(1000 + i, 15 + i) for i in range(20)]
    texts = [f"{babble(i, 80)} {items[i % 20] if i % 3 == 0 else ''} {babble(-i, 80)}" for i in range(120)]
    want = sorted((i, i % 20) for i in range(0, 120, 3))
    assert hits(contaminated(documents(spark, texts), benchmark(spark, items))) == want


def test_empty_tables_null_ids_and_clashing_columns(spark):
    items = benchmark(spark, [QUESTION])
    assert contaminated(documents(spark, []), items).count() == 0
    assert contaminated(documents(spark, [QUESTION]), benchmark(spark, [])).count() == 0
    docs = documents(spark, [QUESTION, QUESTION, QUESTION], [None, 3, 3]).selectExpr(
        "*", "1 as item_id", "2 as words", "3 as hash", "4 as width", "5 as held_id2")
    assert hits(contaminated(docs, items.selectExpr("*", "1 as doc_id", "2 as at"))) == [(3, 0)]
