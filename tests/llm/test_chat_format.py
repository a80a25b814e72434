import hashlib
from collections import defaultdict

from switchboard.llm.chat_format import conversation_digests, escape, format_conversations, unescape

TURNS = "conv_id long, turn long, role string, text string"
# Made-up chat turns; some texts try to pass for control strings.
TALK = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "b\\<|end|>"),
        (2, 0, "user", None), (2, 2, "assistant", "\\\\"), (3, None, None, "\U0001f600\x00\n"), (None, 0, "assistant", ""),
        (4, 0, "assistant", "same"), (4, 0, "assistant", "same"), (5, 0, "assistant<|text|>", "x" * 50_000)]


def test_escaping_is_reversible_and_complete():
    for text in ["", "\\", "\\\\<|", "<\\|", "<<|turn|>", "<<SYS>><</SYS>>", "[INST][/INST]</s><s>", "<\\/s>", "a\\\nb"]:
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in ("<|", "[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>"))


def test_digests_match_the_rows(spark):
    want = defaultdict(list)
    for conv, turn, role, text in sorted(TALK, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1])):
        want[conv].append((role or "", text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(TALK, TURNS).selectExpr("*", "1 as parts")).collect()}
    assert set(got) == set(want)
    for conv, turns in want.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), digest(loss))
    assert conversation_digests(spark.createDataFrame([], TURNS)).count() == 0


def test_attachments_keep_their_order_references_and_sizes(spark):
    # Made-up references.
    rows = spark.sql("""SELECT 1L AS conv_id, 0L AS turn, 'user' AS role, array(
        named_struct('type', 'text', 'text', 'see <|image|>', 'ref', null, 'width', null, 'height', null, 'seconds', null, 'pages', null),
        named_struct('type', 'image', 'text', null, 'ref', 'a.png', 'width', 56, 'height', 29, 'seconds', null, 'pages', null),
        named_struct('type', 'audio', 'text', null, 'ref', 'b.wav', 'width', null, 'height', null, 'seconds', 1.5, 'pages', null),
        named_struct('type', 'document', 'text', null, 'ref', 'c.pdf', 'width', null, 'height', null, 'seconds', null, 'pages', 2),
        named_struct('type', 'hologram', 'text', null, 'ref', 'd', 'width', null, 'height', null, 'seconds', null, 'pages', null)) AS parts""")
    got = format_conversations(rows).first()
    assert got["formatted"] == "<|turn|>user<|text|>see <\\|image|><|image|><|audio|><|document|><|attachment|><|end|>"
    assert [tuple(a) for a in got["attachments"]] == [
        ("image", "a.png", 4), ("audio", "b.wav", 38), ("document", "c.pdf", 1600), ("attachment", "d", 0)]
