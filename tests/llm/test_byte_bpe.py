import base64
import hashlib

import pytest
import tiktoken

from switchboard.llm import byte_bpe
from tests.llm.rows import ODD_TEXTS, babble, documents


@pytest.fixture(scope="module")
def reference():
    with open(byte_bpe.default_ranks_path(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_match_the_library_and_decode_to_the_text(spark, reference):
    texts = [*ODD_TEXTS, *(babble(i, 300) for i in range(20)), "aaaaaaaaaaaaaaaaaaaaab" * 40, "we'll  \n\n go <|endoftext|>",
             "Überraschung ١٢٣ ½ 東京　タワー \U0001f469‍\U0001f4bb", "x" * 5000, babble(7, 300_000)]
    got = {r["doc_id"]: r for r in byte_bpe.round_trip(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ids = reference.encode_ordinary(text or "")
        want = len(ids), *(hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), (text or "").encode()))
        assert (got[i]["n_tokens"], got[i]["ids_sha256"], got[i]["decoded_sha256"]) == want


def test_steps_alone_match_the_round_trip(spark):
    docs = documents(spark, ODD_TEXTS)
    got = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    assert {r["doc_id"]: bytes(r["data"]).decode() for r in got} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def test_small_queries_and_memory_change_nothing(reference, monkeypatch):
    for name, value in {"QUERY_BYTES": 50, "QUERY_IDS": 7, "BATCH_CHARS": 100, "REMEMBERED": 5}.items():
        monkeypatch.setattr(byte_bpe, name, value)
    tokenizer = byte_bpe.Tokenizer(byte_bpe.read_ranks(byte_bpe.default_ranks_path()))
    texts = [babble(i, 40) for i in range(6)] + ["", babble(9, 200)]
    ids = tokenizer.encode(texts)
    assert [x.tolist() for x in ids] == [reference.encode_ordinary(t) for t in texts]
    assert [x.decode() for x in tokenizer.decode(ids)] == texts


def test_empty_table_null_ids_and_clashing_columns(spark):
    assert byte_bpe.round_trip(documents(spark, [])).count() == 0
    docs = documents(spark, ["a b", None], [None, None]).selectExpr("*", "1 as ids", "2 as data")
    assert sorted(r["n_tokens"] for r in byte_bpe.round_trip(docs).collect()) == [0, 2]
