"""Byte-level BPE encoding and decoding, run by DuckDB inside Spark's tasks.

Each task splits its texts by the tokenizer's pattern and keeps every different piece once. The
pieces' bytes become token-position rows, and a recursive query joins neighbouring rows with the
merge table and contracts each piece's leftmost pair of least rank until none is left. Decoding
joins ids with the vocabulary and puts the bytes together in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.ids import map_with_ids

#: The split pattern of the tokenizer that a ranks file belongs to.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Bytes of pieces that one encoding query takes, and ids that one decoding query takes.
QUERY_BYTES = 300_000
QUERY_IDS = 100_000
#: Characters of text whose new pieces are gathered for a query.
BATCH_CHARS = 1_000_000
#: Where no piece can straddle: white space after another character.
CUT = regex.compile(r"(?<=\S)\s")
#: Rows of an Arrow batch that are worked on, and returned, at once.
SLICE_ROWS = 2_000
#: Pieces whose ids a Python worker remembers; its memory is emptied when it is full.
REMEMBERED = 800_000

#: Rows know their right neighbour. A pair's rank and place make one number, so its minimum is the
#: leftmost pair of least rank; ids are below 2^31 and places below 2^32. Only the latest state of each
#: position is kept, so a very long word takes no more memory than its bytes.
ENCODE = """
WITH RECURSIVE tokens(piece, pos, id, next_pos, next_id, step) USING KEY (piece, pos) AS (
    SELECT piece, pos, id, lead(pos) OVER w AS next_pos, lead(id) OVER w AS next_id, 0 AS step
    FROM start WINDOW w AS (PARTITION BY piece ORDER BY pos)
    UNION ALL
    (
        WITH best AS (
            SELECT piece, min(merged * 4294967296 + pos) AS pick, arg_min(next_pos, merged * 4294967296 + pos) AS gone
            FROM tokens JOIN merges ON id = left_id AND next_id = right_id
            GROUP BY piece
        ),
        contracted AS (
            SELECT piece, pick % 4294967296 AS kept, (pick // 4294967296)::INT AS merged, gone,
                   next_pos AS after_pos, next_id AS after_id
            FROM tokens JOIN best USING (piece) WHERE pos = gone
        )
        SELECT piece, pos, CASE WHEN pos = kept THEN merged ELSE id END,
               CASE WHEN pos = kept THEN after_pos ELSE next_pos END,
               CASE WHEN pos = kept THEN after_id WHEN next_pos = kept THEN merged ELSE next_id END, step + 1
        FROM tokens JOIN contracted USING (piece) WHERE pos <> gone
    )
)
SELECT piece, pos, id FROM tokens JOIN (SELECT piece, max(step) AS step FROM tokens GROUP BY piece) USING (piece, step)
ORDER BY piece, pos
"""

DECODE = """
SELECT text, string_agg(hex, '' ORDER BY pos) AS hex FROM tokens JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> pd.DataFrame:
    """``(hex, id)`` of every token of a ranks file: a base64 token and its rank on each line."""
    lines = np.loadtxt(path, dtype=str, comments=None, ndmin=2)
    return pd.DataFrame({"hex": [base64.b64decode(token).hex() for token in lines[:, 0]],
                         "id": lines[:, 1].astype(np.int32)})


def parts(text: str) -> Iterator[str]:
    """A text in order, cut where pieces end, so that a very long one is not split into pieces at once."""
    begin = 0
    while begin < len(text):
        cut = CUT.search(text, begin + BATCH_CHARS)
        end = cut.start() if cut else len(text)
        yield text[begin:end]
        begin = end


class Tokenizer:
    """The merge table and vocabulary of a ranks file in an in-memory DuckDB of one task."""

    def __init__(self, ranks: pd.DataFrame):
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        self.db.execute("CREATE TABLE vocabulary AS SELECT hex, id FROM ranks")
        # Two tokens merge if their bytes together are a token; its rank decides which pair goes first.
        self.db.execute("""
            CREATE TABLE merges AS SELECT l.id AS left_id, r.id AS right_id, whole.id AS merged
            FROM (SELECT hex, id, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) whole
            JOIN vocabulary l ON l.hex = left(whole.hex, cut) JOIN vocabulary r ON r.hex = substr(whole.hex, cut + 1)
        """)
        whole = dict(zip(map(bytes.fromhex, ranks["hex"]), ranks["id"]))
        self.byte_ids = np.array([whole[bytes([b])] for b in range(256)], np.int32)
        self.tokens = {token: np.int32(i).tobytes() for token, i in whole.items()}
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: list[str]) -> None:
        """Find the ids of pieces and remember them. A piece that is a token needs no merging."""
        waiting: list[tuple[str, bytes]] = []
        size = 0
        for piece in pieces:
            data = piece.encode("utf-8", "replace")
            if data in self.tokens:
                self.known[piece] = self.tokens[data]
                continue
            waiting.append((piece, data))
            size += len(data)
            if size >= QUERY_BYTES:
                self._merge(waiting)
                waiting, size = [], 0
        if waiting:
            self._merge(waiting)

    def _merge(self, pieces: list[tuple[str, bytes]]) -> None:
        sizes = np.array([len(data) for _, data in pieces])
        start = pd.DataFrame({
            "piece": np.repeat(np.arange(len(pieces), dtype=np.int32), sizes),
            "pos": (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32),
            "id": self.byte_ids[np.frombuffer(b"".join(data for _, data in pieces), np.uint8)]})
        found = self.db.execute(ENCODE).fetchnumpy()
        ids, ends = found["id"].astype(np.int32).tobytes(), 4 * np.cumsum(np.bincount(found["piece"]))
        for (piece, _), begin, end in zip(pieces, [0, *ends[:-1].tolist()], ends.tolist()):
            self.known[piece] = ids[begin:end]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, in order."""
        found: list[list[bytes]] = [[] for _ in texts]
        batch: list[tuple[int, str]] = []
        chars = 0
        for owner, text in enumerate(texts):
            for part in parts(text):
                batch.append((owner, part))
                chars += len(part)
                if chars >= BATCH_CHARS:
                    self._encode_parts(batch, found)
                    batch, chars = [], 0
        self._encode_parts(batch, found)
        return [np.frombuffer(b"".join(ids), np.int32) for ids in found]

    def _encode_parts(self, batch: list[tuple[int, str]], found: list[list[bytes]]) -> None:
        split = [self.split.findall(part) for _, part in batch]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn([piece for piece in set().union(*split) if piece not in self.known])
        for (owner, _), pieces in zip(batch, split):
            found[owner].append(b"".join(map(self.known.__getitem__, pieces)))

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of each list of ids; long lists are taken in parts."""
        sizes = [len(x) for x in ids]
        flat = np.concatenate([np.zeros(0, np.int32), *ids])
        owner = np.repeat(np.arange(len(ids)), sizes)
        parts: list[list[bytes]] = [[] for _ in ids]
        for begin in range(0, len(flat), QUERY_IDS):
            tokens = pd.DataFrame({"text": owner[begin:begin + QUERY_IDS], "id": flat[begin:begin + QUERY_IDS]})
            tokens["pos"] = np.arange(len(tokens))
            for text, data in self.db.execute(DECODE).fetchall():
                parts[text].append(bytes.fromhex(data))
        return [b"".join(part) for part in parts]


#: The tokenizers of this Python worker by the name of their broadcast ranks, kept between tasks.
_tokenizers: dict[str, Tokenizer] = {}


def _tokenizer(key: str, ranks: pd.DataFrame) -> Tokenizer:
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = Tokenizer(ranks)
    return _tokenizers[key]


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for begin in range(0, len(batch), SLICE_ROWS):
            yield batch.iloc[begin:begin + SLICE_ROWS]


def default_ranks_path() -> str:
    """The ranks file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` for every row: the token ids of the whole text, without special tokens.

    A null or empty text has no ids. The ranks file is read by the driver and sent to the tasks; its
    size is that of a vocabulary.
    """
    path = ranks_path or default_ranks_path()
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(path, ranks.value)
        for batch in _slices(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": tokenizer.encode(batch["text"].fillna("").tolist())})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_with_ids(rows, mapped, "doc_id long, ids array<int>", "doc_id")


def decode(tokens: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``tokens`` (``doc_id``, ``ids``) with ``data``, the bytes that the ids stand for; null ids give none."""
    path = ranks_path or default_ranks_path()
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(path))

    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(path, ranks.value)
        for batch in _slices(batches):
            ids = [np.zeros(0, np.int32) if x is None else np.asarray(x, np.int32) for x in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "data": tokenizer.decode(ids)})

    return map_with_ids(tokens.select("doc_id", "ids"), mapped, "doc_id long, ids array<int>, data binary", "doc_id")


def round_trip(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode its ids in the same task, and return what shows whether both are right.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids in decimal, joined by commas),
    ``decoded_sha256`` (of the decoded bytes, equal to that of the text in UTF-8) and ``ids``. An
    empty table gives an empty result.
    """
    path = ranks_path or default_ranks_path()
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(path, ranks.value)
        for batch in _slices(batches):
            ids = tokenizer.encode(batch["text"].fillna("").tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "data": tokenizer.decode(ids)})

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_with_ids(rows, mapped, "doc_id long, ids array<int>, data binary", "doc_id").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"), "ids")
