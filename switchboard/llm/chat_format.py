"""Conversations of typed content parts as training text that can be read back without loss.

Each turn is a list of parts: text, images, audio and documents. A visitor flattens them in order.
Text is escaped so that it cannot pass for a control string; every other part becomes a placeholder,
with its reference and the number of tokens it will take once a model expands it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.ids import map_with_ids

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The beginnings of control strings, of this template and of others that models know, and the escape itself.
CONTROL = re.compile(r"\\|<\||\[/?INST\]|</?s>|<</?SYS>>")
LOSS_ROLE = "assistant"

PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENT = "struct<kind: string, ref: string, tokens: long>"

PATCH_PIXELS = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 800


def escape(text: str) -> str:
    """Put a backslash into each control string, after its first character, and double backslashes."""
    return CONTROL.sub(lambda found: f"{found[0][0]}\\{found[0][1:]}", text)


def unescape(text: str) -> str:
    """Drop the backslash before each character that has one."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


class PartVisitor:
    """Flattens the parts of one turn; one method for each type of part."""

    def __init__(self) -> None:
        self.text: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        kind = (part["type"] or "text").lower()
        getattr(self, f"visit_{kind}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        sides = (max(1, math.ceil((part[side] or 0) / PATCH_PIXELS)) for side in ("width", "height"))
        self._attach("image", part, math.prod(sides))

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil((part["seconds"] or 0) * TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part["pages"] or 0) * TOKENS_PER_PAGE)

    def visit_other(self, part: dict) -> None:
        self._attach("attachment", part, 0)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.text.append(f"<|{kind}|>")
        self.attachments.append({"kind": kind, "ref": part["ref"], "tokens": tokens})


def _flattened(turns: DataFrame) -> DataFrame:
    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            visitors = []
            for parts in batch["parts"]:
                visitors.append(visitor := PartVisitor())
                for part in () if parts is None else parts:
                    visitor.visit(part)
            yield batch[["conv_id", "turn"]].assign(
                role=[escape(role or "") for role in batch["role"]],
                content=["".join(v.text) for v in visitors], attachments=[v.attachments for v in visitors])

    return map_with_ids(turns.select("conv_id", "turn", "role", F.col("parts").cast(f"array<{PART}>")), mapped,
                        f"conv_id long, turn long, role string, content string, attachments array<{ATTACHMENT}>", "conv_id", "turn")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``).

    Returns ``conv_id``, ``formatted``, ``attachments`` in the order of their placeholders, and
    ``loss``: the spans ``(begin, end)`` of ``formatted`` that a model is trained to write, in code
    points. Turns follow ``turn``, then role and content, so ties and repeated rows have one order;
    null turns come first. Null roles, texts and part lists count as empty. Parts of an unknown type
    keep a placeholder. Turns are flattened row by row; only the finished text is put together per
    conversation.
    """
    in_order = F.sort_array(F.collect_list(F.struct("turn", "role", "content", "attachments")))
    whole = _flattened(turns).groupBy("conv_id").agg(in_order.alias("turns"))

    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, spans = [], []
            for own in batch["turns"]:
                pieces, loss, at = [], [], 0
                for turn in own:
                    head = f"{TURN}{turn['role']}{TEXT}"
                    begin = at + len(head)
                    at = begin + len(turn["content"]) + len(END)
                    pieces += [head, turn["content"], END]
                    if turn["role"] == LOSS_ROLE:
                        loss.append({"begin": begin, "end": at - len(END)})
                texts.append("".join(pieces))
                spans.append(loss)
            yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": texts, "loss": spans, "attachments": [
                [attachment for turn in own for attachment in turn["attachments"]] for own in batch["turns"]]})

    return map_with_ids(
        whole, mapped, f"conv_id long, formatted string, loss array<struct<begin: long, end: long>>, attachments array<{ATTACHMENT}>", "conv_id")


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and the trained text of formatted conversations, unescaped.

    Returns ``conv_id``, ``turns`` (role and text of each), ``loss_text`` and ``formatted``.
    """
    turn = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.S)

    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "conv_id": batch["conv_id"],
                "turns": [[{"role": unescape(r), "text": unescape(t)} for r, t in turn.findall(text)] for text in batch["formatted"]],
                "loss_text": ["".join(unescape(text[span["begin"]:span["end"]]) for span in spans)
                              for text, spans in zip(batch["formatted"], batch["loss"])],
                "formatted": batch["formatted"]})

    return map_with_ids(formatted.select("conv_id", "formatted", "loss"), mapped,
                        "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted string", "conv_id")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts (``conv_id``, ``turn``, ``role``, ``text``) and digest what is read back.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text, each followed by a line
    break), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.
    """
    parts = turns.select("conv_id", "turn", "role", F.array(F.struct(
        F.lit("text").alias("type"), F.col("text").alias("text"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages"))).alias("parts"))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(parts)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(flat, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
