"""Conversations as training text, with the spans of the assistant's words."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escaped(text: str) -> str:
    r"""``text`` without the template's control strings: ``<|`` gets a backslash, ``<\|`` one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def chat_markup(turns: list[Turn]) -> str:
    """The default template: every turn between start and end marks, after its role."""
    line = lambda role: escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return "".join(f"<|im_start|>{line(role)}\n{escaped(text)}<|im_end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``chat_markup`` rendered."""
    role = lambda r: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(r), flags=re.S)
    return [(role(r), unescaped(t)) for r, t in _TURN.findall(formatted)]


def located(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int, int]], bool]:
    """The rendered conversation, (turn, start, end) of each turn's text, and whether the
    template rewrites history.

    The template is a black box. Each prefix of the turns is rendered: if it goes on where
    the one before ended, the new part is the turn's. Two renderings that differ only in a
    one-character text show what surrounds the text. A template that changes earlier turns has no
    fixed spans, so none are returned for it."""
    before, spans = template([]), []
    for i, (role, text) in enumerate(turns):
        now = template(turns[:i + 1])
        if not now.startswith(before):
            return template(turns), [], True
        one, other = (template([*turns[:i], (role, mark)]) for mark in "")
        start = len(os.path.commonprefix([one, other]))
        end = len(now) - (len(one) - start - 1)
        if start < len(before) or now[:start] != one[:start] or now[end:] != one[start + 1:]:
            return template(turns), [], True
        spans.append((i, start, end))
        before = now
    return before, spans, False


def formatted(conversations: DataFrame, template: Template = chat_markup, learned: str = "assistant") -> DataFrame:
    """One row per conv_id: text, loss (start and end of each span to learn, in characters)
    and rewritten (whether the template changes earlier turns, so that loss is empty).

    Takes conv_id, turn, role and text. Turns are ordered by turn, then role and text, nulls
    first; repeated rows are turns of their own; null roles and texts are empty. Other columns are ignored."""
    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, turns in zip(batch.conv_id, batch.turns):
                turns = [(t["role"] or "", t["text"] or "") for t in turns]
                text, spans, rewritten = located(turns, template)
                loss = [{"start": a, "end": b} for i, a, b in spans if turns[i][0] == learned]
                rows.append((conv, text, loss, rewritten))
            yield pd.DataFrame(rows, columns=["conv_id", "text", "loss", "rewritten"])

    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return turns.mapInPandas(render, "conv_id long, text string, loss array<struct<start:int,end:int>>, rewritten boolean")


def digests(chats: DataFrame) -> DataFrame:
    """What ``formatted`` wrote in the default template, read back: number and hash of the turns,
    length and hash of all text under the loss spans, length of the whole."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, text, loss in zip(batch.conv_id, batch.text, batch.loss):
                turns = read_turns(text)
                learned = "".join(unescaped(text[s["start"]:s["end"]]) for s in loss)
                rows.append((conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chats.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
