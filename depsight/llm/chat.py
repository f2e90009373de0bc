"""Conversations as training text: rendered with a template, control strings escaped, loss mask kept."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from depsight.llm.chat_template import compile_template

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that steer a model and so may not come out of a turn's own text.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TEMPLATE = ("{% for message in messages %}" + START + "{{ message.role | escape }}" + MIDDLE
            + "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
            + "{% else %}{{ message.text | escape }}{% endif %}" + END + "\n{% endfor %}")
MARK = "␛"
RENDERED = "conv_id string, piece long, text string, trained array<struct<start: long, stop: long>>"
#: A conversation's text is cut, between parts, into pieces of about this many characters.
PIECE_CHARS = 1_000_000
DIGESTS = ("conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")

_STEER = re.compile(f"{MARK}+|" + "|".join(map(re.escape, CONTROL)))
_MARKS = re.compile(f"{MARK}+")


def escape(text: str) -> str:
    """Break control strings with a mark after their first character; marks of the text itself are doubled."""
    return _STEER.sub(lambda m: m[0] * 2 if m[0][0] == MARK else m[0][0] + MARK + m[0][1:], text)


def unescape(text: str) -> str:
    return _MARKS.sub(lambda m: m[0][:len(m[0]) // 2], text)


def _by_conversation(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, Iterator[tuple]]]:
    """(conv_id, its rows) from batches in order; rows are read on as they are asked for."""
    return groupby((row for batch in batches for row in batch.itertuples(index=False, name=None)), itemgetter(0))


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Conversations whole in a partition, each in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, piece, text, trained): the training text of every conversation.

    Rows are turns (conv_id, turn, role, text), taken by turn, then role and
    text where turns repeat; a null role or text is empty and a null conv_id is
    one conversation. ``trained`` lists the spans of ``text`` under the loss.
    Turns stream through the template, so a conversation of any length takes
    little memory; only one over ``PIECE_CHARS`` has more than one piece.
    """
    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, out, held = compile_template(template, {"escape": escape}), [], 0
        for conv, rows in _by_conversation(batches):
            messages = ({"role": role or "", "text": text or ""} for _, role, text in rows)
            piece, parts, spans, size = 0, [], [], 0
            for text, trained in run({"messages": messages}):
                if trained and text:
                    spans.append((size, size + len(text)))
                parts.append(text)
                size += len(text)
                if size >= PIECE_CHARS:
                    yield pd.DataFrame([*out, (conv, piece, "".join(parts), spans)], columns=["conv_id", "piece", "text", "trained"])
                    piece, parts, spans, size, out, held = piece + 1, [], [], 0, [], 0
            if parts or not piece:
                out.append((conv, piece, "".join(parts), spans))
                held += size
            if held >= PIECE_CHARS:
                yield pd.DataFrame(out, columns=["conv_id", "piece", "text", "trained"])
                out, held = [], 0
        if out:
            yield pd.DataFrame(out, columns=["conv_id", "piece", "text", "trained"])

    turns = conversations.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", "role", "text")
    return _in_order(turns, "turn", "role", "text").select("conv_id", "role", "text").mapInPandas(render, RENDERED)


def read_back(rendered: DataFrame) -> DataFrame:
    """What a trainer gets from rendered conversations: turns, text under the loss and sizes.

    One row per conversation: conv_id, n_turns, turns_sha256 (over role, line
    feed, text, line feed of every turn), loss_chars and loss_sha256 (all text
    under the loss mask, control strings restored) and formatted_chars.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, names = [], [column.split()[0] for column in DIGESTS.split(", ")]
        for conv, rows in _by_conversation(batches):
            turns, loss, n, trained_chars, chars, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
            for _, text, trained in rows:
                for span in trained:
                    plain = unescape(text[span["start"]:span["stop"]])
                    trained_chars += len(plain)
                    loss.update(plain.encode("utf-8", "surrogatepass"))
                chars += len(text)
                *whole, rest = (rest + text).split(END + "\n")
                for turn in whole:
                    role, _, said = turn.removeprefix(START).partition(MIDDLE)
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode("utf-8", "surrogatepass"))
                    n += 1
            out.append((conv, n, turns.hexdigest(), trained_chars, loss.hexdigest(), chars))
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=names)
                out = []
        if out:
            yield pd.DataFrame(out, columns=names)

    found = _in_order(rendered, "piece").select("conv_id", "text", "trained").mapInPandas(parse, DIGESTS)
    return found.withColumn("conv_id", F.col("conv_id").cast("long"))
