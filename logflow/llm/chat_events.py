"""Rebuild conversations from their event logs and format them for training.

A chat service logs what happens, not what is left in the end: a message starts,
text streams in as deltas, an answer is generated anew, a user edits. Logs are
partitioned by conversation, sorted by sequence and folded into final messages,
which are then rendered with a template.

Events: ``start`` (role), ``delta`` (text to append), ``regenerate`` (drop the
text so far), ``edit`` (replace the text so far).

The template marks turns with control strings. Where a text holds one itself, a
backslash is put inside, and reading takes it out again, so every text comes
back exactly. The loss mask is a list of character ranges over the output that
holds each assistant text and nothing else.

Defined results: null texts and roles count as empty; an event delivered twice
counts once; different events with the same
sequence number are taken in the order of their kind and text; a message
without a start has an empty role; other columns are ignored. A conversation is
one training sequence and therefore one row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKS = re.compile(r"<\|(?:turn|text|end)\|>")
LEARNT_ROLE = "assistant"


def escape(text: str) -> str:
    """``<|`` never occurs in the result: one more backslash stands between the two."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(messages: Iterable[tuple[str, str]]) -> tuple[str, list[int]]:
    """The formatted conversation and its loss mask: start, end, start, end and so on."""
    parts, mask, at = [], [], 0
    for role, text in messages:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == LEARNT_ROLE:
            mask += [at + len(head), at + len(head) + len(body)]
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The messages of a formatted conversation."""
    parts = MARKS.split(formatted)
    return [(unescape(role), unescape(text)) for role, text in zip(parts[1::3], parts[2::3])]


def learnt_text(formatted: str, mask: list[int]) -> str:
    """All text under the loss mask."""
    return "".join(unescape(formatted[start:end]) for start, end in zip(mask[::2], mask[1::2]))


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text``: what each message of a log says in the end."""
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_set(event)).alias("log"),
        F.max(F.when(F.col("kind").isin("edit", "regenerate"), event)).alias("reset"),
        F.max(F.when(F.col("kind") == "start", F.col("role"))).alias("role"),
    )
    lasting = F.filter("log", lambda e: (F.col("reset").isNull() | (e >= F.col("reset"))) & e["kind"].isin("delta", "edit"))
    text = F.array_join(F.transform(lasting, lambda e: e["text"]), "")
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def _rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(i, *render(zip(roles, texts))) for i, roles, texts in zip(batch["conv_id"], batch["roles"], batch["texts"])]
        yield pd.DataFrame(rows, columns=["conv_id", "formatted", "mask"])


def formatted_conversations(events: DataFrame) -> DataFrame:
    """``conv_id, formatted, mask`` for every conversation of an event log."""
    messages = (
        final_messages(events)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("message", "role", "text"))).alias("turns"))
        .select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    )
    return messages.mapInPandas(_rendered, "conv_id long, formatted string, mask array<long>")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv_id, formatted, mask in zip(batch["conv_id"], batch["formatted"], batch["mask"]):
            turns, learnt = read_turns(formatted), learnt_text(formatted, mask)
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((conv_id, len(turns), _sha256(said), len(learnt), _sha256(learnt), len(formatted)))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(events: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation, as read back from its formatted text."""
    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted_conversations(events).mapInPandas(_digests, columns)
