"""Conversations as training text, with a loss mask over the tokens of chosen roles."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A turn is TURN role TEXT text END.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that a tokenizer may take for control tokens.  None holds its first character twice.
CONTROL = (TURN, TEXT, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

# A control string with any number of backslashes after its first character.
_GUARDED = re.compile("|".join(rf"(?:{re.escape(c[0])}\\*{re.escape(c[1:])})" for c in CONTROL))
_TURN = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.S)


def escape(text: str) -> str:
    """``text`` without control strings: each gets one more backslash after its first character."""
    return _GUARDED.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``, for any text it made."""
    return _GUARDED.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def render(turns: Sequence[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """A whole conversation and where in it each turn's text lies; null role or text is empty."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role or '')}{TEXT}", escape(text or "")
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(rendered: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(rendered)]


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens overlap one of the spans; tokens and spans are sorted, so two binary searches per span find them."""
    mask = np.zeros(len(starts), bool)
    for low, high in zip(np.searchsorted(ends, spans[:, 0], "right"), np.searchsorted(starts, spans[:, 1], "left")):
        mask[low:high] = True
    return mask


def masked_spans(starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[list[int]]:
    """Character ranges that unbroken runs of masked tokens cover."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
    return [[int(starts[a]), int(ends[b - 1])] for a, b in zip(edges[::2], edges[1::2])]


@cache
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    # Markers are tokens of their own, so no token spans a marker and a text.
    tokenizer.add_special_tokens([AddedToken(t, special=True, normalized=False) for t in (TURN, TEXT, END)])
    return tokenizer


def format_conversations(df: DataFrame, tokenizer: str, loss_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """Render and encode conversations ``(conv_id, turn, role, text)``, one training example per row.

    Returns ``(conv_id, text, ids, loss, loss_spans)``: the rendered text, its
    token ids, whether each token is trained on, and the character ranges under
    that mask.  Turns are ordered by ``turn``, then role and text where turns
    tie; repeated rows are repeated turns, null roles and texts are empty.
    Other columns are ignored.  A conversation is one example and so is held
    by one task; no rows give no rows.
    """
    roles = set(loss_roles)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                some = batch.slice(first, 200)
                turns = [[(t["role"], t["text"]) for t in c] for c in some.column(1).to_pylist()]
                rendered = [render(t) for t in turns]
                rows = []
                for (text, spans), told, found in zip(rendered, turns, encoder.encode_batch([r[0] for r in rendered], add_special_tokens=False)):
                    at = np.array(found.offsets, np.int64).reshape(-1, 2)
                    wanted = np.array([s for s, (role, _) in zip(spans, told) if role in roles and s[1] > s[0]], np.int64).reshape(-1, 2)
                    mask = loss_mask(at[:, 0], at[:, 1], wanted)
                    rows.append((text, found.ids, mask.tolist(), masked_spans(at[:, 0], at[:, 1], mask)))
                texts, ids, masks, under = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    some.column(0), pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())),
                    pa.array(masks, pa.list_(pa.bool_())), pa.array(under, pa.list_(pa.list_(pa.int32()))),
                ], names=["conv_id", "text", "ids", "loss", "loss_spans"])

    told = df.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    return told.mapInArrow(encode, "conv_id bigint, text string, ids array<int>, loss array<boolean>, loss_spans array<array<int>>")
