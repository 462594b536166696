"""Formats conversations for training and masks what the model is to learn.

A turn is written as

    <|im_start|>role<|im_sep|>text<|im_end|>\\n

Texts and roles may contain these marks: every ``<|`` in them, with any
backslashes between its two characters, gets one more backslash there, which
reading takes out again.

The marks are tokens of their own, so no other token crosses them.  The spans
of assistant texts and the spans of tokens are both sorted, and a binary search
finds the tokens of each span.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgauge.llm.bpe import Tokenizer

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
MARKS = (START, MIDDLE, END)
TURN_END = END + "\n"
LEARNED_ROLE = "assistant"
#: Characters of a conversation that are encoded at once; longer ones are cut between turns.
AT_ONCE = 1 << 18


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Formatted(NamedTuple):
    text: str
    ids: np.ndarray
    """Token ids; the marks follow the vocabulary's own."""
    learned: np.ndarray
    """For each token whether it belongs to an assistant text."""
    spans: np.ndarray
    """First and last token, end exclusive, of each assistant text."""


def format_turns(turns: list[tuple[str, str]], tokenizer: Tokenizer) -> Formatted:
    """Renders (role, text) pairs, encodes all of it once and marks the tokens to learn."""
    pieces, marks, spans, at = [], [], [], 0
    for role, text in turns:
        head, body = escaped(role).encode(), escaped(text).encode()
        for k, part in enumerate((START.encode(), head, MIDDLE.encode(), body, END.encode(), b"\n")):
            if k % 2 == 0:
                marks.append((at, k // 2))
            elif k == 3 and role == LEARNED_ROLE:
                spans.append((at, at + len(part)))
            pieces.append(part)
            at += len(part)
    raw = b"".join(pieces)
    data = np.frombuffer(raw, np.uint8)
    # What lies between marks is encoded as texts of their own.
    sizes = [len(m.encode()) for m in MARKS]
    plain = np.ones(len(data), bool)
    rows, gone = [0], 0
    for start, k in marks:
        plain[start : start + sizes[k]] = False
        rows.append(start - gone)
        gone += sizes[k]
    rows.append(len(data) - gone)
    ids, firsts = tokenizer.encode(data[plain], np.array(rows))
    firsts[-1] = len(ids)
    own = len(tokenizer.lengths)
    ids = np.insert(ids.astype(np.int64), firsts[1:-1], [own + k for _, k in marks])
    starts = np.concatenate([[0], np.cumsum(np.concatenate([tokenizer.lengths, sizes])[ids])])
    bounds = np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2))
    steps = np.zeros(len(ids) + 1, np.int64)
    np.add.at(steps, bounds[:, 0], 1)
    np.add.at(steps, bounds[:, 1], -1)
    return Formatted(raw.decode(), ids, np.cumsum(steps[:-1]) > 0, bounds)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    turns = []
    for turn in text.split(START)[1:]:
        role, _, body = turn.removesuffix(TURN_END).partition(MIDDLE)
        turns.append((unescaped(role), unescaped(body)))
    return turns


def learned_text(formatted: Formatted, tokenizer: Tokenizer) -> str:
    """All text under the mask, without escapes."""
    texts = []
    for first, last in formatted.spans.tolist():
        ids = formatted.ids[first:last]
        ids = ids[formatted.learned[first:last]]
        texts.append(unescaped(tokenizer.decode(ids, tokenizer.starts(ids)).decode()))
    return "".join(texts)


def _batch(rows: list, names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)


def format_conversations(conversations: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Conversations as formatted text with token ids and a mask, in parts.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored.  Turns follow ``turn`` (null first), and equal ones role and text;
    repeated rows are turns of their own.  A null role or text is empty.  A
    conversation of over ``AT_ONCE`` characters has several parts, cut between
    turns, so one of any length needs little memory.  Columns: conv_id, part,
    formatted, ids, learned (a flag per id), spans (first and end id of every
    assistant text).
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, turns, size, part, current = [], [], 0, 0, None

        def close() -> None:
            done = format_turns(turns, tokenizer)
            out.append((current, part, done.text, done.ids.astype(np.int32), done.learned, done.spans.ravel().astype(np.int32)))

        for batch in batches:
            types[0] = batch.column("conv_id").type
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if turns and (conv_id != current or size > AT_ONCE):
                    close()
                    part, turns, size = (part + 1 if conv_id == current else 0), [], 0
                current = conv_id
                turns.append((role or "", text or ""))
                size += len(text or "")
            if len(out) >= 64 or sum(len(row[2]) for row in out) > AT_ONCE:
                yield _batch(out, names, types)
                out.clear()
        if turns:
            close()
        if out:
            yield _batch(out, names, types)

    names = ["conv_id", "part", "formatted", "ids", "learned", "spans"]
    types = [None, pa.int32(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.list_(pa.int32())]
    return (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(formatted, f"conv_id {kind}, part int, formatted string, ids array<int>, learned array<boolean>, spans array<int>")
    )


def conversation_digests(formatted: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """What formatted conversations hold, read back from their text and their masked tokens.

    The parts of a conversation have to follow each other, as
    ``format_conversations`` returns them.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = None
        for batch in batches:
            types[0] = batch.column("conv_id").type
            out = []
            for conv_id, part, text, *lists in zip(*(batch.column(c) for c in ("conv_id", "part", "formatted", "ids", "learned", "spans"))):
                if part.as_py() == 0:
                    if row:
                        out.append(row)
                    row = [conv_id.as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = text.as_py()
                ids, mask, spans = (x.values.to_numpy(zero_copy_only=False) for x in lists)
                turns = read_turns(text)
                learned = learned_text(Formatted(text, ids, mask, spans.reshape(-1, 2)), tokenizer)
                row[1] += len(turns)
                row[2].update("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                row[3] += len(learned)
                row[4].update(learned.encode())
                row[5] += len(text)
            yield finished(out)
        if row:
            yield finished([row])

    def finished(rows: list[list]) -> pa.RecordBatch:
        return _batch([[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows], names, types)

    return formatted.mapInArrow(digested, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
