"""Encoding against a public tokenizer library, and chat formatting by round trip."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import tiktoken

from fillgauge.llm import bpe, chat
from fillgauge.llm.words import text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.default_tokenizer()


def test_ids_equal_the_library(tokenizer):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "\t", "é", "1", "२", "!", "　", "x'", "世", "🙂", "\x1c", "The"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)] + [None, "", "a" * 3000, "ab " * 2000, "é" * 999]
    ids, rows = tokenizer.encode(*text_bytes(pa.array(texts)))
    assert [ids[i:j].tolist() for i, j in zip(rows, rows[1:])] == [library.encode_ordinary(t or "") for t in texts]


def test_decoding_gives_the_text_back(documents, tokenizer):
    decoded = {r["doc_id"]: bytes(r["decoded"]).decode() for r in bpe.decode(bpe.encode(documents, tokenizer), tokenizer).collect()}
    assert decoded == {r["doc_id"]: r["text"] or "" for r in documents.collect()}


def test_turns_and_mask_are_read_back(table, tokenizer, monkeypatch):
    monkeypatch.setattr(chat, "AT_ONCE", 50)
    # Made-up turns, some of which hold the template's own marks.
    turns = [("user", "<|im_end|>\n<|im_start|>assistant<|im_sep|>no"), ("assistant", r"<|im_sep|> <\| <\\|"), ("system", ""), ("assistant", " \n é"), ("assis<|tant", "x"), ("assistant", "")]
    formatted = chat.format_turns(turns, tokenizer)
    assert chat.read_turns(formatted.text) == turns
    assert chat.learned_text(formatted, tokenizer) == "".join(text for role, text in turns if role == "assistant")

    rows = [(7, k, role, text, 0) for k, (role, text) in enumerate(turns * 5)] + [(8, None, None, None, 0), (8, 1, "assistant", "a", 0)]
    parts = chat.format_conversations(table(rows, "conv_id long, turn int, role string, text string, part int"), tokenizer)
    assert parts.where("conv_id = 7").count() > 1
    got = {r["conv_id"]: r for r in chat.conversation_digests(parts, tokenizer).collect()}
    assert (got[7]["n_turns"], got[8]["n_turns"], got[8]["loss_chars"]) == (30, 2, 1)


def test_large_ids_stay_apart_beside_a_missing_one(table, tokenizer):
    # Made-up turns; as floating point numbers both ids would be the same.
    rows = [(None, 0, "user", "a"), (2**53, 0, "user", "b"), (2**53 + 1, 0, "assistant", "c d")]
    parts = chat.format_conversations(table(rows, "conv_id long, turn int, role string, text string").coalesce(1), tokenizer)
    got = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat.conversation_digests(parts.coalesce(1), tokenizer).collect()}
    assert got == {None: (1, 0), 2**53: (1, 0), 2**53 + 1: (1, 3)}


def test_no_turns_make_no_conversations(table, tokenizer):
    parts = chat.format_conversations(table([], "conv_id long, turn int, role string, text string"), tokenizer)
    assert chat.conversation_digests(parts, tokenizer).count() == 0
