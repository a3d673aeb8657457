"""Token encoders and the packing of examples into sequences."""

from __future__ import annotations

import json
import os
import random
import sys
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from clickpulse.llm import encoders, packing
from clickpulse.llm.packing import Limits
from tests.llm import brute

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_encoders_give_the_ids_of_the_tokenizers_library(name):
    path = tokenizer_file(name)
    tokenizer, chosen = Tokenizer.from_file(path), random.Random(3)
    parts = [*"aZsStİéØǅ'’.,!<|>12 \t\n\u0301ßÉΣ中½…_\x1c\x0b\x00Ⱥ", "<|endoftext|>", "don't", "'LL", "long" * 40]
    parts += map(chr, range(33, 0x250))
    texts = ["".join(chosen.choices(parts, k=chosen.randint(0, 9))) for _ in range(9000)] + [" " * 20_000 + "x"]
    found = encoders.text_encoder(path)([text.encode() for text in texts])
    for text, ids, want in zip(texts, found, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids, repr(text)


def test_words_take_few_steps_each(monkeypatch):
    """Also once words are forgotten, the ids stay the same."""
    path, steps = tokenizer_file("word_bpe_49k.json"), 0

    def count(frame, event, function):
        nonlocal steps
        steps += event in ("call", "c_call")

    texts = [" ".join(f"w{k}rd" for k in range(first, first + 5000)).encode() for first in range(0, 20_000, 2500)]
    encode = encoders.text_encoder.__wrapped__(path)
    sys.setprofile(count)
    try:
        found = encode(texts)
    finally:
        sys.setprofile(None)
    assert steps < 3 * 22_500
    monkeypatch.setattr(encoders, "_KEPT_WORDS", 6000)
    assert [encode([text])[0] for text in texts] == found


@pytest.mark.parametrize("name", FILES)
def test_vocabulary_entries_encode_to_themselves(name):
    """Merging by joined bytes gives the same ids as merging by pairs only then."""
    model = json.loads(Tokenizer.from_file(tokenizer_file(name)).to_str())["model"]
    merges, end = [tuple(pair) for pair in model["merges"]], model["end_of_word_suffix"] or "\0"
    inner, last = models.BPE(model["vocab"], merges), models.BPE(model["vocab"], merges, end_of_word_suffix=end)
    for token in map("".join, merges):
        found = last.tokenize(token.removesuffix(end)) if token.endswith(end) else inner.tokenize(token)
        assert [t.value for t in found] == [token]


@pytest.mark.parametrize("limits", [Limits(), Limits(64, 4, 30), Limits(100, 1, 100)])
@pytest.mark.parametrize("most", [1, 3, 90, 9000])
def test_every_token_lies_in_one_sequence_within_all_limits(limits, most):
    drawn = random.Random(most)
    sizes = [drawn.randint(0, most) for _ in range(400)]
    prompts = [drawn.randint(0, size) if drawn.random() < 0.5 else 0 for size in sizes]
    covered, padding = [[] for _ in sizes], 0
    for sequence in packing.pack(sizes, prompts, limits):
        total = sum(piece.length for piece in sequence)
        trained = sum(max(0, p.start + p.length - max(p.start, prompts[p.example])) for p in sequence)
        assert total <= limits.tokens and len(sequence) <= limits.segments and trained <= limits.trained
        assert total == limits.tokens or total.bit_count() == 1
        for piece in sequence:
            covered[piece.example] += range(piece.start, piece.start + piece.length)
    assert [sorted(x) for x in covered] == [list(range(size)) for size in sizes]


def test_examples_that_fit_stay_whole_and_sequences_full():
    drawn = random.Random(5)
    sizes = [drawn.randint(1, 900) for _ in range(3000)]
    sequences = list(packing.pack(sizes, [0] * len(sizes)))
    assert sum(map(len, sequences)) < 1.3 * len(sizes)
    assert sum(sum(p.length for p in s) == 2048 for s in sequences) > 0.99 * len(sequences) - 11


def test_packed_texts_hold_every_document(spark):
    name = "byte_bpe_50k.json"
    texts = [None, "", "a short text", "many words of one text " * 900, "same", "same", *(f"text number {k}" for k in range(50))]
    rows = [(None if k == 4 else k, text, "mine") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, tokens string").repartition(3)
    found = packing.pack_texts(docs, tokenizer_file(name)).collect()
    places: dict[int, list] = {}
    for r in found:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)]).tolist()]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
    for doc_id, text, _ in rows:
        pieces = sorted((r.start, bytes(r.tokens), r.doc_tokens) for r in found if r.doc_id == doc_id)
        want = brute.token_ids(text, name)
        assert np.frombuffer(b"".join(p[1] for p in pieces), "<u4").tolist() == want and pieces[0][2] == len(want)
    assert packing.pack_texts(docs.limit(0), tokenizer_file(name)).count() == 0


def test_prompts_come_first(spark):
    # A made-up instruction and its answer.
    docs = spark.createDataFrame([(1, " four", "two and two?")], "doc_id bigint, text string, ask string")
    row = packing.pack_texts(docs, tokenizer_file("byte_bpe_50k.json"), prompt="ask").collect()
    tokens = b"".join(bytes(r.tokens) for r in sorted(row, key=lambda r: r.start))
    want = brute.token_ids("two and two?", "byte_bpe_50k.json")[:-1] + brute.token_ids(" four", "byte_bpe_50k.json")
    assert zlib.crc32(tokens) == zlib.crc32(np.array(want, "<u4").tobytes())
