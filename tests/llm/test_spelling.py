"""Spelling variants on small texts, against comparing every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from clickpulse.llm import spelling
from tests.llm import brute


def texts(seed: int = 4, n: int = 300) -> list[str | None]:
    """Made-up words with deliberate typing errors, some very frequent, very long or accented."""
    drawn = random.Random(seed)
    words = ["".join(drawn.choices("abcdeéÉñ", k=drawn.randint(3, 9))) for _ in range(60)] + ["x" * 3000, "x" * 3001, "xyz" * 500]
    out: list[str | None] = [None, "", "12 !"]
    for _ in range(n):
        some = drawn.choices(words, [1 / (k + 1) for k in range(len(words))], k=30)
        for k in range(0, 30, 3):
            at = drawn.randrange(len(some[k]))
            some[k] = some[k][:at] + drawn.choice(["", "a", "e" + some[k][at]]) + some[k][at + 1 :]
        out.append(drawn.choice([" ", ", ", "1", "\n", "中"]).join(some))
    return out


def counted(rows: list[str | None]) -> dict[str, int]:
    found = Counter(w.translate(brute.UPPER) for text in rows for w in re.findall(r"[A-Za-z\u00C0-\u00FF]+", text or ""))
    return {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}


@pytest.mark.parametrize("shard_letters", [spelling.SHARD_LETTERS, 300])
def test_variants_of_every_word(spark, monkeypatch, shard_letters):
    monkeypatch.setattr(spelling, "SHARD_LETTERS", shard_letters)
    monkeypatch.setattr(spelling, "_LEAF_WORDS", 8 if shard_letters == 300 else 128)
    docs = spark.createDataFrame([(text, "mine") for text in texts()], "text string, word string").repartition(4)
    found = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    want = brute.near_words(counted(texts()))
    assert len(want) > 200 and sum(form is not None for _, form, *_ in want) > 50
    assert len(found) == len(want) and set(found) == want


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0


def test_trees_find_every_pair_once():
    drawn = random.Random(7)
    words = sorted({"".join(drawn.choices("abcdefgh", k=drawn.choice([6, 6, 7]))) for _ in range(3000)})
    known = spelling.Letters(words)
    own, longer = np.flatnonzero(known.sizes == 6), np.flatnonzero(known.sizes == 7)
    pairs = [(int(x), int(y)) for a, b in spelling.shard_pairs(known, own, np.arange(0), longer) for x, y in zip(a, b)]
    found = {(words[a], words[b]) for a, b in pairs}
    assert len(pairs) == len(found) > 300
    patterns: dict[str, list[str]] = {}
    for word in words:
        for k in range(len(word)):
            patterns.setdefault(word[:k] + "?" + word[k + 1 :], []).append(word)
    same = {frozenset((a, b)) for some in patterns.values() for a in some for b in some if a != b and len(a) == 6}
    inserted = {frozenset((w[:k] + w[k + 1 :], w)) for w in words if len(w) == 7 for k in range(7)}
    want = same | {p for p in inserted if len(p) == 2 and p <= set(words)}
    assert {frozenset(p) for p in found} == want
