"""Spelling variants: words that one letter sets apart, found through k-d trees over letter counts.

A word's letters, counted, are a point.  One inserted, deleted or replaced
letter moves the point by at most two steps: one count may rise by one and one
may fall by one.  A k-d tree splits the words of one length by the count of a
letter, so a word only has to look across a split that such a step can cross.
Words of each length are searched for partners of the same length and one
letter longer; the order of their letters then decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.texts import stored

MIN_LETTERS = 5
MIN_COUNT = 3
#: How many times as frequent as a word its main form is at least.
MIN_RATIO = 2
#: Letters that the words of one shard have together, about; and words per shard that its tree is made from.
SHARD_LETTERS = 1 << 18
SAMPLE_PER_SHARD = 64
MAX_SHARDS = 1 << 14
#: Words compared with all others of their leaf.
_LEAF_WORDS = 128
#: Pairs of words, and letters of words, compared at a time.
_PAIRS_AT_ONCE, _LETTERS_AT_ONCE = 1 << 20, 1 << 22
#: Words that a task counts before it passes them on, and rows that go to Python at a time.
_WORDS_AT_ONCE = 1 << 18
#: Latin letters by their place in the alphabet of counts: a to z, then the accented ones.
_LETTER = np.zeros(256, np.int64)
_LETTER[97:123], _LETTER[192:256] = np.arange(26), np.arange(26, 90)
_LETTERS = 90

_runs = re.compile("[a-zÀ-ÿ]+").findall


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: the words of all texts with so many letters and occurrences at least.

    A word is a run of Latin letters (A to Z and U+00C0 to U+00FF), with A-Z in
    lower case.  Null and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            kept = {word: n for word, n in found.items() if len(word) >= min_letters}
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                found.update(_runs((text.as_py() or b"").lower().decode()))
                if len(found) > _WORDS_AT_ONCE:
                    yield counted()
        yield counted()

    parts = docs.select("text").mapInArrow(count, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Letters:
    """Words of Latin letters as arrays: how often each has each letter, and which letters it has an odd number of times."""

    def __init__(self, words: list[str]):
        self.words, self.sizes = words, np.fromiter(map(len, words), np.int64, len(words))
        self.counts = np.zeros((len(words), _LETTERS), np.int32)
        #: One edit changes at most two of these bits.
        self.parity = np.zeros(len(words), np.uint64)
        bit = np.arange(_LETTERS, dtype=np.uint64) % np.uint64(64)
        for at in range(0, len(words), 4096):
            some = slice(at, at + 4096)
            row = np.repeat(np.arange(len(words[some])), self.sizes[some])
            letter = _LETTER[np.frombuffer("".join(words[some]).encode("latin-1"), np.uint8)]
            made = np.bincount(row * _LETTERS + letter, minlength=len(words[some]) * _LETTERS).reshape(-1, _LETTERS)
            self.counts[some] = made
            self.parity[some] = np.bitwise_xor.reduce((made & 1).astype(np.uint64) << bit, axis=1)

    @cached_property
    def order(self) -> np.ndarray:
        """The letters in order, padded with zeros; for words of about the same length."""
        width = max(1, int(self.sizes.max(initial=0)))
        return np.array([w.encode("latin-1") for w in self.words], f"S{width}").view(np.uint8).reshape(-1, width)


def build_tree(counts: np.ndarray, shards: int, first: int = 0) -> list | int:
    """Tree over letter counts: ``[letter, most, those with at most so many, the rest]``, or a shard's number."""
    if shards < 2 or len(counts) < 2:
        return first
    most = np.minimum(np.median(counts, axis=0).astype(np.int64), counts.max(axis=0) - 1)
    share = np.abs((counts <= most).mean(axis=0) - 0.5)
    letter = int(share.argmin())
    if share[letter] == 0.5:
        return first
    low, half = counts[:, letter] <= most[letter], shards // 2
    return [letter, int(most[letter]), build_tree(counts[low], half, first), build_tree(counts[~low], shards - half, first + half)]


def route(
    tree: list | int, counts: np.ndarray, own: np.ndarray, guests: np.ndarray, up: np.ndarray, down: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each leaf concerned: its number, the places of its own words and those of its guests.

    A guest looks for partners whose counts differ from its own by one letter
    more, if ``up``, and one less, if ``down``.  Two own words on different
    sides of a split meet on the upper one, where the lower is a guest.
    """
    todo = [(tree, own, guests, up, down)]
    while todo:
        node, own, guests, up, down = todo.pop()
        if not len(own) + len(guests):
            continue
        if isinstance(node, int):
            yield node, own, guests
            continue
        letter, most, low, high = node
        mine, theirs = counts[own, letter], counts[guests, letter]
        border, below = own[mine == most], theirs <= most
        to_low, to_high = below | (down & (theirs == most + 1)), ~below | (up & (theirs == most))
        todo.append((low, own[mine <= most], guests[to_low], up[to_low], (down & below)[to_low]))
        no, yes = np.zeros(len(border), bool), np.ones(len(border), bool)
        above = np.concatenate([(up & ~below)[to_high], no]), np.concatenate([down[to_high], yes])
        todo.append((high, own[mine > most], np.concatenate([guests[to_high], border]), *above))


def _one_edit(words: Letters, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one edit turns each word ``a`` into ``b``, which is as long or one letter longer."""
    found, step = np.zeros(len(a), bool), max(1, _LETTERS_AT_ONCE // words.order.shape[1])
    for at in range(0, len(a), step):
        some = slice(at, at + step)
        x, y, size = words.order[a[some]], words.order[b[some]], words.sizes[a[some]]
        differ = x != y
        start = np.where(differ.any(axis=1), differ.argmax(axis=1), x.shape[1])
        # Behind the first difference, the rest must be equal: in place, or one letter on in the longer word.
        places = np.arange(x.shape[1])[None, :]
        replaced = ~(differ & (places > start[:, None])).any(axis=1)
        inserted = ~((x[:, :-1] != y[:, 1:]) & (places[:, :-1] >= start[:, None])).any(axis=1)
        longer = words.sizes[b[some]] > size
        found[some] = np.where(longer, inserted, replaced & (start < size))
    return found


def shard_pairs(words: Letters, own: np.ndarray, same: np.ndarray, longer: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that one edit sets apart: of ``own`` words with each other and with both kinds of guests."""
    guests = np.concatenate([same, longer])
    up = np.arange(len(guests)) < len(same)
    tree = build_tree(words.counts[own], -(-len(own) // _LEAF_WORDS))
    for _, mine, theirs in route(tree, words.counts, own, guests, up, np.ones(len(guests), bool)):
        others = np.concatenate([mine, theirs])
        step = max(1, _PAIRS_AT_ONCE // max(1, len(others)))
        for at in range(0, len(mine), step):
            near = np.bitwise_count(words.parity[mine[at : at + step], None] ^ words.parity[others]) <= 2
            a, b = np.nonzero(near)
            once = b > a + at
            a, b = mine[a[once] + at], others[b[once]]
            close = np.abs(words.counts[a] - words.counts[b]).sum(axis=1) <= 2
            a, b = a[close], b[close]
            right = _one_edit(words, a, b)
            yield a[right], b[right]


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(word, near, near_n)``: for each of ``words`` ``(word, n)`` those that one edit sets apart.

    Words must be distinct and of Latin letters.  Each length has its own
    shards; trees come from a bounded sample, while every word is placed and
    compared.
    """
    spark = words.sparkSession
    sized = words.select("word", "n", F.length("word").alias("size"))
    sizes = sized.groupBy("size").agg(F.count(F.lit(1)).alias("words"))
    large = sizes.where(F.col("words") * F.col("size") > SHARD_LETTERS).collect()
    shards = {r["size"]: min(MAX_SHARDS, -(-r.words * r["size"] // SHARD_LETTERS)) for r in large}
    trees: dict[int, list | int] = {}
    if large:
        share = F.create_map(*(F.lit(x) for r in large for x in (r["size"], SAMPLE_PER_SHARD * shards[r["size"]] / r.words)))
        drawn = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < F.try_element_at(share, F.col("size")) * (1 << 20)
        for size, some in sized.where(drawn).select("word", "size").toPandas().groupby("size")["word"]:
            trees[int(size)] = build_tree(Letters(sorted(some)).counts, shards[int(size)])
    held = spark.sparkContext.broadcast(trees)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = Letters(batch.column(0).to_pylist())
            none, no = np.arange(0), np.zeros(0, bool)
            for size in np.unique(known.sizes).tolist():
                at = np.flatnonzero(known.sizes == size)
                found = [(size, 0, shard, own, guests) for shard, own, guests in route(held.value.get(size, 0), known.counts, at, none, no, no)]
                if size > min_letters:
                    up, down = np.zeros(len(at), bool), np.ones(len(at), bool)
                    longer = route(held.value.get(size - 1, 0), known.counts, none, at, up, down)
                    found += [(size - 1, 2, shard, none, guests) for shard, _, guests in longer]
                for length, kind, shard, own, guests in found:
                    rows = np.concatenate([own, guests])
                    kinds = np.where(np.arange(len(rows)) < len(own), 0, max(kind, 1)).astype(np.int32)
                    picked = batch.take(pa.array(rows))
                    same = lambda value: pa.array(np.full(len(rows), value, np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [same(length), same(shard), pa.array(kinds), picked.column(0), picked.column(1)],
                        names=["length", "shard", "kind", "word", "n"],
                    )

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        kind, word, n = rows["kind"].to_numpy(), rows["word"].to_numpy(), rows["n"].to_numpy()
        own, same, longer = (np.flatnonzero(kind == k) for k in range(3))
        found = list(shard_pairs(Letters(word.tolist()), own, same, longer)) if len(own) else []
        a, b = (np.concatenate([x[k] for x in found] or [np.arange(0)]) for k in (0, 1))
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        return pd.DataFrame({"word": word[a], "near": word[b], "near_n": n[b]})

    placed = sized.select("word", "n").mapInArrow(place, "length int, shard int, kind int, word string, n bigint")
    return placed.groupBy("length", "shard").applyInPandas(pairs, "word string, near string, near_n bigint")


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` ``(word, form, ...)`` with ``root``: where following forms from a word ends; itself without a form.

    Forms may not lead round in a circle.
    """
    step = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = step.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = stored(step.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), "roots")
        if moved.where("beyond is not null").isEmpty():
            break
        step = moved.select("word", "root")
    return forms.join(step, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, min_ratio: float = MIN_RATIO
) -> DataFrame:
    """The words of all texts with their main forms: ``(word, form, root, n, n_near, form_n)``.

    ``n_near`` words are one edit away.  The most frequent of them is the
    word's ``form``, with ``form_n`` occurrences, if it is ``min_ratio`` times
    as frequent as the word (ties: the first by code point); else both are
    null.  ``root`` is the last form that a word's forms lead to.  Repeated
    rows count again.  See ``word_counts`` for what a word is.
    """
    words = stored(word_counts(docs, min_letters, min_count), "words")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words, min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("first"))
    chosen = words.join(near, "word", "left").withColumn("form_n", -F.col("first.order"))
    much = F.col("form_n") >= min_ratio * F.col("n")
    forms = stored(
        chosen.select(
            "word",
            F.when(much, F.col("first.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(much, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
