"""Finding passages of benchmark items in training texts, and removing them.

The normalised words of all items form one generalised suffix automaton: a
graph in which every path from the root spells a run of words of some item.
Each text streams through it once; the length of the longest match ending at
each word tells which words lie in a passage that is too long to be chance.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.texts import stored, text_function, with_fields
from clickpulse.session import work_dir

WINDOW_WORDS = 13
#: A text is contaminated from this share of hit words on: one in so many.
COVERAGE_ONE_IN = 20
#: Item words in one automaton; more items are matched in several passes.
WORDS_PER_AUTOMATON = 200_000
#: Item words in one piece of a long item, besides those that pieces share.
WORDS_PER_PIECE = 10_000

#: Runs of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Letters in lower case; every other ASCII character but digits parts words.
_PARTED = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters (in lower case), digits and non-ASCII characters."""
    return (text or b"").translate(_PARTED).split()


class SuffixAutomaton:
    """Generalised suffix automaton over the words of many items.

    State 0 is the root.  ``longest[s]`` is the length of the longest run of
    words that leads to state ``s``; shorter ones down to that of ``link[s]``
    lead there too.
    """

    def __init__(self, window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.words: set[bytes] = set()
        #: Items by state: of their windows, and by length of the short items that are one window.
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        self.least = window

    @classmethod
    def of(cls, items: list[tuple[str, list[bytes]]], window: int = WINDOW_WORDS) -> SuffixAutomaton:
        made = cls(window)
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            made.words.update(words)
            last = 0
            for word in words:
                last = made._extend(last, word)
        for name, words in items:
            made._mark(name, words)
        return made

    def _state(self, longest: int, link: int, after: dict[bytes, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of the longest run of ``state`` followed by ``word``, parted from longer ones."""
        target = self.next[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        part = self._state(self.longest[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.longest[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """For each place in ``words``: it, the state and the length of the longest match that ends there."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield at, state, length

    def _at(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a match at ``state``."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _mark(self, name: str, words: list[bytes]) -> None:
        for at, state, length in self.matches(words):
            if length >= self.window and at + 1 >= self.window:
                self.items.setdefault(self._at(state, self.window), set()).add(name)
        if len(words) < self.window:
            self.least = min(self.least, len(words))
            self.short.setdefault(state, {}).setdefault(len(words), set()).add(name)

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Ranges ``[first, after]`` of the words inside item windows, and the items whose windows occur."""
        ranges: list[list[int]] = []
        items: set[str] = set()
        known = list(map(self.words.__contains__, words))
        start, size = 0, len(words)
        while start < size:
            try:
                start = known.index(True, start)
            except ValueError:
                break
            try:
                end = known.index(False, start)
            except ValueError:
                end = size
            if end - start >= self.least:  # an unknown word ends every match, so a shorter run holds no window
                self._run(words[start:end], start, ranges, items)
            start = end
        return ranges, items

    def _run(self, words: list[bytes], start: int, ranges: list[list[int]], items: set[str]) -> None:
        for at, state, length in self.matches(words):
            if length < self.least:
                continue
            longest = 0
            if length >= self.window:
                items |= self.items[self._at(state, self.window)]
                longest = self.window
            while self.short and state:
                for size, names in self.short.get(state, {}).items():
                    if size <= length:
                        items |= names
                        longest = max(longest, size)
                state = self.link[state]
            if longest:
                first, after = start + at + 1 - longest, start + at + 1
                while ranges and ranges[-1][1] >= first:
                    first = min(first, ranges.pop()[0])
                ranges.append([first, after])


def _merged(ranges: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, after in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1][1] = max(after, out[-1][1])
        else:
            out.append([first, after])
    return out


def _without(text: bytes, ranges: list[list[int]]) -> bytes:
    """``text`` without the words in ``ranges`` and what stands between them."""
    spots = [m.span() for m in _WORD.finditer(text.lower())]
    kept, at = [], 0
    for first, after in ranges:
        kept.append(text[at : spots[first][0]])
        at = spots[after - 1][1]
    return b"".join([*kept, text[at:]])


def item_pieces(items: DataFrame, window: int) -> DataFrame:
    """``(item_id, text, n_words)`` of pieces of ``items`` that together have the same windows.

    Long items are cut so that no piece has many words; pieces overlap by one
    word less than a window.  Repeated items and those without words go.
    """
    text, words = F.col("text"), F.col("words")
    parted = items.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), F.lit(0)).alias("words"),
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)), F.lit(WORDS_PER_PIECE))
    pieces = parted.withColumn("start", F.explode(starts))
    pieces = pieces.withColumn("words", F.slice(words, F.col("start"), F.lit(WORDS_PER_PIECE + window - 1)))
    return pieces.select("item_id", F.array_join("words", " ").alias("text"), F.size("words").alias("n_words")).distinct()


def _judged(text: bytes | None, words: list[bytes], ranges: list[list[int]], names: set[str]) -> tuple:
    n_hit = sum(after - first for first, after in ranges)
    clean = _without(text, ranges) if n_hit else text
    contaminated = n_hit > 0 and COVERAGE_ONE_IN * n_hit >= len(words)
    return len(words), n_hit, sorted(names), contaminated, clean and clean.decode()


def match_items(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with what they share with the texts of ``items`` ``(item_id, text)``.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  ``window`` consecutive words of an item, or all words of a shorter
    one, are a window.  Adds ``n_words``; ``n_hit``, the words inside any
    occurrence of a window; ``items``, the ids (as text) of the items whose
    windows occur; ``contaminated``, whether hit words are at least one in
    20; and ``clean_text``, the text without its hit passages.  Null and
    empty texts have no words and aren't contaminated; items without words
    match nothing.  Repeated items count once.  Columns of the same names are
    replaced.

    Items that are too many for one automaton are matched block by block.
    Each block reads the texts once and writes only the places of its
    passages, by a digest of the text.
    """
    spark = docs.sparkSession
    pieces = stored(item_pieces(items, window), "item-pieces")
    blocks = max(1, -(-(pieces.agg(F.sum("n_words")).first()[0] or 0) // WORDS_PER_AUTOMATON))

    def automaton_of(block: int) -> Broadcast:
        rows = pieces.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        return spark.sparkContext.broadcast(
            vars(SuffixAutomaton.of([(r["item_id"], words_of(r["text"].encode())) for r in rows], window))
        )

    def finder(states: Broadcast) -> Callable[[list[bytes]], tuple[list[list[int]], set[str]]]:
        sent = SuffixAutomaton(window)
        vars(sent).update(states.value)
        return sent.hits

    fields = "n_words bigint, n_hit bigint, items array<string>, contaminated boolean, clean_text string"
    names = ["n_words", "n_hit", "items", "contaminated", "clean_text"]
    if blocks == 1:
        states = automaton_of(0)

        def match_and_judge():
            find = finder(states)

            def judge(text: bytes | None) -> tuple:
                words = words_of(text)
                return _judged(text, words, *find(words))

            return judge

        return with_fields(docs, text_function(fields, match_and_judge)("text"), names)

    digest, path = F.sha2(F.col("text").cast("binary"), 256), work_dir(spark, "passages")
    for block in range(blocks):
        states = automaton_of(block)

        def match(states=states):
            find = finder(states)
            return lambda text: find(words_of(text))

        found = text_function("ranges array<array<bigint>>, items array<string>", match)
        hits = docs.select("text", found("text").alias("found")).where(F.size("found.ranges") > 0)
        hits.select(digest.alias("digest"), "found").write.parquet(f"{path}/block={block}")
        states.destroy()
    # Copies of a text have the same passages, so one of them counts for each block.
    once = spark.read.schema("digest string, found struct<ranges: array<array<bigint>>, items: array<string>>, block int")
    once = once.parquet(path).groupBy("digest", "block").agg(F.first("found").alias("found"))
    passages = "_passages".ljust(1 + max(map(len, docs.columns)), "_")  # longer than any column of docs
    known = once.groupBy("digest").agg(F.collect_list("found").alias(passages))

    def judge_only():
        def judge(text: bytes | None, found: list[dict] | None) -> tuple:
            ranges = _merged([r for f in found or () for r in f["ranges"]])
            return _judged(text, words_of(text), ranges, {name for f in found or () for name in f["items"]})

        return judge

    joined = docs.join(known, digest == known["digest"], "left").drop(known["digest"])
    return with_fields(joined, text_function(fields, judge_only)("text", passages), names).drop(passages)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without those of which at least one word in 20 lies in a passage of ``items``.

    Other documents stay as they are, short quotations included.
    """
    found = match_items(docs.select("text", F.struct("*").alias("_row")), items, window)
    return found.where("not contaminated").select("_row.*")
