"""Finding and redacting personal data: strict patterns, and boosted trees for what they miss.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  Loose generators propose further, overlapping spans; gradient
boosted trees judge each by its format and surroundings, and thresholds set
on held-out documents decide which are redacted too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.texts import text_function, with_fields

KINDS = ("email", "ip", "card", "phone")
#: Share of right redactions that the thresholds must reach on held-out documents.
PRECISION = 0.99

# Each pattern starts where a run of its characters starts: a later start in a run can't match if the first doesn't.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_NEXT = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_ADDRESS_LIKE = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?(?:@|[\[(]at[\])]) ?[\w-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,63}){0,8}")
_NUMBER_LIKE = re.compile(r"(?<![0-9])[+(]{0,2}[0-9](?:[ ().\-/]{0,2}[0-9]){6,39}(?![0-9])")

Span = tuple[int, str, int]


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[re.Match]:
    at = 0
    while text.find("@", at) >= 0 and (found := _EMAIL.match(text, at) or _EMAIL_NEXT.search(text, at)):
        yield found
        at = found.end()


def strict_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of all strict matches, by start and then kind.

    Per kind, matches are leftmost and don't overlap; one that fails its check
    is dropped and not tried at another length.
    """
    found = [(m.start(), 0, m.end()) for m in _emails(text)] if "@" in text else []
    if _DIGITS.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_DIGITS.findall(m[0])) <= 15]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def loose_spans(text: str) -> list[tuple[int, int]]:
    """Spans that might be personal data: address-like and number-like runs, and the latter's parts between blanks."""
    found = set()
    if "@" in text or "at)" in text or "at]" in text:
        found.update(m.span() for m in _ADDRESS_LIKE.finditer(text))
    for m in _NUMBER_LIKE.finditer(text) if _DIGITS.search(text) else ():
        found.add(m.span())
        found.update((m.start() + p.start(), m.start() + p.end()) for p in re.finditer(r"[^ ]{7,}", m[0]))
    return sorted(found)


class Covered:
    """Answers whether a stretch of text overlaps one of many spans, in time that grows with their logarithm."""

    def __init__(self, spans: list[Span] = ()):
        self.starts = sorted(start for start, _, _ in spans)
        self.ends = list(accumulate((end for _, _, end in sorted(spans)), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start

    def add(self, start: int, end: int) -> None:
        """Add a span that overlaps none so far."""
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


#: Numbers from 16 on keep their three highest bits, so that spans have few different forms; 255 and 256 stay apart.
_ROUNDED = [v >> (bits := max(0, v.bit_length() - 3)) << bits if v > 16 else v for v in range(10_000)]


def features(span: str, before: str, after: str) -> list[int]:
    """Format of a span, and the characters around it, in rounded numbers."""
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    sizes = [len(g) for g in groups] or [0]
    count = [span.count(c) for c in " .-("]
    exact = [
        len(span), len(digits), len(groups), max(sizes), min(sizes), sizes[-1], *count,
        "@" in span or "at" in span, sum(map(str.isalpha, span)), max((int(g[-4:]) for g in groups), default=0),
        bool(digits) and _luhn(digits), before[-1:].isalnum(), after[:1].isalnum(),
        before[-2:-1] in ":=#", len(_DIGITS.findall(before + after)),
    ]
    return [_ROUNDED[min(v, 9999)] for v in exact]


def _loosened(kind: str, span: str) -> set[str]:
    """A strict match and forms of it that people write too, but that the strict pattern would miss."""
    forms = {span}
    if kind == "email":
        forms |= {span.replace("@", " [at] "), span.replace("@", " [at] ").replace(".", " [dot] ")}
    if kind == "phone":
        digits = "".join(_DIGITS.findall(span))
        area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
        forms |= {span.lstrip("+"), f"00 {digits[:2]} {digits[2:4]} {digits[4:]}"}
        forms |= {f"{area}-{office}-{line}", f"{area} {office} {line}", f"({area}) {office}-{line}"}
    return forms


#: Digit groups as in phone numbers of many countries; whether one is a phone number can't be told from its form alone.
_PHONE_LIKE = re.compile(r"(?:00[ -]?)?\(?[0-9]{1,4}\)?(?:[ -][0-9]{2,8}){1,4}").fullmatch


def _unclear(span: str) -> bool:
    """Whether a span that no strict pattern matches may be a phone number all the same."""
    return 10 <= len(_DIGITS.findall(span)) <= 15 and _PHONE_LIKE(span) is not None


@dataclass
class BoostedTrees:
    """Trees that ask the same question at each level: features, limits, and leaf values by the answers."""

    asked: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    threshold: float = np.inf

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, n: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
        """Newton steps on the logistic loss; each row of ``x`` stands for ``n`` equal examples."""
        levels = [np.unique(col, return_inverse=True) for col in x.T]
        margin, asked, cuts, leaves = np.zeros(len(x)), [], [], []
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-margin))
            slope, bend = n * (y - chance), n * chance * (1 - chance)
            leaf, chosen = np.zeros(len(x), np.int64), []
            for level in range(depth):

                def gains(values: np.ndarray, at: np.ndarray) -> np.ndarray:
                    """What parting each leaf after each but the last of a feature's values gains."""
                    shape = (1 << level, len(values))
                    total = [np.bincount(leaf * len(values) + at, w, shape[0] * shape[1]).reshape(shape).cumsum(1) for w in (slope, bend)]
                    (s, b), (all_s, all_b) = (t[:, :-1] for t in total), (t[:, -1:] for t in total)
                    return (s**2 / (b + 1) + (all_s - s) ** 2 / (all_b - b + 1)).sum(0)

                found = [gains(*feature) for feature in levels]
                best = max((f for f in range(len(found)) if len(found[f])), key=lambda f: found[f].max(), default=0)
                limit = levels[best][0][found[best].argmax() if len(found[best]) else 0]
                chosen.append((best, limit))
                leaf = 2 * leaf + (x[:, best] > limit)
            size = 1 << depth
            value = rate * np.bincount(leaf, slope, size) / (np.bincount(leaf, bend, size) + 1)
            margin += value[leaf]
            asked.append([t[0] for t in chosen])
            cuts.append([t[1] for t in chosen])
            leaves.append(value)
        return cls(np.array(asked), np.array(cuts), np.array(leaves))

    def margin(self, x: np.ndarray) -> np.ndarray:
        answers = x[:, self.asked] > self.limits
        leaf = answers @ (1 << np.arange(self.asked.shape[1])[::-1])
        return self.leaves[np.arange(len(self.leaves)), leaf].sum(axis=1)

    def calibrate(self, x: np.ndarray, y: np.ndarray, n: np.ndarray) -> None:
        """Set the lowest threshold from which on ``PRECISION`` of the held-out spans are right."""
        margin = self.margin(x)
        order = np.argsort(-margin, kind="stable")
        right = np.cumsum((n * y)[order]) / np.cumsum(n[order])
        good = np.flatnonzero(right >= PRECISION)
        self.threshold = float(max(0.0, margin[order[good[-1]]])) if len(good) else np.inf


def _examples(text: bytes | None) -> tuple[list[dict]]:
    """Features and kind of each loose span; strict matches also in loosened forms, and unclear spans not at all."""
    whole, rows = (text or b"").decode(), []
    strict = strict_spans(whole)
    covered = Covered(strict)
    for start, end in loose_spans(whole):
        if not covered.overlaps(start, end) and not _unclear(whole[start:end]):
            rows.append(("", features(whole[start:end], whole[max(0, start - 20) : start], whole[end : end + 20])))
    for start, kind, end in strict:
        around = whole[max(0, start - 20) : start], whole[end : end + 20]
        rows += [(kind, features(form, *around)) for form in sorted(_loosened(kind, whole[start:end]))]
    return (rows,)


def train(docs: DataFrame) -> dict[str, BoostedTrees]:
    """A model for each kind that occurs, learnt from strict matches and the loose spans around them.

    Learns from all texts with a digit or an @; a third of them, chosen by a
    hash of doc_id, set the thresholds.  Equal examples are counted where the
    texts are read, and only their different forms are gathered.
    """
    able = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    made = text_function("found array<struct<kind string, x array<int>>>", lambda: _examples)
    held = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held")
    found = able.select(held, made("text")["found"].alias("found")).select("held", F.inline("found"))
    rows = found.groupBy("held", "kind", "x").agg(F.count(F.lit(1)).alias("n")).toPandas()
    models = {}
    if len(rows):
        x = np.array(rows["x"].tolist(), float)
        order = np.lexsort((*x.T, rows["kind"].to_numpy(str), rows["held"].to_numpy(bool)))
        rows, x = rows.iloc[order], x[order]
        out, n = rows["held"].to_numpy(bool), rows["n"].to_numpy(float)
        for kind in KINDS:
            y = (rows["kind"] == kind).to_numpy(float)
            if y[~out].any() and y[out].any():
                models[kind] = BoostedTrees.fit(x[~out], y[~out], n[~out])
                models[kind].calibrate(x[out], y[out], n[out])
    return models


def spans_finder(models: dict[str, BoostedTrees]) -> Callable[[str], tuple[list[Span], list[Span]]]:
    """A function from a text to its strict spans and those plus the ones that the models add."""

    def find(text: str) -> tuple[list[Span], list[Span]]:
        strict = strict_spans(text)
        covered = Covered(strict)
        free = [span for span in loose_spans(text) if not covered.overlaps(*span)]
        if not free or not models:
            return strict, strict
        x = np.array([features(text[a:b], text[max(0, a - 20) : a], text[b : b + 20]) for a, b in free], float)
        over = {kind: model.margin(x) - model.threshold for kind, model in models.items()}
        ranked = sorted(((-m, *free[k], kind) for kind, ms in over.items() for k, m in enumerate(ms.tolist()) if m >= 0))
        added, taken = [], Covered()
        for _, start, end, kind in ranked:
            if not taken.overlaps(start, end):
                taken.add(start, end)
                added.append((start, kind, end))
        return strict, sorted(strict + added, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))

    return find


def find_personal_data(docs: DataFrame, models: dict[str, BoostedTrees]) -> DataFrame:
    """``docs`` with ``strict_spans`` and ``spans`` (those and the models'), and ``redacted``, the text without them.

    Spans are ``(kind, start, end)`` in characters, end exclusive, by start.
    In ``redacted`` each stretch of personal data becomes its first span's
    kind in brackets.  Null texts have no spans and stay null.
    """
    sent = docs.sparkSession.sparkContext.broadcast({kind: vars(model) for kind, model in models.items()})

    def prepare():
        find = spans_finder({kind: BoostedTrees(**model) for kind, model in sent.value.items()})

        def one(text: bytes | None) -> tuple:
            if text is None:
                return [], [], None
            whole = text.decode()
            strict, spans = find(whole)
            parts, at = [], 0
            for start, kind, end in spans:
                if start >= at:
                    parts += [whole[at:start], f"[{kind}]"]
                at = max(at, end)
            listed = lambda found: [(kind, start, end) for start, kind, end in found]
            return listed(strict), listed(spans), "".join([*parts, whole[at:]])

        return one

    kind = "array<struct<kind string, start bigint, end bigint>>"
    made = text_function(f"strict_spans {kind}, spans {kind}, redacted string", prepare)
    return with_fields(docs, made("text"), ["strict_spans", "spans", "redacted"])
