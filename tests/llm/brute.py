"""Plain versions of the corpus operators, one rule after another, for small inputs."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import xxhash

BLANK = " \t\n\x0b\x0c\r"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    pieces = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in pieces]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_duplicates(docs: list[tuple]) -> set[tuple]:
    prints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    least = {p: min(d for d, q in prints if q == p) for _, p in prints}
    changed = True
    while changed:
        changed = False
        for a in least:
            for b in least:
                if (a ^ b).bit_count() <= 2 and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {(d, f"{p:016x}", least[p]) for d, p in prints}


def without_common_lines(docs: list[tuple], least: int = 10) -> set[tuple]:
    key = lambda line: line.strip(BLANK).translate(UPPER)
    found = Counter(k for _, text in docs for k in {key(x) for x in (text or "").split("\n")} if k)
    out = set()
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if found[key(x)] < least]
        out.add((doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return out


def benchmark_matches(docs: list[tuple], items: list[tuple], window: int = 13) -> set[tuple]:
    parted = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    windows: dict[tuple, set[str]] = {}
    for name, text in items:
        words = parted(text)
        for i in range(max(1, len(words) - window + 1)) if words else ():
            windows.setdefault(tuple(words[i : i + window]), set()).add(str(name))
    out = set()
    for doc_id, text in docs:
        words, hit, names = parted(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    names |= found
        bad = len(hit) > 0 and 20 * len(hit) >= len(words)
        out.add((doc_id, len(words), len(hit), len(names), sha(",".join(sorted(names))), bad))
    return out


def token_index(docs: list[tuple]) -> set[tuple]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    out, start = set(), 0
    for doc_id, text in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        out.add((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    return out


def token_ids(text: str | None, name: str) -> list[int]:
    """The ids by the tokenizers library, with the end id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def conversation_digest(rows: list[tuple]) -> set[tuple]:
    """Without the length of the formatted text, which the template decides."""
    talks: dict[int, list[tuple]] = {}
    for conv_id, turn, role, text in rows:
        talks.setdefault(conv_id, []).append((turn is None, turn or 0, role is not None, role or "", text is not None, text or ""))
    out = set()
    for conv_id, turns in talks.items():
        turns = [(t[3], t[5]) for t in sorted(turns)]
        trained = "".join(text for role, text in turns if role == "assistant")
        out.add((conv_id, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), sha(trained)))
    return out


def strict_spans(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)``, with the patterns as they are stated."""

    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    text, found = text or "", []
    number = lambda m: re.sub("[^0-9]", "", m[0])
    for kind, pattern, good in (
        (0, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (2, r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(number(m)) <= 19 and luhn(number(m))),
        (3, r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(number(m)) <= 15),
    ):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if good(m)]
    return sorted(found)


def quality_measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(BLANK)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def prefix_nodes(rows: list[tuple], conversations: list[int] = ()) -> set[tuple]:
    talks: dict[int, list[tuple]] = {c: [] for c in conversations}
    for conv_id, turn, role, text in rows:
        talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    members: dict[tuple, list[int]] = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    out = set()
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in inside if paths[c] == node)))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        out.add((min(inside), len(node), parent, len(inside), children, len(childless), saved, sha(ends)))
    return out


def near_words(found: dict[str, int]) -> set[tuple]:
    """``found``: each word's number of occurrences."""

    def one_edit(a: str, b: str) -> bool:
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    near = {w: [v for v in found if one_edit(w, v)] for w in found}
    best = {w: min(near[w], key=lambda v: (-found[v], v), default=None) for w in found}
    form = {w: v if v and found[v] >= 2 * found[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), found.get(form[w])) for w, n in found.items()}


def url_rule(url: str | None, rules: list[tuple[str, str, str]]) -> tuple[str, str] | None:
    """The rule that decides, as one text, and its verdict."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = host.translate(UPPER)
    fit = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fit, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None)
    return best and (best[0] + best[1], best[2])


def mix_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3), passes: int = 3) -> dict[str | None, float]:
    """Each source's words: shares by weight, and what a full source can't take is shared again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    full: set[str | None] = set()
    while True:
        rest = sum(sizes.values()) - passes * sum(sizes[n] for n in full)
        shared = sum(weight[n] for n in names if n not in full)
        share = {n: passes * sizes[n] if n in full else rest * weight[n] / shared for n in names}
        over = {n for n in names if n not in full and share[n] >= passes * sizes[n]}
        if not over:
            return share
        full |= over
