"""Token ids of texts, as a tokenizer file defines them, at several times the speed of encoding texts one by one.

Byte-pair vocabularies are handed to tiktoken, whose merges take a fraction of
the time.  It merges by the joined bytes instead of by a list of pairs, which
gives the same ids as long as each vocabulary entry encodes to itself.
Tokenizers of other kinds, and words outside Latin scripts where it matters,
are encoded by the tokenizers library itself.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: From texts in UTF-8 to their token ids, as little-endian unsigned 32-bit integers.
Encoder = Callable[[list[bytes]], list[bytes]]

#: Words kept in one Python process, and token ids of them.
_KEPT_WORDS, _KEPT_IDS = 340_000, 1 << 22
#: How byte-level tokenizers part a text: contractions, letters, digits, marks, blanks.
_BYTE_LEVEL_PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Runs of blanks that long take a regular expression too many steps.
_LONG_BLANKS = re.compile(rb"\s{10000}").search
#: Letters of Latin alphabets in lower case, as a regular expression's set.
_LATIN = "a-zß-öø-ʯ"
#: How the word-level tokenizer parts lower-case Latin words; a line break stands between words.
_WORD_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN}]+|[0-9]|\n|[^\n0-9{_LATIN}]+").findall
#: Words of Latin letters, ASCII digits and marks, but for a few capitals whose small forms lie elsewhere.
_PLAIN = re.compile("[!-~À-įı-ȹɁ-ɏ]+").fullmatch


def _byte_letters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


def _ranks(model: dict) -> tuple[dict[bytes, int], np.ndarray]:
    """The entries of a byte-pair model as bytes in order of merging, and their ids; a zero byte marks a word's end."""
    letters, end, vocab = _byte_letters(), model["end_of_word_suffix"] or "", model["vocab"]
    single = [*letters, *(c + end for c in letters if end)]
    ranks, ids = {}, []
    for token in [*single, *("".join(pair) for pair in model["merges"])]:
        word = token.removesuffix(end) if end and token != end else token
        ranks[bytes(map(letters.__getitem__, word)) + b"\0" * (word != token)] = len(ids)
        ids.append(vocab[token])
    return ranks, np.array(ids, "<u4")


def _library(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    def encode(text: bytes) -> bytes:
        ids = tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode


def _byte_level(tokenizer: Tokenizer, model: dict) -> Encoder:
    ranks, ids = _ranks(model)
    special = {token.content: len(ids) + k for k, token in enumerate(tokenizer.get_added_tokens_decoder().values())}
    ids = np.concatenate([ids, np.fromiter(map(tokenizer.token_to_id, special), "<u4", len(special))])
    fast = tiktoken.Encoding("byte-level", pat_str=_BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens=special)
    slow = _library(tokenizer)

    def encode(text: bytes) -> bytes:
        if _LONG_BLANKS(text):
            return slow(text)
        return ids[fast.encode_to_numpy(text.decode(), allowed_special="all")].tobytes()

    return lambda texts: [encode(text) for text in texts]


class _Words:
    """Token ids of words, for a tokenizer that lower-cases letters and drops blanks."""

    def __init__(self, tokenizer: Tokenizer, model: dict):
        ranks, self.pieces = _ranks(model)
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.border, self.slow = ranks[b"\n\0"], _library(tokenizer)
        special = (re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values())
        self.special = re.compile("|".join(special) or "(?!)").search
        self.forget()

    def forget(self) -> None:
        #: Known words by number, the ids of all, one after another, and where each word's begin and end.
        self.known: dict[str, int] = {}
        self.ids, self.begins, self.ends = np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode all new ``words`` at once."""
        plain = [word if _PLAIN(word) and not self.special(word) else "" for word in words]
        pieces = _WORD_PIECES("\n".join(plain).lower() + "\n")
        ranks = self.fast.encode_to_numpy("\0".join(pieces) + "\0")
        ends = np.flatnonzero(ranks == self.border)
        begins, ids, held = np.concatenate([[0], ends[:-1] + 1]), [self.pieces[ranks].tobytes()], len(ranks)
        for k, word in enumerate(words):
            if word and not plain[k]:
                ids.append(self.slow(word.encode()))
                begins[k], held = held, held + len(ids[-1]) // 4
                ends[k] = held
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.begins = np.concatenate([self.begins, begins + len(self.ids)])
        self.ends = np.concatenate([self.ends, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Look each different word of ``texts`` up once, and copy its ids to all its places."""
        if len(self.known) > _KEPT_WORDS or len(self.ids) > _KEPT_IDS:
            self.forget()
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = split.values.dictionary_encode()
        words, places = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        entries = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(entries < 0)
        if len(new):
            entries[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.learn([words[k] for k in new.tolist()])
        begins, sizes = self.begins[entries], self.ends[entries] - self.begins[entries]
        ends = np.concatenate([[0], np.cumsum(sizes[places])])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begins[places] - ends[:-1], sizes[places])]
        borders = ends[split.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() for a, b in zip(borders, borders[1:])]


def _parts(tokenizer: Tokenizer, text: str) -> list[str]:
    """What the tokenizer's model is given for ``text``."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


@cache
def text_encoder(tokenizer_file: str) -> Encoder:
    """The encoder for a file of the tokenizers library; special tokens are only those that texts hold.

    Tasks that run one after another in the same Python process share it.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only take memory
    tokenizer = Tokenizer.from_file(tokenizer_file)
    model = json.loads(tokenizer.to_str())["model"]
    if model["type"] == "BPE" and tokenizer.pre_tokenizer:
        probe = _parts(tokenizer, "It's  Ab1,cD \n")
        if probe == ["It", "'s", "Ġ", "ĠAb", "1", ",", "cD", "ĠĊ"] and not model["end_of_word_suffix"]:
            return _byte_level(tokenizer, model)
        if probe == ["it", "'s", "ab", "1", ",", "cd"] and model["end_of_word_suffix"]:
            return _Words(tokenizer, model).encode
    one = _library(tokenizer)
    return lambda texts: [one(text) for text in texts]
