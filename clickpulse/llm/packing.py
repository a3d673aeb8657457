"""Packing examples into training sequences as vector bin packing.

A sequence has room for so many tokens, segments and trained tokens at once.
An example's demand is a vector of the three, and the example that goes in
next is the one whose demand has the largest dot product with the room left.
What fits nowhere whole may be cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clickpulse.llm.encoders import text_encoder

END_ID = 1
#: Examples packed together in one task: at most so many tokens (but for a longer text) or examples.
SHARD_TOKENS, SHARD_EXAMPLES = 1 << 22, 1 << 18
_DOCS_AT_ONCE = 64


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold.  Trained tokens are those after an example's prompt."""

    tokens: int = 2048
    segments: int = 64
    trained: int = 2048


@dataclass(frozen=True)
class Piece:
    """``length`` tokens of an example from its token ``start``; the first ``prompt`` of the example aren't trained."""

    example: int
    start: int
    length: int
    prompt: int

    @property
    def trained(self) -> int:
        return max(0, self.start + self.length - max(self.start, self.prompt))

    def cut(self, at: int) -> tuple[Piece, Piece]:
        rest = Piece(self.example, self.start + at, self.length - at, self.prompt)
        return Piece(self.example, self.start, at, self.prompt), rest

    def fitting(self, tokens: int, trained: int) -> int:
        """How many of its first tokens fit into that much room."""
        return min(self.length, tokens, max(0, self.prompt - self.start) + trained)


class _Pool:
    """Pieces still to be placed, by their demand of tokens and trained tokens."""

    def __init__(self, limits: Limits, pieces: Iterator[Piece]):
        self.limits, self.kinds, self.pieces = limits, {}, []
        for piece in pieces:
            self._held(piece).append(piece)
        kinds = np.array(list(self.kinds), np.int64).reshape(-1, 2)
        self.tokens, self.trained = kinds[:, 0], kinds[:, 1]
        held = np.fromiter(map(len, self.pieces), np.int64, len(self.pieces))
        self.left = int(held.sum())
        #: Scarce dimensions count more: the pool's whole demand, in sequences.
        self.weights = float(held @ self.tokens) / limits.tokens**2, float(held @ self.trained) / limits.trained**2

    def _held(self, piece: Piece) -> list[Piece]:
        kind = self.kinds.setdefault((piece.length, piece.trained), len(self.kinds))
        if kind == len(self.pieces):
            self.pieces.append([])
        return self.pieces[kind]

    def add(self, piece: Piece) -> None:
        known = len(self.pieces)
        held = self._held(piece)
        held.append(piece)
        self.left += 1
        if known < len(self.pieces):
            self.tokens, self.trained = np.append(self.tokens, piece.length), np.append(self.trained, piece.trained)
        elif len(held) == 1:
            kind = self.kinds[piece.length, piece.trained]
            self.tokens[kind] = piece.length

    def take(self, room: Limits) -> list[Piece]:
        """The pieces that go into ``room`` next; of equal ones up to half as many as fit. None if nothing fits."""
        scores = self.tokens * (self.weights[0] * room.tokens) + self.trained * (self.weights[1] * room.trained)
        scores = np.where((self.tokens <= room.tokens) & (self.trained <= room.trained), scores, -1)
        kind = int(scores.argmax())
        if scores[kind] < 0:
            return []
        tokens, trained = int(self.tokens[kind]), int(self.trained[kind])
        fit = min(room.segments, room.tokens // tokens, room.trained // trained if trained else room.segments)
        return self._take(kind, max(1, fit // 2))

    def largest(self) -> Piece:
        known = np.where(self.tokens < _GONE, self.tokens, -1)
        return self._take(int(known.argmax()), 1)[0]

    def _take(self, kind: int, most: int) -> list[Piece]:
        held = self.pieces[kind]
        taken = held[-most:]
        del held[-most:]
        self.left -= len(taken)
        if not held:
            self.tokens[kind] = _GONE
        return taken


#: Token demand of a kind that has no pieces left.
_GONE = 1 << 40


def _fitting_pieces(pieces: Iterator[Piece], limits: Limits) -> Iterator[Piece]:
    """``pieces``, cut where one alone is too much for a sequence."""
    for piece in pieces:
        while (fit := piece.fitting(limits.tokens, limits.trained)) < piece.length:
            first, piece = piece.cut(fit)
            yield first
        yield piece


def _in_powers_of_two(sequence: list[Piece]) -> Iterator[list[Piece]]:
    """``sequence`` as several whose lengths are distinct powers of two, longest first."""
    rest, total = sequence[::-1], sum(piece.length for piece in sequence)
    for power in range(total.bit_length() - 1, -1, -1):
        room, part = total & (1 << power), []
        while room:
            piece = rest.pop()
            if piece.length > room:
                piece, left = piece.cut(room)
                rest.append(left)
            part.append(piece)
            room -= piece.length
        if part:
            yield part


def pack(sizes: list[int], prompts: list[int], limits: Limits = Limits()) -> Iterator[list[Piece]]:
    """Sequences of pieces that hold every token of the examples once.

    ``sizes`` are the examples' tokens, of which the first ``prompts`` aren't
    trained.  Padding is for sequences that are neither full nor a power of
    two long, so sequences that stay short are cut at powers of two.
    """
    wholes = (Piece(k, 0, size, prompt) for k, (size, prompt) in enumerate(zip(sizes, prompts)) if size)
    pool = _Pool(limits, _fitting_pieces(wholes, limits))
    while pool.left:
        sequence, room = [], limits
        while pool.left and room.tokens and room.segments:
            taken = pool.take(room)
            if not taken:
                piece = pool.largest()
                fit = piece.fitting(room.tokens, room.trained)
                if fit:
                    first, piece = piece.cut(fit)
                    taken = [first]
                pool.add(piece)
                if not fit:
                    break
            sequence += taken
            room = Limits(
                room.tokens - sum(piece.length for piece in taken),
                room.segments - len(taken),
                room.trained - sum(piece.trained for piece in taken),
            )
        if room.tokens:
            yield from _in_powers_of_two(sequence)
        else:
            yield sequence


def pack_texts(
    docs: DataFrame, tokenizer_file: str, limits: Limits = Limits(), end_id: int = END_ID, prompt: str | None = None
) -> DataFrame:
    """Tokenise the texts of ``docs`` and pack them; one row for each piece of a text.

    ``(doc_id, start, length, tokens, doc_tokens, sequence_id, offset)``:
    ``tokens`` are the piece's ids as little-endian unsigned 32-bit integers,
    ``start`` its place in the document and ``offset`` that in its sequence.
    ``end_id`` follows each text.  ``prompt`` names a column whose text goes
    before and isn't trained; by default all tokens are.  Null texts and
    prompts are empty.  Each row is an example, repeated ones and those
    without a doc_id too.

    Every task packs its own rows, up to ``SHARD_TOKENS`` at a time, so nothing
    is shuffled.  Very small partitions make more short sequences.
    """
    columns = ["doc_id", "text", *([prompt] if prompt else [])]
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence_id = text_encoder(tokenizer_file), count(TaskContext.get().partitionId() << 32)
        end, names, ids, prompts, held = np.uint32(end_id).astype("<u4").tobytes(), [], [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            sequences = [(next(sequence_id), s) for s in pack([len(x) // 4 for x in ids], prompts, limits)]
            listed, rows = pa.chunked_array(names), []
            for number, sequence in sequences:
                offset = 0
                for piece in sequence:
                    begin, whole = piece.start, ids[piece.example]
                    tokens = whole[4 * begin : 4 * (begin + piece.length)]
                    rows.append((piece.example, begin, piece.length, tokens, len(whole) // 4, number, offset))
                    offset += piece.length
                if len(rows) >= 4096 or number == sequences[-1][0]:
                    example, *others = zip(*rows)
                    batch = [listed.take(pa.array(example)).combine_chunks(), *map(pa.array, others)]
                    yield pa.RecordBatch.from_arrays(batch, names=made)
                    rows = []

        for batch in batches:
            for at in range(0, len(batch), _DOCS_AT_ONCE):
                some = batch.slice(at, _DOCS_AT_ONCE)
                texts = [encode([t or b"" for t in column.cast(pa.binary()).to_pylist()]) for column in some.columns[1:]]
                before = texts[1] if prompt else [b""] * len(some)
                prompts += [len(x) // 4 for x in before]
                ids += [x + text + end for x, text in zip(before, texts[0])]
                names.append(some.column(0))
                held += sum(map(len, ids[-len(some) :])) // 4
                if held >= SHARD_TOKENS or len(ids) >= SHARD_EXAMPLES:
                    yield from packed()
                    names, ids, prompts, held = [], [], [], 0
        if ids:
            yield from packed()

    made = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    types = [doc_id, "bigint", "bigint", "binary", "bigint", "bigint", "bigint"]
    return docs.select(*columns).mapInArrow(run, ", ".join(f"`{c}` {t}" for c, t in zip(made, types)))
