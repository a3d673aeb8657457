"""Dropping lines that many documents share, such as menus and licence notes.

Every distinct line is known by a 64-bit hash of its key.  The hashes are
sharded; each shard is a minimal perfect hash over its hashes that leads to
compact arrays of fingerprints and document counts.  Documents look their
lines' hashes up in these arrays, so no text is moved to compare lines.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.texts import stored, text_function, with_fields

MIN_DOCUMENTS = 10
BLANKS = b" \t\n\x0b\x0c\r"
#: Distinct lines of one shard, and lookups that one task answers at a time.
LINES_PER_SHARD = 250_000
LOOKUPS_PER_TASK = 1_000_000


def line_key(line: bytes) -> int | None:
    """Hash of a line without outer blanks and with A-Z in lower case; None if nothing is left."""
    key = line.strip(BLANKS).lower()
    return xxhash.xxh3_64_intdigest(key) - (1 << 63) if key else None


def _mix(keys: np.ndarray, level: int) -> np.ndarray:
    """Another well-spread 64-bit value for each key and level."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class CountIndex:
    """Minimal perfect hash over distinct 64-bit keys, with a fingerprint and a count for each.

    Level by level, the keys that have a slot to themselves keep it and the
    others go on to the next, smaller level.  A key's place in the arrays is
    the number of taken slots before its own.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, marks: np.ndarray, counts: np.ndarray):
        self.bits, self.sizes, self.marks, self.counts = bits, sizes, marks, counts
        taken = np.bitwise_count(bits).astype(np.int64)
        self.before = np.cumsum(taken) - taken

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> CountIndex:
        """``keys`` must be distinct."""
        rest, sizes, levels = keys, [], []
        while len(rest):
            size = 64 * (1 + 2 * len(rest) // 64)
            slot = (_mix(rest, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(slot, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            rest = rest[~alone[slot]]
        bits = np.concatenate(levels) if levels else np.zeros(0, "<u8")
        index = cls(bits, np.array(sizes, np.int64), np.zeros(0, np.uint32), counts)
        place, _ = index._places(keys)
        index.marks = np.empty(len(keys), np.uint32)
        index.marks[place] = _mix(keys, -1).astype(np.uint32)
        small = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
        index.counts = np.empty_like(small)
        index.counts[place] = small
        return index

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place, known = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        open_, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            slot = (_mix(keys[open_], level) % np.uint64(size)).astype(np.int64) + start
            word, bit = self.bits[slot >> 6], (slot & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            place[open_[hit]] = (self.before[slot >> 6] + below)[hit]
            known[open_[hit]] = True
            open_, start = open_[~hit], start + size
        return place, known

    def count(self, keys: np.ndarray) -> np.ndarray:
        """The counts of ``keys``; 0 for those that are not in the index."""
        place, known = self._places(keys)
        found = np.zeros(len(keys), np.int64)
        if len(self.marks):
            known &= self.marks[place] == _mix(keys, -1).astype(np.uint32)
            found[known] = self.counts[place[known]]
        return found

    def to_bytes(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, bits=self.bits, sizes=self.sizes, marks=self.marks, counts=self.counts)
        return file.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountIndex:
        with np.load(io.BytesIO(data)) as held:
            return cls(held["bits"], held["sizes"], held["marks"], held["counts"])


def _distinct_keys(text: bytes | None) -> tuple[list[int]]:
    return (list({key for line in (text or b"").split(b"\n") if (key := line_key(line)) is not None}),)


def build_line_index(counts: DataFrame, shards: int) -> DataFrame:
    """``(shard, lookups, index)``: one ``CountIndex`` for each shard of ``counts`` ``(key, n)``."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys, n = rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy()
        index = CountIndex.build(keys, n).to_bytes()
        return pd.DataFrame({"shard": rows["shard"][:1], "lookups": [int(n.sum())], "index": [index]})

    sharded = counts.withColumn("shard", _shard_of("key", shards))
    return sharded.groupBy("shard").applyInPandas(build, "shard bigint, lookups bigint, index binary")


def _shard_of(key: str, shards: int):
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("long")


def common_line_keys(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(doc_id, common)``: for each doc_id with any, its line keys that ``min_documents`` rows or more have.

    A shard that gets many lookups, as one with a line of every third document
    does, is copied to several tasks that share them.
    """
    lines = text_function("keys array<bigint>", lambda: _distinct_keys)
    keys = stored(docs.select("doc_id", lines("text")["keys"].alias("keys")), "line-keys")
    asked = keys.select("doc_id", F.explode("keys").alias("key"))
    counts = stored(asked.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "line-counts")
    shards = max(1, -(-counts.count() // LINES_PER_SHARD))
    index = stored(build_line_index(counts, shards), "line-index")
    copies = F.ceil(F.col("lookups") / LOOKUPS_PER_TASK).cast("int")
    many = index.select("shard", copies.alias("copies")).where("copies > 1")
    spread = F.pmod(F.xxhash64("doc_id", "key"), F.coalesce("copies", F.lit(1))).cast("int")
    lookups = asked.withColumn("shard", _shard_of("key", shards)).join(many, "shard", "left").withColumn("copy", spread)
    arrays = index.select("shard", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"), "index")

    def look_up(rows: pa.Table, held: pa.Table) -> pa.Table:
        index = CountIndex.from_bytes(held["index"][0].as_py())
        n = index.count(rows["key"].to_numpy().view(np.uint64))
        return rows.select(["doc_id", "key"]).filter(pa.array(n >= min_documents))

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    common = (
        lookups.select("shard", "copy", "doc_id", "key")
        .groupBy("shard", "copy")
        .cogroup(arrays.groupBy("shard", "copy"))
        .applyInArrow(look_up, f"doc_id {doc_id}, key bigint")
    )
    return common.groupBy("doc_id").agg(F.collect_set("key").alias("common"))


def _drop_lines(text: bytes | None, common: list[int] | None) -> tuple[str, int, int]:
    lines = (text or b"").split(b"\n")
    gone = set(common or ())
    kept = [line for line in lines if line_key(line) not in gone] if gone else lines
    return b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that ``min_documents`` or more documents have.

    Lines are compared without outer blanks and with A-Z in lower case; every
    copy goes, in every document.  Lines without other characters stay.  Adds
    ``n_lines`` (before) and ``n_dropped``.  A null or empty text is one empty
    line and comes out as an empty text.  Each row counts as a document, a
    repeated one too.
    """
    common = common_line_keys(docs, min_documents).toDF("_id", "_common_keys")
    both = docs.join(common, docs["doc_id"].eqNullSafe(common["_id"]), "left").drop("_id")
    drop = text_function("text string, n_lines bigint, n_dropped bigint", lambda: _drop_lines)
    out = with_fields(both, drop("text", "_common_keys"), ["text", "n_lines", "n_dropped"])
    return out.drop("_common_keys")
