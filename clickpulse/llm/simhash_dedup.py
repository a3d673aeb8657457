"""Near-duplicate texts by SimHash, compared through vantage-point trees.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are near copies.  Near fingerprints share a block of bits, by which they
meet.  A vantage-point tree splits many that meet by their Hamming distance to
a chosen one: those within a radius go to one side, the rest to the other.
Each leaf of the tree is a shard with its own fingerprints and, by the triangle
inequality, only those from elsewhere that lie close enough to its borders to
have a partner in it.  The shards find all links exactly; a graph search then
joins links into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.texts import stored, text_function

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints that a shard should own, and the depth of the deepest tree; beyond that shards grow.
SHARD_SIZE = 4096
MAX_DEPTH = 16
#: Fingerprints per shard from which the tree's vantage points and radii are set.
SAMPLE_PER_SHARD = 16
_PAIRS_AT_ONCE = 1 << 22


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the shingles of one text, as a signed 64-bit integer.

    Words are runs of non-blanks with A-Z in lower case.  Fewer words than a
    shingle make one shingle; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    cuts = map(slice, (ends - lengths)[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(HASH_SEED)), "<u8", len(words) - size + 1
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, its texts' SimHash as a 64-bit integer."""
    made = text_function("value bigint", lambda: lambda t: (fingerprint(t, shingle_words),))
    return docs.withColumn("fingerprint", made(text)["value"])


def _sides(distance: np.ndarray, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Which points may have a partner within ``reach`` inside and outside ``radius``."""
    return distance - reach <= radius, distance + reach > radius


def _split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that divide ``points`` near the middle."""
    vantage = points[len(points) // 2]
    distance = np.bitwise_count(points ^ vantage)
    radius = int(np.median(distance))
    if radius == distance.max():
        radius -= 1
    return None if radius < 0 else (vantage, radius)


def build_tree(sample: np.ndarray, shards: int) -> list | None:
    """Tree over distinct ``sample`` fingerprints: ``[vantage, radius, inside, outside]``, or None for a leaf."""
    cut = _split(sample) if shards > 1 and len(sample) > 1 else None
    if cut is None:
        return None
    near = np.bitwise_count(sample ^ cut[0]) <= cut[1]
    return [*cut, build_tree(sample[near], shards // 2), build_tree(sample[~near], shards - shards // 2)]


def route(
    points: np.ndarray, tree: list | None, reach: int, depth: int = MAX_DEPTH
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard concerned: its number, the places of its own points and those of its guests.

    Shards are the nodes at ``depth`` and the leaves above it, numbered by the
    way to them.  A pair split between the two sides of a node is found on the outside: the
    inner point near the border is a guest there.  Guests follow every branch
    that the triangle inequality leaves open.
    """
    todo = [(tree, 1, np.arange(len(points)), np.arange(0))]
    while todo:
        node, way, own, guests = todo.pop()
        if not len(own) + len(guests):
            continue
        if node is None or way >> depth:
            yield way, own, guests
            continue
        vantage, radius, inside, outside = node
        distance = np.bitwise_count(points[own] ^ vantage).astype(int)
        near = distance <= radius
        g_in, g_out = _sides(np.bitwise_count(points[guests] ^ vantage).astype(int), radius, reach)
        border = own[near & (distance + reach > radius)]
        todo.append((outside, 2 * way + 1, own[~near], np.concatenate([guests[g_out], border])))
        todo.append((inside, 2 * way, own[near], guests[g_in]))


def _joined(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least place that each of ``size`` places reaches over the links ``a``-``b``."""
    label = np.arange(size)
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def shard_links(own: np.ndarray, guests: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all pairs within ``reach`` of own with own or guest points.

    Goes on splitting by vantage points while the shard is large, then compares
    all.  Of a dense group it returns one link per point, not every pair.
    """
    cut = _split(own) if len(own) * (len(own) + len(guests)) > _PAIRS_AT_ONCE else None
    if cut is not None:
        points = np.concatenate([own, guests])
        distance = np.bitwise_count(points ^ cut[0]).astype(int)
        mine, near = np.arange(len(points)) < len(own), distance <= cut[1]
        g_in, g_out = _sides(distance, cut[1], reach)
        yield from shard_links(points[mine & near], points[~mine & g_in], reach)
        yield from shard_links(points[mine & ~near], points[(~mine | near) & g_out], reach)
        return
    points = np.concatenate([own, guests])
    step = max(1, _PAIRS_AT_ONCE // max(1, len(points)))
    for at in range(0, len(own), step):
        a, b = np.nonzero(np.bitwise_count(own[at : at + step, None] ^ points[None, :]) <= reach)
        other = a + at != b
        if other.any():
            least = _joined(len(points), a[other] + at, b[other])
            moved = np.flatnonzero(least != np.arange(len(points)))
            yield points[moved], points[least[moved]]


def _blocks(parts: int) -> list[int]:
    """Masks, as signed 64-bit integers, that cut a fingerprint into ``parts`` blocks of bits."""
    cuts = [64 * k // parts for k in range(parts + 1)]
    masks = [(1 << end) - (1 << start) for start, end in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fingerprint`` values within ``max_bits`` bits.

    Two such values agree on at least one of ``max_bits + 1`` blocks of bits,
    so each value is compared with those that share a block with it.  A block
    value that too many share is split further by a vantage-point tree, as deep
    as their number asks for.  The tree comes from a bounded sample; every
    fingerprint is placed and compared.  Values without a near one have no link.
    """
    spark = prints.sparkSession
    points = stored(prints.select("fingerprint").distinct(), "fingerprints")
    blocks = [
        F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask))) for k, mask in enumerate(_blocks(max_bits + 1))
    ]
    keyed = points.select("fingerprint", F.explode(F.array(*blocks)).alias("block"))
    shared = keyed.groupBy("block").count().where(F.col("count") > SHARD_SIZE)
    crowds = stored(shared.select("block", F.ceil(F.log2(F.col("count") / SHARD_SIZE)).cast("int").alias("depth")), "crowds")
    shards = F.lit(max(1, -(-points.count() * len(blocks) // SHARD_SIZE)))
    placed = keyed.join(crowds, "block", "left_anti").select(
        F.pmod("block", shards).alias("block"), F.lit(0).cast("bigint").alias("shard"), "fingerprint", F.lit(True).alias("own")
    )
    deepest = min(MAX_DEPTH, crowds.agg(F.max("depth")).first()[0] or 0)
    if deepest:
        crowded = keyed.join(crowds, "block")
        wanted, names = SAMPLE_PER_SHARD << deepest, placed.columns
        share = min(1.0, 4 * wanted / crowded.count())
        drawn = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
        sample = crowded.where(drawn).select("fingerprint").limit(8 * wanted).toPandas()["fingerprint"].to_numpy(np.int64)
        tree = spark.sparkContext.broadcast(build_tree(np.unique(sample).view(np.uint64), 1 << deepest))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block, values, depths = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                for depth in np.unique(depths):
                    rows = np.flatnonzero(depths == depth)
                    for shard, own, guests in route(values[rows].view(np.uint64), tree.value, max_bits, int(depth)):
                        at = rows[np.concatenate([own, guests])]
                        columns = [block[at], np.full(len(at), shard), values[at], np.arange(len(at)) < len(own)]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

        routed = crowded.select("block", "fingerprint", "depth").mapInArrow(place, placed.schema)
        placed = placed.unionByName(routed)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        values, own = rows["fingerprint"].to_numpy().view(np.uint64), rows["own"].to_numpy()
        found = list(shard_links(np.unique(values[own]), np.unique(values[~own]), max_bits))
        a, b = (np.concatenate([x[k] for x in found] or [values[:0]]).view(np.int64) for k in (0, 1))
        return pd.DataFrame({"a": a, "b": b})

    return placed.groupBy("block", "shard").applyInPandas(link, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links, the row's
    own included.  Null and empty texts have fingerprint 0 and link like any
    other.  Repeated rows stay repeated.  A null doc_id never becomes a
    component_id; a group of such rows alone has a null one.
    """
    prints = stored(with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text"), "prints")
    groups = connected_components(near_links(prints, max_bits)).toDF("fingerprint", "group")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(groups, "fingerprint", "left")
    named = least.withColumn("group", F.coalesce("group", "fingerprint"))
    ids = named.groupBy("group").agg(F.min("least").alias("component_id"))
    members = named.select("fingerprint", "group").join(ids, "group").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id.

    Repeated rows of a doc_id are copies of one document, of which one stays.
    Rows without a doc_id can't be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def hex_fingerprint(value: str = "fingerprint") -> Column:
    """A 64-bit fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
