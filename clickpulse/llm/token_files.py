"""Token-id files: each shard of a tokenised corpus as one wavelet matrix.

A wavelet matrix keeps a sequence of token ids as bit planes, highest bit
first; after each plane the ids are parted stably by that bit.  With running
counts of ones, the token at any place, the number of times a token occurs
before it and the place of its k-th occurrence take one step per plane,
without unpacking the sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.encoders import text_encoder

END_ID = 1
#: Tokens from which a shard is full; a shard always holds whole documents.
SHARD_TOKENS = 1 << 20
#: Text encoded at a time: most of its words then stand in it more than once.
_BYTES_AT_ONCE = 1 << 22


class WaveletMatrix:
    """A sequence of token ids with random access, counting and search."""

    def __init__(self, size: int, planes: np.ndarray):
        """``planes``: one row per bit, highest first, of ``size`` bits packed into 64-bit words."""
        self.size, self.planes = size, planes
        ones = np.bitwise_count(planes).astype(np.int64)
        #: Ones in each plane before each word, and after the last.
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(ones, axis=1)], axis=1)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes, parted = np.zeros((width, -(-len(ids) // 64)), "<u8"), np.empty_like(ids)
        for plane, shift in zip(planes, range(width - 1, -1, -1)):
            ones = ids & ids.dtype.type(1 << shift) != 0
            packed = np.packbits(ones, bitorder="little")
            plane.view(np.uint8)[: len(packed)] = packed
            zeros = len(ids) - int(np.count_nonzero(ones))
            np.compress(~ones, ids, out=parted[:zeros])
            np.compress(ones, ids, out=parted[zeros:])
            ids, parted = parted, ids
        return cls(size=len(ids), planes=planes)

    def to_bytes(self) -> bytes:
        """Size and number of planes as 64-bit integers, then the planes."""
        return np.array([self.size, len(self.planes)], "<i8").tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, width = np.frombuffer(data, "<i8", 2).tolist()
        return cls(size, np.frombuffer(data, "<u8", offset=16).reshape(width, -1))

    def _ones(self, plane: int, end: int) -> int:
        """Ones before place ``end``."""
        word, bit = divmod(end, 64)
        rest = int(self.planes[plane, word]) & ((1 << bit) - 1) if bit else 0
        return int(self.before[plane, word]) + rest.bit_count()

    def _zeros(self, plane: int) -> int:
        return self.size - int(self.before[plane, -1])

    def __getitem__(self, at: int) -> int:
        """The token at place ``at``."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        token = 0
        for plane in range(len(self.planes)):
            one = int(self.planes[plane, at // 64]) >> at % 64 & 1
            ones = self._ones(plane, at)
            at = self._zeros(plane) + ones if one else at - ones
            token = token << 1 | one
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where ``token``'s occurrences before ``end`` stand after the last plane."""
        first = 0
        if token >> len(self.planes):
            return 0, 0
        for plane in range(len(self.planes)):
            a, b = self._ones(plane, first), self._ones(plane, end)
            if token >> (len(self.planes) - 1 - plane) & 1:
                first, end = self._zeros(plane) + a, self._zeros(plane) + b
            else:
                first, end = first - a, end - b
        return first, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before place ``end`` (or at all)."""
        first, after = self._range(token, self.size if end is None else end)
        return after - first

    def find(self, token: int, k: int = 0) -> int:
        """The place of occurrence ``k`` of ``token``, from 0; -1 if there are fewer."""
        first, after = self._range(token, self.size)
        if not 0 <= k < after - first:
            return -1
        at = first + k
        for plane in range(len(self.planes) - 1, -1, -1):
            one = at >= self._zeros(plane)
            rank = at - self._zeros(plane) if one else at
            before = self.before[plane] if one else np.arange(self.before.shape[1]) * 64 - self.before[plane]
            word = int(np.searchsorted(before, rank, side="right")) - 1
            bits = np.unpackbits(self.planes[plane, word : word + 1].view(np.uint8), bitorder="little") == one
            at = 64 * word + int(np.flatnonzero(bits)[rank - int(before[word])])
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence, as unsigned 32-bit integers."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, plane in enumerate(self.planes[::-1]):
            ones = np.unpackbits(plane.view(np.uint8), count=self.size, bitorder="little").view(bool)
            zeros, parted = self.size - int(np.count_nonzero(ones)), ids
            ids = np.empty_like(parted)
            ids[~ones], ids[ones] = parted[:zeros], parted[zeros:] | (1 << shift)
        return ids.astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Tokenise the texts of ``docs`` and write them to ``path`` in the order of doc_id.

    ``end_id`` follows each document; a null or empty text has only that.
    Rows with a null doc_id come first; repeated doc_ids stand together, in
    the order of a hash of their texts.  The folder is a Parquet table with
    one row per shard: ``part`` and ``shard`` give their order, ``doc_ids``
    and ``sizes`` the documents in it and their lengths in tokens, ``matrix``
    the ids as ``WaveletMatrix.to_bytes()``.
    """
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, part, shard = text_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end, ids, names, held = np.uint32(end_id).astype("<u4").tobytes(), [], [], 0

        def full() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4")).to_bytes()
            cols = {"part": [part], "shard": [shard], "sizes": [[len(x) // 4 for x in ids]], "matrix": [matrix]}
            listed = pa.concat_arrays(names)
            cols["doc_ids"] = pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed)
            return pa.RecordBatch.from_pydict({k: cols[k] for k in ("part", "shard", "doc_ids", "sizes", "matrix")})

        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            read = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64) // _BYTES_AT_ONCE
            for first, after in pairwise([0, *(np.flatnonzero(np.diff(read)) + 1).tolist(), len(batch)]):
                found = encode_texts([t or b"" for t in texts.slice(first, after - first).to_pylist()])
                for at, tokens in enumerate(found, first + 1):
                    ids.append(tokens + end)
                    held += len(ids[-1]) // 4
                    if held >= SHARD_TOKENS:
                        names.append(batch.column(0).slice(first, at - first))
                        yield full()
                        ids, names, held, shard, first = [], [], 0, shard + 1, at
                names.append(batch.column(0).slice(first, after - first))
        if ids:
            yield full()

    made = f"part bigint, shard bigint, doc_ids array<{doc_id}>, sizes array<bigint>, matrix binary"
    rows.mapInArrow(encode, made).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, tokens)`` for every document in the files at ``path``.

    ``start`` counts the tokens of all documents before it; ``tokens`` holds
    its ids as little-endian unsigned 32-bit integers, the end id included.
    """
    shards = spark.read.parquet(path)
    doc_id = shards.schema["doc_ids"].dataType.elementType.simpleString()
    sized = shards.select("part", "shard", F.expr("aggregate(sizes, 0L, (a, b) -> a + b)").alias("size"))
    parts = sized.groupBy("part").agg(F.sum("size").alias("part_size"))
    earlier = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        "part", F.coalesce(F.sum("part_size").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("before")
    )
    inside = F.coalesce(F.sum("size").over(earlier(Window.partitionBy("part").orderBy("shard"))), F.lit(0))
    starts = sized.withColumn("inside", inside).join(before, "part")
    placed = shards.join(starts.select("part", "shard", (F.col("before") + F.col("inside")).alias("start")), ["part", "shard"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                start, names, sizes, matrix = (batch.column(k).slice(at, 1) for k in range(4))
                ids = WaveletMatrix.from_bytes(matrix[0].as_py()).tokens()
                ends = np.cumsum(sizes.flatten().to_numpy())
                begins = np.concatenate([[0], ends[:-1]])
                tokens = [ids[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [names.flatten(), pa.array(begins + start[0].as_py()), pa.array(tokens, pa.binary())],
                    names=["doc_id", "start", "tokens"],
                )

    chosen = placed.select("start", "doc_ids", "sizes", "matrix")
    return chosen.mapInArrow(decode, f"doc_id {doc_id}, start bigint, tokens binary")
