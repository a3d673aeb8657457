"""The prefix tree of conversations, peeled from its deepest turns to the root.

Conversations that begin alike share the work of their common turns when a
model scores or caches them.  A conversation is the path of its turns, one
fixed-size mark each.  From the greatest depth upwards, conversations that end
at a depth merge with the nodes that came up from below; then every node loses
its last turn, and equal rests are one node.  What a node sums up over its
subtree is complete at the moment when the node is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickpulse.llm.texts import stored
from clickpulse.session import work_dir

#: Bytes of a turn in a path: a 128-bit hash of role and text, and the text's number of words.
_MARK = 20
#: Bytes of the distinct paths in a branch that one task peels.
BRANCH_BYTES = 1 << 22
_ROWS_AT_ONCE = 8192
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_marks(role: str = "role", text: str = "text") -> Column:
    """A turn's mark as hex digits; null counts as empty."""
    said, by = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    words = F.regexp_count(said, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.concat(F.md5(F.concat_ws(":", F.length(by), by, said)), F.lpad(F.hex(words), 8, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path)`` for each conversation of ``turns`` ``(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, null first; equal ones by a hash of role and
    text.  ``conversations`` names further conv_ids, which may have no turns.
    Turns without a conv_id belong to no conversation and are left out.
    """
    marks = turns.where("conv_id is not null").select("conv_id", F.struct("turn", turn_marks().alias("mark")).alias("at"))
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id is not null")
        marks = marks.unionByName(silent, allowMissingColumns=True)
    listed = marks.groupBy("conv_id").agg(F.array_sort(F.collect_list("at"), _by_turn)["mark"].alias("marks"))
    return listed.select("conv_id", F.unhex(F.array_join("marks", "")).alias("path"))


def _by_turn(a: Column, b: Column) -> Column:
    """Order of two turns, a null one first."""
    order = lambda x, y: F.when(x < y, -1).when(x > y, 1)
    nulls = F.when(a["turn"].isNull() & b["turn"].isNotNull(), -1).when(a["turn"].isNotNull() & b["turn"].isNull(), 1)
    return F.coalesce(nulls, order(a["turn"], b["turn"]), order(a["mark"], b["mark"]), F.lit(0))


def node_id(path: str | Column = "path") -> Column:
    """What identifies the node that a path leads to."""
    return F.unhex(F.md5(path))


def _first(turns: int | Column, path: str = "path") -> Column:
    """The path of the first ``turns`` turns."""
    return F.substring(path, F.lit(1), turns * F.lit(_MARK))


class Node:
    """A node with its members' number and smallest id, and what its subtree sums up to; ``marks`` lead to it."""

    def __init__(self, marks: list[bytes], words: list[int], conv_id: object = None, n_convs: int = 0):
        self.marks, self.words, self.conv_id, self.n_convs = marks, words, conv_id, n_convs
        self.n_children = self.n_leaves = self.saved_tokens = 0

    def merge(self, other: Node) -> None:
        self.conv_id = other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs


def peel_branch(ended: list[tuple], top: int) -> Iterator[dict]:
    """All nodes from depth ``top`` on of conversations that share their first ``top`` turns, deepest first.

    ``ended`` has ``(path, n_convs, conv_id)`` for each distinct path.  The
    node at ``top`` also has its ``path``.
    """
    by_depth: dict[int, list[Node]] = {}
    for path, n_convs, conv_id in ended:
        depth, walked = len(path) // _MARK, hashlib.md5(path[: (top - 1) * _MARK])
        ids = [walked.digest()]
        for at in range((top - 1) * _MARK, len(path), _MARK):
            walked.update(path[at : at + _MARK])
            ids.append(walked.digest())
        words = np.frombuffer(path, np.uint8).reshape(-1, _MARK)[top - 1 :, 16:].copy().view(">u4").ravel().tolist()
        by_depth.setdefault(depth, []).append(Node(ids, words, conv_id, n_convs))
    alive: dict[bytes, Node] = {}
    for depth in range(max(by_depth), top - 1, -1):
        at = depth - top
        for node in by_depth.pop(depth, ()):
            alive.setdefault(node.marks[at + 1], Node(node.marks, node.words)).merge(node)
        above: dict[bytes, Node] = {}
        for name, node in alive.items():
            node.n_leaves = node.n_leaves or 1
            node.saved_tokens += (node.n_convs - 1) * node.words[at]
            row = {"node": name, "parent": node.marks[at], "depth": depth, "path": None}
            yield row | {"conv_id": node.conv_id} | {c: getattr(node, c) for c in _SUMS}
            if depth > top:
                parent = above.setdefault(node.marks[at], Node(node.marks, node.words))
                parent.merge(node)
                parent.n_children += 1
                parent.n_leaves += node.n_leaves
                parent.saved_tokens += node.saved_tokens
        alive = above


def _small_branches(ended: DataFrame) -> DataFrame:
    """``ended`` with ``top``: the depth from which the branch that a path is in is small enough for one task.

    Tried are powers of two.  Null for a path that ends higher up.
    """
    depth = F.length("path") / _MARK
    powers = F.transform(F.sequence(F.lit(0), F.floor(F.log2(depth)).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    asked = ended.where("length(path) > 0").select("path", F.explode(powers).alias("top"))
    asked = asked.select(node_id().alias("end"), F.length("path").alias("size"), "top", node_id(_first(F.col("top"))).alias("node"))
    large = asked.groupBy("top", "node").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("paths"))
    large = large.where((F.col("size") > BRANCH_BYTES) & (F.col("paths") > 1)).select("top", "node")
    deeper = asked.join(large, ["top", "node"]).groupBy("end").agg((2 * F.max("top")).alias("top"))
    placed = ended.withColumn("end", node_id()).join(deeper, "end", "left").drop("end")
    top = F.coalesce("top", F.lit(1))
    return placed.withColumn("top", F.when(depth >= top, top))


def _peeled_branches(ended: DataFrame) -> DataFrame:
    """The nodes of all small branches of ``ended`` (see ``_small_branches``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch, paths, rows = None, [], []

        def nodes() -> Iterator[dict]:
            for row in peel_branch(paths, branch[0]):
                yield row | {"path": paths[0][0][: branch[0] * _MARK]} if row["depth"] == branch[0] else row

        for batch in batches:
            for top, node, path, n_convs, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if (top, node) != branch:
                    rows += nodes() if paths else ()
                    branch, paths = (top, node), []
                paths.append((path, n_convs, conv_id))
                if len(rows) > _ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, made)
                    rows = []
        rows += nodes() if paths else ()
        yield pa.RecordBatch.from_pylist(rows, made)

    schema = StructType.fromDDL(nodes_schema(ended))
    made = to_arrow_schema(schema)
    branch = ended.where("top is not null").select("top", node_id(_first(F.col("top"))).alias("node"), "path", "n_convs", "conv_id")
    return branch.repartition("top", "node").sortWithinPartitions("top", "node").mapInArrow(run, schema)


def peel(paths: DataFrame) -> DataFrame:
    """All nodes of the prefix tree of ``paths`` ``(conv_id, path)``.

    ``(node, depth, conv_id, parent, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens)``: a node has as members the ``n_convs``
    conversations that begin with its turns, and as ``conv_id`` the smallest
    of them.  ``n_leaves`` counts the childless nodes of its subtree, itself
    included, and ``saved_tokens`` the words that need not be read again if
    each turn in the subtree is read once for all members.  The root has no
    turns and no parent.  No conversations make no nodes.

    Branches that are small from some depth on are peeled to there in one
    task each.  Above, where branches are large, each depth is one job over
    all nodes at that depth.
    """
    spark = paths.sparkSession
    ended = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    ended = stored(_small_branches(stored(ended, "ended-conversations")), "branches")
    levels = work_dir(spark, "prefix-levels")
    _peeled_branches(ended).write.parquet(f"{levels}/level=branches")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def upwards(nodes: DataFrame) -> DataFrame:
        return nodes.select(
            _first(F.col("depth") - 1).alias("path"), "conv_id", "n_convs", one.alias("n_children"), "n_leaves", "saved_tokens"
        )

    schema = nodes_schema(paths)
    tops = spark.read.schema(schema).parquet(f"{levels}/level=branches").where("path is not null")
    rest = ended.where("top is null").withColumn("depth", (F.length("path") / _MARK).cast("int"))
    deepest = rest.select("depth").unionByName(tops.select((F.col("depth") - 1).alias("depth"))).agg(F.max("depth")).first()[0]
    below = None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        here = rest.where(F.col("depth") == depth).select(
            "path", "conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens")
        )
        both = here.unionByName(upwards(tops.where(F.col("depth") == depth + 1)))
        both = both if below is None else both.unionByName(upwards(below))
        merged = both.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _SUMS))
        words = F.conv(F.hex(F.substring("path", -4, 4)), 16, 10).cast("long") if depth else zero
        at = f"{levels}/level={depth}"
        merged.select(
            node_id().alias("node"),
            (node_id(_first(F.lit(depth - 1))) if depth else F.lit(None).cast("binary")).alias("parent"),
            F.lit(depth).alias("depth"),
            "path",
            "conv_id",
            "n_convs",
            "n_children",
            F.when(F.col("n_children") == 0, one).otherwise(F.col("n_leaves")).alias("n_leaves"),
            (F.col("saved_tokens") + (F.col("n_convs") - 1) * words).alias("saved_tokens"),
        ).write.parquet(at)
        below = spark.read.schema(schema).parquet(at)
    found = spark.read.schema(schema).parquet(levels).drop("path", "level").withColumn("depth", F.col("depth").cast("long"))
    return found.join(found.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")


def nodes_schema(paths: DataFrame) -> str:
    conv_id = paths.schema["conv_id"].dataType.simpleString()
    return f"node binary, parent binary, depth int, path binary, conv_id {conv_id}, " + ", ".join(f"{c} bigint" for c in _SUMS)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree (see ``peel``), and ``(conv_id, node)``: where each conversation ends.

    Null roles and texts are empty.  See ``conversation_paths`` for the inputs.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    return peel(paths), paths.select("conv_id", node_id().alias("node"))
