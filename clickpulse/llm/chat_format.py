"""Training texts from reply trees: the best-scored branches, each as one conversation.

Messages name the message that they reply to.  Repeated self-joins double the
step of each message's pointer towards the root, so that a tree of depth d
takes about log2(d) joins; the same pointers then list every message on the
way from a chosen leaf to its root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.texts import stored

TRAINED_ROLE = "assistant"
_HEAD, _END = "### ", "</turn>"


def escape(text: Column) -> Column:
    """Put a backslash into every control string of the template, one more where there are some."""
    return F.regexp_replace(F.regexp_replace(text, r"(\\*)### ", r"\\$1### "), r"<(\\*)/turn>", r"<\\$1/turn>")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(F.regexp_replace(text, r"\\(\\*)### ", "$1### "), r"<\\(\\*)/turn>", "<$1/turn>")


def thread_messages(turns: DataFrame) -> DataFrame:
    """Reply trees without branches from ``turns`` ``(conv_id, turn, role, text)``.

    Each row replies to the one before it by turn.  Null turns come last; equal
    turns are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    place = F.row_number().over(order).cast("long")
    reply = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return turns.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text").select(
        "tree_id", "message_id", reply.alias("reply_to"), "role", "text", F.lit(1.0).alias("score")
    )


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """``(tree_id, leaf, message_id, back)``: the messages of each tree's ``per_tree`` best branches.

    A branch runs from a root to a leaf; its score is the mean of its
    messages' scores (null: 0), longer ones and then smaller leaf ids first
    among equals.  ``back`` counts the steps from the leaf.  A message whose
    ``reply_to`` isn't in the tree is a root.  Messages that reply to each
    other in a circle have no root and are left out.  Of rows that repeat a
    message_id one counts.  Messages with a null tree_id are one tree.
    """
    key = ["tree_id", "message_id"]
    messages = messages.withColumn("tree_id", F.struct("tree_id"))  # joins match a null inside a struct
    known = messages.select("tree_id", F.col("message_id").alias("up")).distinct()
    parents = messages.select(*key, F.col("reply_to").alias("up"), F.coalesce("score", F.lit(0.0)).alias("sum"))
    parents = parents.dropDuplicates(key)
    rooted = parents.join(known.withColumn("has", F.lit(True)), ["tree_id", "up"], "left")
    step = stored(
        rooted.select(*key, F.when(F.col("has"), F.col("up")).alias("up"), "sum", F.lit(1).cast("long").alias("length")),
        "replies",
    )
    answered = step.where("up is not null").select("tree_id", F.col("up").alias("message_id"))
    leaves = step.select(*key).join(answered, key, "left_anti")
    steps, ended, most = [], step.where("up is null"), step.count()
    while len(steps) <= most.bit_length() and not step.where("up is not null").isEmpty():
        steps.append(step.where("up is not null").select(*key, "up"))
        above = step.where("up is not null").unionByName(ended)
        above = above.toDF("tree_id", "up", "up2", "sum2", "length2")
        moved = step.where("up is not null").join(above, ["tree_id", "up"]).select(
            *key, F.col("up2").alias("up"), (F.col("sum") + F.col("sum2")).alias("sum"), (F.col("length") + F.col("length2")).alias("length")
        )
        step = stored(moved, "replies")
        ended = ended.unionByName(step.where("up is null"))
    mean = (F.col("sum") / F.col("length")).desc()
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(mean, F.desc("length"), "message_id"))
    best = ended.join(leaves, key).withColumn("rank", rank).where(F.col("rank") <= per_tree)
    found = best.select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("back"))
    for power in range(len(steps) - 1, -1, -1):
        here = F.struct("message_id", "back")
        there = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("message_id"), (F.col("back") + (1 << power)).alias("back")))
        both = found.join(steps[power], key, "left").select("tree_id", "leaf", F.explode(F.array_compact(F.array(here, there))).alias("at"))
        found = both.select("tree_id", "leaf", "at.*")
    return found.withColumn("tree_id", F.col("tree_id.tree_id"))


def format_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One row per chosen branch: ``(tree_id, leaf, formatted, loss_spans)``.

    A turn is ``### role``, a line break, the text and ``</turn>`` with a line
    break.  Control strings inside texts and roles are escaped reversibly; a
    null text or role is empty.  ``loss_spans`` are the ``(start, size)`` in
    characters, from 0, of the assistant's texts, which training should
    predict.  Messages with a null tree_id are one tree.
    """
    role = F.regexp_replace(F.regexp_replace(F.coalesce("role", F.lit("")), r"\\", r"\\b"), "\n", r"\\n")
    head, body = F.concat(F.lit(_HEAD), escape(role), F.lit("\n")), escape(F.coalesce("text", F.lit("")))
    rows = messages.dropDuplicates(["tree_id", "message_id"]).select(
        F.struct("tree_id").alias("tree_id"), "message_id", head.alias("head"), body.alias("body"), F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False)).alias("trained")
    )
    turn = F.concat("head", "body", F.lit(_END + "\n"))
    path = Window.partitionBy("tree_id", "leaf").orderBy(F.desc("back"))
    before = F.coalesce(F.sum(F.length("turn")).over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen = branches(messages, per_tree).withColumn("tree_id", F.struct("tree_id"))
    placed = chosen.join(rows, ["tree_id", "message_id"]).withColumn("turn", turn)
    span = F.when(F.col("trained"), F.struct((F.col("before") + F.length("head")).alias("start"), F.length("body").cast("long").alias("size")))
    listed = placed.withColumn("before", before).select("tree_id", "leaf", F.struct("before", "turn", span.alias("span")).alias("row"))
    grouped = listed.groupBy("tree_id", "leaf").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return grouped.select(
        "tree_id.tree_id", "leaf", F.array_join("rows.turn", "").alias("formatted"), F.array_compact("rows.span").alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, as they were before formatting."""
    turns = F.split(formatted, f"{_END}\n")
    turns = F.slice(turns, 1, F.size(turns) - 1)
    role = lambda turn: unescape(F.substring_index(F.substr(turn, F.lit(len(_HEAD) + 1)), "\n", 1))
    plain = lambda turn: F.regexp_replace(F.regexp_replace(role(turn), r"\\n", "\n"), r"\\b", r"\\")
    text = lambda turn: unescape(F.substr(turn, F.instr(turn, "\n") + 1))
    return F.transform(turns, lambda turn: F.struct(plain(turn).alias("role"), text(turn).alias("text")))


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order, as they were before formatting."""
    return F.transform(loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["size"].cast("int"))))
