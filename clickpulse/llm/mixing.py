"""Mixing sources to target weights, to the word where the documents allow it.

Each source gets a word budget.  Whole passes over the source fill most of
it.  For the rest, documents are counted by exact length and the same share of
every length is taken; a bounded knapsack chooses the last few so that the
lengths add up to the budget.  Which documents of a length are taken is decided
by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.ranking import global_positions
from clickpulse.llm.texts import stored, text_function
from clickpulse.session import checkpoint_root

WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
SEED = 42
#: Documents of mean length that are left to the knapsack, and the most words that it fills.
_LAST_DOCUMENTS = 8
_SPAN = 1 << 18
#: Groups of the hash, so that no task ranks all documents of a length.
_BINS = 1024


def choose_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = SEED) -> np.ndarray:
    """How many documents of each length to take so that the lengths add up to ``budget`` or just below.

    Takes the same share of every length, whatever the number of documents.
    What rounding leaves over is carried from length to length, starting at
    random, so a length with one document has its chance too.  The last few
    documents are chosen to fill the budget exactly; where they can't, more are
    left to that choice.
    """
    total = int(lengths @ counts)
    if budget <= 0 or not total:
        return np.zeros(len(lengths), np.int64)
    if budget >= total:
        return counts.copy()
    kept_back, best = _LAST_DOCUMENTS * total // int(counts[lengths > 0].sum()), None
    while True:
        taken = _fill(lengths, counts, budget, min(kept_back, _SPAN // 2), np.random.default_rng(seed))
        if best is None or lengths @ taken > lengths @ best:
            best = taken
        if lengths @ best == budget or kept_back >= min(budget, _SPAN // 2):
            return best
        kept_back *= 4


def _fill(lengths: np.ndarray, counts: np.ndarray, budget: int, kept_back: int, drawn: np.random.Generator) -> np.ndarray:
    """``choose_lengths`` with about ``kept_back`` words left to the knapsack."""
    taken, total = np.zeros(len(lengths), np.int64), int(lengths @ counts)
    rest, ahead, carried = budget, total, drawn.random()
    for k in np.argsort(-lengths, kind="stable"):  # the shorter ones make up for what a long document takes
        length, count = int(lengths[k]), int(counts[k])
        share = min(1, max(0, rest - kept_back) / ahead) if length else budget / total
        whole, carried = divmod(count * share + carried, 1)
        taken[k] = min(int(whole), count, rest // length if length else count)
        rest -= int(taken[k]) * length
        ahead -= count * length
    mixed = np.argsort(drawn.exponential(size=len(lengths)) / np.maximum(counts - taken, 0.5), kind="stable")
    for k in mixed:
        if lengths[k] and rest > _SPAN:
            more = min(int(counts[k] - taken[k]), rest // int(lengths[k]))
            taken[k] += more
            rest -= more * int(lengths[k])
    if rest > _SPAN:  # no document left is short enough
        return taken
    reach, everything = 1, (1 << (rest + 1)) - 1
    by, size = np.full(rest + 1, -1, np.int64), np.zeros(rest + 1, np.int64)
    left, several = counts - taken, 1
    while several <= rest and not reach >> rest & 1:
        for k in mixed:
            some = min(several, int(left[k]))
            if not some or not lengths[k] or some * int(lengths[k]) > rest:
                continue
            grown = reach | reach << some * int(lengths[k]) & everything
            new = np.frombuffer((grown ^ reach).to_bytes(rest // 8 + 1, "little"), np.uint8)
            at = np.flatnonzero(np.unpackbits(new, bitorder="little"))
            by[at], size[at] = k, some
            reach, left[k] = grown, left[k] - some
            if reach >> rest & 1:
                break
        several *= 2
    at = reach.bit_length() - 1
    while at:
        taken[by[at]] += size[at]
        at -= int(size[at] * lengths[by[at]])
    return taken


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = MAX_PASSES) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes`` ``(source, size)``.

    Sources in the order of their names, null last, take turns at ``weights``
    and share all words by weight.  No target exceeds ``passes`` times the
    source; what is over goes to the others by weight.
    """
    checkpoint_root(sizes.sparkSession)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = global_positions(totals, [F.col("source").asc_nulls_last()], "place", start=0)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    table = stored(placed.select("source", "source_size", weight.alias("weight")), "sources")
    most, per_weight = F.col("source_size") * passes, 0.0
    while True:
        full = most <= F.col("weight") * per_weight
        row = table.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(full, most)).alias("full"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        new = ((row["all"] or 0) - (row["full"] or 0)) / row["open"] if row["open"] else per_weight
        if new <= per_weight:
            break
        per_weight = new
    return table.select(
        "source", "source_size", F.least(most.cast("double"), F.col("weight") * per_weight).alias("target")
    )


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of runs of non-blanks in the text (null: 0)."""
    count = text_function("size bigint", lambda: lambda text: (len((text or b"").split()),))
    return docs.withColumn("size", count("text")["size"])


def mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = MAX_PASSES, seed: int = SEED) -> DataFrame:
    """How often to take each document: ``sized`` ``(doc_id, source, size)`` with ``source_size``, ``target``, ``copies``.

    ``copies`` is at most ``passes``.  Documents of one source and length are
    taken in the order of a hash of doc_id and ``seed``; repeated rows of a
    doc_id are taken together.  Reruns agree.
    """
    targets = source_targets(sized, weights, passes)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("long")
    budgets = targets.withColumn("whole", whole).withColumn(
        "budget", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    )
    order = F.xxhash64("doc_id", F.lit(seed))
    hashed = sized.select("source", "size", order.alias("order"), F.pmod(F.shiftright(order, 40), F.lit(_BINS)).alias("bin"))
    bins = stored(hashed.groupBy("source", "size", "bin").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    counts = bins.groupBy("source", "size").agg(F.sum("n").alias("n"))
    known = counts.join(budgets, counts["source"].eqNullSafe(budgets["source"])).drop(budgets["source"])

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        n = choose_lengths(rows["size"].to_numpy(), rows["n"].to_numpy(), int(rows["budget"].iloc[0]), seed)
        return rows[["source", "size"]].assign(take=n)

    fields = "source string, size bigint, take bigint"
    takes = known.select("source", "size", "n", "budget").groupBy("source").applyInPandas(choose, fields)
    same = lambda a, b: a["source"].eqNullSafe(b["source"]) & (a["size"] == b["size"])
    upto = Window.partitionBy("source", "size").orderBy("bin")
    runs = bins.withColumn("upto", F.sum("n").over(upto))
    cut = runs.join(takes, same(runs, takes)).drop(takes["source"]).drop(takes["size"])
    last = stored(
        cut.where("upto >= take and upto - n < take").select(
            "source", "size", F.col("bin").alias("last_bin"), (F.col("take") - F.col("upto") + F.col("n")).alias("places")
        ),
        "last-bins",
    )
    in_last = hashed.join(last, same(hashed, last) & (hashed["bin"] == last["last_bin"])).select(
        hashed["source"], hashed["size"], "order", "bin", "places"
    )
    ranked = in_last.withColumn("rank", F.row_number().over(Window.partitionBy("source", "size", "bin").orderBy("order")))
    limits = ranked.where("rank = places").select("source", "size", F.col("bin").alias("last_bin"), F.col("order").alias("last"))
    out = sized.withColumn("_order", order).withColumn("_bin", F.pmod(F.shiftright(order, 40), F.lit(_BINS)))
    limits, budgets = limits.toDF("_s", "_size", "last_bin", "last"), budgets.withColumnRenamed("source", "_s2")
    out = out.join(limits, out["source"].eqNullSafe(limits["_s"]) & (out["size"] == limits["_size"]), "left")
    out = out.join(budgets, out["source"].eqNullSafe(budgets["_s2"]))
    more = (F.col("_bin") < F.col("last_bin")) | ((F.col("_bin") == F.col("last_bin")) & (F.col("_order") <= F.col("last")))
    copies = F.col("whole") + F.coalesce(more, F.lit(False)).cast("long")
    return out.select(*sized.columns, "source_size", "target", copies.alias("copies"))


def repeat_to_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = MAX_PASSES, seed: int = SEED) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, from not at all to ``passes`` times.

    Null texts and sources are treated as in ``mix``; rows that share a doc_id
    are repeated alike.
    """
    sized = stored(with_sizes(docs.select("doc_id", "source", "text")).drop("text"), "sizes")
    taken = mix(sized, weights, passes, seed).where("copies > 0").groupBy("doc_id").agg(F.max("copies"))
    taken = taken.toDF("_id", "_copies")
    chosen = docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"])).withColumn("_copy", F.sequence(F.lit(1), F.col("_copies")))
    return chosen.withColumn("_copy", F.explode("_copy")).select(*docs.columns)
