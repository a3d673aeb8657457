"""Connected components of a graph given as edges, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.texts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` ``(a, b)``.

    Each round joins every node to the neighbour (or itself) that is first in
    an order drawn anew for the round, and goes on with the edges between the
    joined nodes.  The drawn order makes long chains shrink by a constant
    share per round, so the rounds grow with the logarithm of the graph.
    ``component`` is one node of the component.  Self loops and repeated
    edges change nothing; no edges give no rows.
    """
    # Both directions come from one evaluation: edges found anew could be others that join the same nodes.
    turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = edges.select(F.inline(F.array(F.struct("a", "b"), turned)))
    rest = stored(both.where("a <> b").distinct(), "edges")
    steps = []
    while not rest.isEmpty():
        turn = F.lit(len(steps))
        order = lambda c: F.struct(F.xxhash64(c, turn).alias("drawn"), F.col(c).alias("node"))
        first = rest.groupBy("a").agg(F.min(order("b")).alias("other"))
        into = F.least(F.col("other"), order("a"))
        step = stored(first.select(F.col("a").alias("node"), into["node"].alias("into")), "joined")
        steps.append(step)
        left = rest.join(step.toDF("a", "a2"), "a").join(step.toDF("b", "b2"), "b")
        rest = stored(left.where("a2 <> b2").select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct(), "edges")
    if not steps:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop().toDF("node", "component")
    while steps:
        later = found.toDF("into", "component")
        found = steps.pop().join(later, "into", "left").select("node", F.coalesce("component", "into").alias("component"))
    return found
