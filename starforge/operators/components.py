"""Connected components of a link table that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or else smaller) neighbours to its smallest neighbour, itself included."""
    both = links.union(links.select("b", "a")) if larger else links
    both = both.toDF("node", "other")  # not larger: links run from the larger node to the smaller
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    tied = both.join(least, "node")
    if larger:
        tied = tied.where("other > node").select("other", "least")
    else:
        tied = tied.select("other", "least").union(least.select("node", "least"))
    return tied.toDF("a", "b").where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in the links (a, b); component is the smallest node reachable.

    Alternates large-star and small-star steps until every node points at its component's
    smallest node; the number of steps grows with the logarithm of the component size.  Each
    step is written to the checkpoint folder, so a lost executor repeats one step at most.
    Links to itself, repeated links and NULL ends say nothing; no links give an empty table.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = links.toDF("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        now = _stars(_stars(now, larger=True), larger=False).checkpoint()
        seen = now.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.try_sum(F.hash("a", "b"))).first()
        if seen == state:
            break
        state = seen
    roots = now.select("b").distinct()
    return now.union(roots.select("b", "b")).toDF("node", "component")
