"""Mix sources to target weights, as blocks dealt to output shards by a splitting tree.

Each source is cut into blocks of documents by a seeded hash, which also permutes them.  A source
whose target exceeds its size is read again from its first block; of the last pass only as many
blocks are drawn as the target needs, the last block in part.  How many blocks of each source go to
each output shard is decided by a tree: the block counts of all sources are split between the two
halves of the shards by a multivariate hypergeometric draw, and so on down to single shards.  Every
shard then owns its own range of each source's blocks, and its documents are shuffled by a hash.

The tree and the targets work on one row per source; documents are only counted, joined and filtered.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.sizes import broadcast_if_small
from starforge.session import ensure_checkpoint_dir

BLOCK_WORDS = 50_000


def word_count(text: Column) -> Column:
    """Words of a text, parted by spaces, tabs and line breaks; NULL has none."""
    return F.coalesce(F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long") * F.when(text.isNotNull(), 1), F.lit(0).cast("long"))


def target_sizes(sizes: np.ndarray, weights: np.ndarray, max_repeats: int) -> np.ndarray:
    """Share the total size by weight; what exceeds max_repeats times a source goes to the others by weight."""
    total, cap = float(sizes.sum()), sizes.astype(float) * max_repeats
    target, open_ = np.zeros(len(sizes)), sizes > 0
    while open_.any():
        share = np.zeros(len(sizes))
        share[open_] = (total - cap[~open_].sum()) * weights[open_] / weights[open_].sum()
        over = open_ & (share > cap)
        target = np.where(open_, share, cap)
        if not over.any():
            break
        open_ &= ~over
        target[over] = cap[over]
    return target


def split_quotas(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (rows) for each shard (columns): every shard's total is the same within one."""

    def split(counts: np.ndarray, first: int, last: int, rng: np.random.Generator) -> None:
        if last - first == 1:
            out[:, first] = counts
            return
        middle = (first + last) // 2
        total = int(counts.sum())
        left = rng.multivariate_hypergeometric(counts, total * (middle - first) // (last - first), method="marginals")
        split(left, first, middle, rng)
        split(counts - left, middle, last, rng)

    out = np.zeros((len(blocks), shards), np.int64)
    split(np.asarray(blocks, np.int64), 0, shards, np.random.default_rng(seed))
    return out


def _draw(room: float, keys: np.ndarray, sizes: np.ndarray) -> list[int]:
    """Documents of one block, in the order of their keys, that together come nearest to the room."""
    taken, order = [], np.argsort(keys, kind="stable")
    for i in order:
        if sizes[i] <= room:
            taken.append(int(keys[i]))
            room -= sizes[i]
    chosen = set(taken)
    left = [i for i in order if int(keys[i]) not in chosen and sizes[i] < 2 * room]
    return taken + [int(keys[min(left, key=lambda i: sizes[i])])] if left else taken


def source_plan(sized: DataFrame, weights: Sequence[float], max_repeats: int, shards: int, seed: int, block_words: int) -> DataFrame:
    """One row per source: sizes, target, whole passes, blocks of the last pass, and each shard's blocks."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))

    def targets(parts):
        parts = list(parts)
        if not parts:  # no documents
            return
        rows = pd.concat(parts, ignore_index=True)
        rows = rows.iloc[sorted(range(len(rows)), key=lambda i: (rows.source[i] is None, (rows.source[i] or "").encode()))]
        weight = np.array([weights[i % len(weights)] for i in range(len(rows))], float)
        rows["target"] = target_sizes(rows.source_size.to_numpy(), weight, max_repeats)
        rows["blocks"] = -(-(rows.source_size + rows.n) // block_words)
        rows["passes"] = np.where(rows.source_size > 0, rows.target // rows.source_size.clip(lower=1), 0).astype(np.int64)
        rows["rest"] = rows.target - rows.passes * rows.source_size
        yield rows.drop(columns="n")

    planned = totals.repartition(1).mapInPandas(
        targets, "source string, source_size long, target double, blocks long, passes long, rest double").checkpoint()
    placed = sized.join(broadcast_if_small(planned, 200), sized["source"].eqNullSafe(planned["source"])).select(
        planned["source"], "key", "size", "rest", F.pmod("key", "blocks").alias("block"))
    by_block = placed.groupBy("source", "block", "rest").agg(F.sum("size").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = (by_block.withColumn("before", before).where("before < rest").groupBy("source")
            .agg(F.max_by(F.struct("block", (F.col("rest") - F.col("before")).alias("room")), "block").alias("last")))
    last = last.select(F.col("source").alias("last_source"), F.col("last.block").alias("last_block"), F.col("last.room").alias("room")).checkpoint()

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        chosen = _draw(float(rows.room[0]), rows.key.to_numpy(), rows["size"].to_numpy())
        return pd.DataFrame({"source": [rows.source[0]], "last_block": [rows.last_block[0]], "chosen": [chosen]})

    drawn = (placed.join(broadcast_if_small(last, 200), placed["source"].eqNullSafe(last["last_source"]) & (placed["block"] == last["last_block"]))
             .groupBy("source", "last_block", "room", "key").agg(F.sum("size").alias("size"))
             .groupBy("source", "last_block").applyInPandas(draw, "source string, last_block long, chosen array<long>"))

    def quotas(parts):
        parts = list(parts)
        if not parts:  # no documents
            return
        rows = pd.concat(parts, ignore_index=True).sort_values("source", na_position="last", ignore_index=True)
        last_block = rows.last_block.fillna(-1).astype(np.int64)
        counts = split_quotas((rows.passes * rows.blocks + last_block + 1).to_numpy(), shards, seed)
        rows["shard_ends"] = list(np.cumsum(counts, axis=1))
        rows["last_block"] = last_block
        rows["chosen"] = [[] if c is None else list(c) for c in rows.chosen]
        yield rows.drop(columns="rest")

    both = planned.join(drawn.withColumnRenamed("source", "_source"), planned["source"].eqNullSafe(F.col("_source")), "left").drop("_source")
    return both.repartition(1).mapInPandas(
        quotas, "source string, source_size long, target double, blocks long, passes long, last_block long, chosen array<long>, shard_ends array<long>")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, shards: int = 8, seed: int = 17,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block_words: int = BLOCK_WORDS,
             plan_col: str = "mix") -> DataFrame:
    """Add to every row the struct ``plan_col``: size, source_size, target (words) and shards.

    ``shards`` has the output shard of each copy the mix takes: none if the row is left out, up to
    ``max_repeats`` if its source is repeated.  Sources weigh as ``weights`` in turn, in the order of
    their code points, NULL last, and share the words of all texts.  The same rows give the same mix.
    Empty and NULL texts have no words; they go with their block.  Equal rows are taken together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.xxhash64(F.lit(seed), docs[id_col], docs[text_col])
    sized = docs.select(docs[source_col].cast("string").alias("source"), key.alias("key"), word_count(docs[text_col]).alias("size")).checkpoint()
    plan = source_plan(sized, weights, max_repeats, shards, seed, block_words)
    p = broadcast_if_small(plan.select(F.struct(*plan.columns).alias("_plan")), 200 + 8 * shards + block_words)
    block = F.pmod("_key", "_plan.blocks")
    last = (block < F.col("_plan.last_block")) | ((block == F.col("_plan.last_block")) & F.array_contains("_plan.chosen", F.col("_key")))
    copies = F.col("_plan.passes") + last.cast("long")
    shard = lambda copy: F.size(F.filter("_plan.shard_ends", lambda end: end <= copy * F.col("_plan.blocks") + block))
    taken = F.when(copies > 0, F.transform(F.sequence(F.lit(0).cast("long"), copies - 1), shard)).otherwise(F.array().cast("array<int>"))
    joined = docs.withColumn("_key", key).join(p, docs[source_col].cast("string").eqNullSafe(F.col("_plan.source")))
    return joined.withColumn(plan_col, F.struct(
        word_count(docs[text_col]).alias("size"), "_plan.source_size", "_plan.target", taken.alias("shards"))).drop("_key", "_plan")


def mix_sources(docs: DataFrame, shards: int = 8, shard_col: str = "mix_shard", seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", **settings) -> DataFrame:
    """The mix itself: each row as often as it is taken, with its output shard, shuffled inside shards.

    Other columns are kept whatever their names.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), docs[source_col].alias("source"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    planned = plan_mix(rows, shards=shards, seed=seed, id_col="id", text_col="text", source_col="source", **settings)
    copies = planned.select("row", F.xxhash64(F.lit(seed), "id", "text").alias("key"), F.posexplode("mix.shards").alias("copy", "shard"))
    dealt = copies.select("row", "shard", F.xxhash64("key", "copy").alias("order"))
    tasks = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)  # of each shard
    return (dealt.repartition("shard", F.pmod("order", F.lit(tasks))).sortWithinPartitions("shard", "order")
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() != shard_col.lower()], F.col("shard").alias(shard_col)))
