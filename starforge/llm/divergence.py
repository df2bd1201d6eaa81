"""How much the word use of sources differs, priced term by term with exact integers.

Per language, every term held by enough documents has a smoothed probability in each source.  Two
sources diverge by a chi-square price summed over all terms.  The price of a term depends only on its
two counts, so it is enough to know how many terms have count a in one source and count b in the other.

1. Terms are counted per (language, source).
2. Terms of similar frequency are dealt to blocks.  A block is written as one-hot columns, one for each
   (source, count) found in it, count 0 included.  The product of this matrix with its transpose is the
   joint table of every pair of sources.
3. Each cell of a joint table is priced once, and the prices are summed over blocks.

Rare terms, nearly all of a vocabulary, have few counts, so their many blocks have few columns.  No task
holds more than BLOCK_TERMS terms, and COLUMNS columns of them (or one source) on either side of a product.

NULL texts, languages and sources are read as empty strings.  Repeated rows count as often as they stand
there.  An empty table gives no rows.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.sizes import broadcast_if_small
from starforge.llm.words import lower_ascii, text_blocks
from starforge.session import warehouse_root

SCALE = 1_000_000_000
BLOCK_TERMS = 8192
COLUMNS = 2048
COUNT_BYTES = 8_000_000

#: Bytes between terms: ASCII that is no letter.
GAP = np.ones(256, bool)
GAP[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _counted(texts: pa.Array, group: np.ndarray):
    """(group, term, occurrences, documents) of each block of texts, as numpy arrays and an array of terms."""
    at = 0
    for block in text_blocks(texts, COUNT_BYTES):
        n = len(block.offsets) - 1
        gap = GAP[block.data]
        start, stop = block.spans(gap)
        if len(start):
            ends = np.concatenate(([0], np.cumsum(stop - start)))
            found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [
                None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(lower_ascii(block.data[~gap]))]).dictionary_encode()
            order = np.argsort(group[at: at + n], kind="stable")  # documents of one group get neighbouring numbers
            place = np.empty(n, np.int64)
            place[order] = np.arange(n)
            key = np.sort((found.indices.to_numpy().astype(np.int64) << 32) | place[block.text_of(start)])
            term, owner = key >> 32, group[at + order[key & 0xFFFFFFFF]]
            new = np.concatenate(([True], (np.diff(term) != 0) | (np.diff(owner) != 0)))
            first = np.flatnonzero(new)
            docs = np.add.reduceat(np.concatenate(([True], np.diff(key) != 0)).astype(np.int64), first)
            yield owner[first], found.dictionary.take(pa.array(term[first])), np.diff(np.append(first, len(key))), docs
        at += n


def count_terms(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term, and the documents that hold it.

    A term is a run of letters and characters beyond ASCII, with A-Z in lower case.  Each language and
    source also has a row with the empty term and no occurrences.
    """

    def count(batches):
        for batch in batches:
            pairs = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"]).to_pylist()
            number = {}
            group = np.array([number.setdefault((p["lang"], p["source"]), len(number)) for p in pairs], np.int64)
            lang, source = (pa.array([g[i] for g in number], pa.string()) for i in (0, 1))
            none = np.zeros(len(number), np.int64)
            for owner, term, n, held in [(np.arange(len(number)), pa.array([b""] * len(number)), none, none), *_counted(batch["text"], group)]:
                owner = pa.array(owner)
                yield pa.RecordBatch.from_arrays([lang.take(owner), source.take(owner), term.cast(pa.binary()).cast(pa.string()), pa.array(n), pa.array(held)],
                                                 names=["lang", "source", "term", "n", "docs"])

    text = lambda name: F.coalesce(docs[name].cast("string"), F.lit(""))
    rows = docs.select(text(text_col).alias("text"), text(lang_col).alias("lang"), text(source_col).alias("source"))
    return (rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def probability(n: Column, room: Column) -> Column:
    """1 + floor(SCALE * (n + 1) / room), exact at any count."""
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)")
    return F.lit(1).cast("long") + F.call_function("div", scaled, room.cast("decimal(20,0)"))


def price(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)."""
    return F.call_function("div", (p - q) * (p - q), q)


def _tiles(width: np.ndarray) -> list[slice]:
    """Consecutive sources that together have at most COLUMNS columns, or one source with more."""
    tiles, start = [], 0
    for i in range(1, len(width) + 1):
        if i == len(width) or width[start: i + 1].sum() > COLUMNS:
            tiles.append(slice(start, i))
            start = i
    return tiles


def joint_prices(owner: np.ndarray, term: np.ndarray, n: np.ndarray, room: list[int]) -> np.ndarray:
    """Matrix of summed prices, source by other source, over the terms of one block.

    ``owner``, ``term`` and ``n`` list the counts above zero; ``room`` is the denominator of each source.
    """
    sources, terms = len(room), int(term.max(initial=-1)) + 1
    # one column for each (source, count); the first of a source is count 0
    level, column = np.unique(np.concatenate((np.arange(sources), owner)) << 40 | np.concatenate((np.zeros(sources, np.int64), n)), return_inverse=True)
    column = column[sources:]
    first = np.searchsorted(level >> 40, np.arange(sources + 1))
    p = np.array([1 + SCALE * (int(c) + 1) // room[s] for s, c in zip(level >> 40, level & ((1 << 40) - 1))], np.int64)
    order = np.argsort(owner, kind="stable")
    of_source = np.searchsorted(owner[order], np.arange(sources + 1))

    def one_hot(tile: slice) -> np.ndarray:
        base = first[tile.start]
        out = np.zeros((terms, first[tile.stop] - base), np.float32)
        out[:, first[tile] - base] = 1
        own = order[of_source[tile.start]: of_source[tile.stop]]
        out[term[own], first[owner[own]] - base] = 0
        out[term[own], column[own] - base] = 1
        return out

    total = np.zeros((sources, sources), np.int64)
    tiles = _tiles(np.diff(first))
    for i, a in enumerate(tiles):
        left, pa_ = one_hot(a), p[first[a.start]: first[a.stop], None]
        for b in tiles[i:]:
            joint = (left.T @ (left if b is a else one_hot(b))).astype(np.int64)
            pb = p[None, first[b.start]: first[b.stop]]
            square = (pa_ - pb) ** 2
            summed = lambda priced: np.add.reduceat(np.add.reduceat(joint * priced, first[a] - first[a.start], axis=0), first[b] - first[b.start], axis=1)
            total[a, b] = summed(square // pb)
            total[b, a] = summed(square // pa_).T
    return total


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` has the divergence from every other source of the language; part ``term`` the terms that
    are more frequent in the source than in the whole language, the first ``top_terms`` by price.  Terms in
    fewer than ``min_docs`` documents of the language are left out.  Ties are ranked by the bytes of the item.
    """
    spark = docs.sparkSession
    folder = f"{warehouse_root(spark)}/term-counts/{uuid.uuid4().hex}"
    count_terms(docs, text_col, lang_col, source_col).write.parquet(f"{folder}/all", compression="zstd")
    counts = spark.read.parquet(f"{folder}/all")
    frequency = F.floor(F.log2("lang_n")).cast("int").alias("frequency")
    kept = (counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).select("lang", "term", "lang_n", frequency))
    counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n", "frequency").write.parquet(f"{folder}/kept", compression="zstd")
    held = spark.read.parquet(f"{folder}/kept")

    # one row per source: the denominators of its own and its language's probabilities
    classes = (held.groupBy("lang", "term", "frequency").agg(F.first("lang_n").alias("lang_n"))
               .groupBy("lang", "frequency").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_n")))
    langs = classes.groupBy("lang").agg(F.sum("terms").alias("v"), (F.sum("lang_n") + F.sum("terms")).alias("lang_room"))
    sizes = held.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = counts.where("term = ''").select("lang", "source")
    rooms = groups.join(sizes, ["lang", "source"], "left").join(langs, "lang").select(
        "lang", "source", (F.coalesce("n", F.lit(0)) + F.col("v")).alias("room"), "lang_room")

    by_group = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    p, q = probability(F.col("n"), F.col("room")), probability(F.col("lang_n"), F.col("lang_room"))
    terms = (held.join(rooms, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q"))
             .where("p > q").select("lang", "source", "part", "item", price(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(by_group)).where(F.col("rank") <= top_terms))

    chunks = broadcast_if_small(classes.select("lang", "frequency", F.ceil(F.col("terms") / BLOCK_TERMS).alias("chunks")), 60)
    dealt = held.join(chunks, ["lang", "frequency"]).select(
        "lang", "frequency", F.pmod(F.xxhash64("term"), "chunks").alias("chunk"), "source", "term", "n", F.lit(None).cast("long").alias("room"))
    everywhere = rooms.join(chunks, "lang").select(
        "lang", "frequency", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"), "source", F.lit(None).cast("string").alias("term"),
        F.lit(0).cast("long").alias("n"), "room")

    def priced(table: pa.Table) -> pa.Table:
        marks = table.filter(table["room"].is_valid())
        names = marks["source"].combine_chunks()
        found = table.filter(table["term"].is_valid())
        owner = pc.index_in(found["source"], value_set=names).to_numpy().astype(np.int64)
        term = found["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        total = joint_prices(owner, term, found["n"].to_numpy(), marks["room"].to_pylist())
        source, item = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(source), pa.string()), "source": names.take(pa.array(source)),
                         "item": names.take(pa.array(item)), "value": total[source, item]})

    prices = dealt.union(everywhere).groupBy("lang", "frequency", "chunk").applyInArrow(priced, "lang string, source string, item string, value long")
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source != item")  # languages without kept terms have them too
    pairs = (prices.union(others.select("lang", "source", "item", F.lit(0).cast("long"))).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(by_group)))
    return pairs.union(terms)
