"""Benchmark passages in training texts, found by spaced seeds and verified word by word.

A seed hashes six words picked by a fixed mask, so a changed word that the mask skips does no
harm.  With the two masks here every overlap of 14 words with two changed words, of 20 with
three and of 24 with four has an equal seed.  Seeds of texts and benchmark items are joined;
each hit fixes how item and text are aligned, and there all words are compared.

Words are runs of letters and digits in lower case.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASKS = ((0, 1, 2, 4, 5, 6), (0, 3, 6, 8, 9, 10))


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text in order; no words and NULL give an empty array."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(words: Column) -> Column:
    """Array of (place, hash): the seeds of each mask at each word where the mask fits."""

    def of_mask(number: int, mask: tuple[int, ...]) -> Column:
        places = F.when(F.size(words) > mask[-1], F.sequence(F.lit(0), F.size(words) - 1 - mask[-1]))
        seed = lambda i: F.struct(i.alias("place"), F.xxhash64(F.lit(number), *(F.get(words, i + k) for k in mask)).alias("seed"))
        return F.coalesce(F.transform(places, seed), F.array().cast("array<struct<place: int, seed: bigint>>"))

    return F.concat(*(of_mask(n, mask) for n, mask in enumerate(MASKS)))


def _text_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Tells apart rows with one id and different texts."""
    return F.xxhash64(docs[id_col], docs[text_col])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       min_share: float = 0.8, min_run: int = 13) -> DataFrame:
    """(id, text_key, item_id, first_word, same_words, run_words, item_words) per text and item that overlap.

    An item overlaps a text where, aligned on a hit, at least ``min_share`` of the item's words are
    equal, or a passage of at least ``min_run`` equal words has no more than one changed word in five.
    Of several places the best is returned.  Equal rows of ``docs`` are reported once; empty and NULL
    texts, and items of fewer than seven words, overlap nothing.
    """
    key = _text_key(docs, id_col, text_col)
    items = benchmark.select(_text_key(benchmark, item_id_col, item_text_col).alias("item_key"), benchmark[item_id_col].alias("item"),
                             word_hashes(benchmark[item_text_col]).alias("item_words")).distinct()
    item_seeds = items.select("item_key", F.size("item_words").alias("length"), F.inline(_seeds(F.col("item_words")))).withColumnRenamed("place", "item_place")
    rows = docs.select(docs[id_col].alias("id"), key.alias("text_key"), docs[text_col].alias("text"))
    seeds = rows.select("text_key", word_hashes(F.col("text")).alias("words")).select("text_key", F.inline(_seeds(F.col("words"))))
    hits = (seeds.join(item_seeds, "seed")
            .select("text_key", F.struct("item_key", "length", (F.col("place") - F.col("item_place")).alias("shift")).alias("hit"))
            .groupBy("text_key").agg(F.collect_set("hit").alias("hits")))
    # the words of the text under each aligned item; places before or after the text are NULL
    under = lambda h: F.transform(F.sequence(F.lit(0), h["length"] - 1), lambda i: F.when(
        h["shift"] + i >= 0, F.get(F.col("words"), F.greatest(h["shift"] + i, F.lit(0)))))
    aligned = (rows.join(hits, "text_key").select("id", "text_key", "hits", word_hashes(F.col("text")).alias("words"))
               .select("id", "text_key", F.inline(F.transform("hits", lambda h: F.struct(
                   h["item_key"].alias("item_key"), h["shift"].alias("shift"), under(h).alias("under"))))))
    same = F.zip_with("under", "item_words", lambda a, b: F.coalesce(a == b, F.lit(False)))
    # the best passage: an equal word counts 1, a changed one takes 4 away
    step = lambda s, hit: F.when(hit, F.struct((s["score"] + 1).alias("score"), (s["run"] + 1).alias("run"), F.greatest(s["best"], s["run"] + 1).alias("best"))).when(
        s["score"] > 4, F.struct((s["score"] - 4).alias("score"), s["run"].alias("run"), s["best"].alias("best"))).otherwise(
        F.struct(F.lit(0).alias("score"), F.lit(0).alias("run"), s["best"].alias("best")))
    zero = F.struct(F.lit(0).alias("score"), F.lit(0).alias("run"), F.lit(0).alias("best"))
    verified = (aligned.join(items, "item_key")
                .where(F.size("under") == F.size("item_words"))
                .withColumn("same", same)
                .select("id", "text_key", "item", F.greatest("shift", F.lit(0)).alias("first_word"),
                        F.size(F.filter("same", lambda x: x)).alias("same_words"),
                        F.aggregate("same", zero, step, lambda s: s["best"]).alias("run_words"),
                        F.size("same").alias("item_words"))
                .where((F.col("same_words") >= min_share * F.col("item_words")) | (F.col("run_words") >= min_run)))
    best = F.max(F.struct("same_words", "run_words", (-F.col("first_word")).alias("place"), "item_words")).alias("best")
    return verified.groupBy("id", "text_key", "item").agg(best).select(
        F.col("id").alias(id_col), "text_key", F.col("item").alias(item_id_col), (-F.col("best.place")).alias("first_word"),
        "best.same_words", "best.run_words", "best.item_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` that overlap no benchmark item, with all their columns."""
    found = benchmark_overlaps(docs, benchmark, id_col, text_col, **settings).select(F.col("text_key").alias("_key")).distinct()
    return docs.join(found, _text_key(docs, id_col, text_col) == found["_key"], "left_anti")
