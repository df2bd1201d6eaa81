"""Quality rules on repeated passages, from a suffix array over the words of each text.

The suffixes of a text (one per word) are sorted by prefix doubling, and the longest
common prefix (LCP) of neighbours in that order tells for each word how long a passage
starts there that also starts at another word of the text.  The union of those passages
is what the LCP intervals of all maximal repeated passages cover.  A text is rejected if
passages of ``min_repeat_words`` or more cover too much of it, or one of them is too long.

All texts of a block share one sort: equal words of different texts count as different,
so no passage crosses texts.  The work and memory of a task are bounded by a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import SPACE, TextBlock, mixed, span_hashes, text_blocks, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
    "n_repeat_words": "long", "covered_words": "long", "longest_repeat": "long",
}


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage from there that also starts elsewhere."""
    n = len(symbols)
    if n < 2:
        return np.zeros(n, np.int64)
    order = np.argsort(symbols)
    ordered = symbols[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    # rank: place in the order of the first suffix with the same prefix
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, step = [rank], 1
    while True:
        tied = ~new | np.concatenate((~new[1:], [False]))
        places = np.flatnonzero(tied)
        if not len(places):
            break
        at = order[places]
        follow = at + step
        key = np.where(follow < n, rank[np.minimum(follow, n - 1)] + 1, 0) + rank[at] * (n + 1)
        sort = np.argsort(key)
        at, key = at[sort], key[sort]
        order[places] = at
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        new[places] = fresh
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(fresh, places, 0))
        levels.append(rank)
        step *= 2
    common = np.zeros(n - 1, np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for k in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(left, right) < n)
        same = inside[levels[k][left[inside]] == levels[k][right[inside]]]
        common[same] += 1 << k
        left[same] += 1 << k
        right[same] += 1 << k
    longest = np.zeros(n, np.int64)
    longest[order[1:]] = common
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common)
    return longest


def covered(start: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in the union of the spans."""
    edges = np.bincount(start, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def measure(block: TextBlock, min_repeat_words: int) -> dict[str, np.ndarray]:
    """The measures of every text in the block, by name."""
    data, n_texts = block.data, len(block.offsets) - 1
    word, text = words(block, lower=False)
    repeat = repeat_lengths(mixed(word + mixed(text.astype(np.uint64))))
    long = np.flatnonzero(repeat >= min_repeat_words)
    triple = np.flatnonzero(repeat >= 3)
    count = lambda flags: np.bincount(text, weights=flags, minlength=n_texts).astype(np.int64)
    longest = np.zeros(n_texts, np.int64)
    np.maximum.at(longest, text[long], repeat[long])

    space = SPACE[data]
    start, stop = block.spans(data == 10)
    filled = np.concatenate(([0], np.cumsum(~space)))
    has_word = filled[stop] > filled[start]
    start, stop = start[has_word], stop[has_word]
    line_text = block.text_of(start)
    line = mixed(span_hashes(data, start, stop) + mixed(line_text.astype(np.uint64)))
    first = np.unique(line, return_index=True)[1]
    lines = np.bincount(line_text, minlength=n_texts) - np.bincount(line_text[first], minlength=n_texts)
    return {
        "n_words": np.bincount(text, minlength=n_texts),
        "word_chars": block.per_text(~space & ((data & 0xC0) != 0x80)),
        "n_symbols": block.per_text(SYMBOLS[data]),
        "n_dup_lines": lines,
        "n_repeat_words": count(covered(triple, np.full(len(triple), 3), len(word))),
        "covered_words": count(covered(long, repeat[long], len(word))),
        "longest_repeat": longest,
    }


def repetition_measures(text: Column, min_repeat_words: int = 10) -> Column:
    """Struct of word, line and repetition counts of a text.

    ``n_repeat_words`` counts words in three-word windows found twice or more;
    ``covered_words`` those in repeated passages of at least ``min_repeat_words``, and
    ``longest_repeat`` is the length of the longest of these.  A NULL or empty text has
    zeros everywhere.
    """
    schema = pa.struct([(name, pa.int64()) for name in MEASURES])

    def of_batch(texts: pa.Array) -> pa.Array:
        parts = [measure(b, min_repeat_words) for b in text_blocks(texts)]
        if not parts:
            return pa.array([], schema)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[name] for p in parts]).astype(np.int64)) for name in MEASURES],
            fields=list(schema))

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    udf = F.arrow_udf(of_batch, ", ".join(f"{k}: {v}" for k, v in MEASURES.items())).asNondeterministic()
    return udf(text.cast("binary"))


def apply_quality_rules(docs: DataFrame, text_col: str = "text", min_words: int = 50,
                        max_repeat_share: float = 0.5, min_repeat_words: int = 10,
                        max_covered_share: float = 0.3, max_longest_share: float = 0.2,
                        measures_col: str = "measures") -> DataFrame:
    """Add the struct ``measures_col``: the counts, ``base_failed`` and ``kept`` of every row.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_share`` of them in
    repeated three-word windows.  ``kept``: not base_failed, repeated passages cover at most
    ``max_covered_share`` of the words, and the longest is at most ``max_longest_share`` of them.
    NULL and empty texts fail.  Every row stays, repeated rows included, with its other columns.
    """
    m = F.col(measures_col)
    found = docs.withColumn(measures_col, repetition_measures(docs[text_col], min_repeat_words))
    base_failed = (m["n_words"] < min_words) | (m["n_repeat_words"] > max_repeat_share * m["n_words"])
    repetitive = ((m["covered_words"] > max_covered_share * m["n_words"])
                  | (m["longest_repeat"] > max_longest_share * m["n_words"]))
    return found.withColumn(measures_col, F.struct(
        *(m[name].alias(name) for name in MEASURES), base_failed.alias("base_failed"),
        (~base_failed & ~repetitive).alias("kept")))
