"""Divergence of sources against plain counting, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starforge.llm import divergence

SCHEMA = "text string, lang string, source string, term string, n string"


def plain_divergence(rows, min_docs=3, top_terms=200):
    held, counts, whole = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        whole[lang].update(terms)
        held[lang].update(set(terms))
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = sorted(t for t, n in held[lang].items() if n >= min_docs)
        chance = lambda c: [1 + 10**9 * (c[t] + 1) // (sum(c[t] for t in kept) + len(kept)) for t in kept]
        own = {s: chance(c) for (where, s), c in counts.items() if where == lang}
        q = chance(whole[lang])
        price = lambda a, b: (a - b) ** 2 // b
        for source, p in own.items():
            pairs = [(-sum(map(price, p, r)), other.encode()) for other, r in own.items() if other != source]
            terms = [(-price(a, b), t.encode()) for a, b, t in zip(p, q, kept) if counts[lang, source][t] and a > b]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:top_terms])):
                out += [(lang, source, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(sorted(found))]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["Stone", "stone", "Éclair", "éclair", "großes", "b2b", "река", "x", *(f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9))]
    text = lambda: " ".join(rng.choice(words[: rng.choice([5, 20, 90])]) for _ in range(rng.randrange(60)))
    rows = [(text(), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "é", None])) for _ in range(150)]
    rows += [("stone " * 30_000, "en", "a"), (None, "en", "no text"), ("", "fr", "a"), ("only here", "fr", "b"), rows[0], rows[0], (" 12 \n", None, None)]
    return rows


@pytest.mark.parametrize("terms, columns", [(8192, 2048), (7, 5)])
def test_divergence_equals_plain_counting(spark, rows, monkeypatch, terms, columns):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", terms)
    monkeypatch.setattr(divergence, "COLUMNS", columns)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in divergence.source_divergence(docs, top_terms=20).collect())
    assert got == plain_divergence(rows, top_terms=20)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_joint_prices_of_one_hot_columns():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 4, (6, 40)) * rng.integers(0, 2, (6, 40)) * 1000
    counts[0] = 1
    owner, term = np.nonzero(counts)
    room = [int(c.sum()) + 40 for c in counts]
    p = [[1 + divergence.SCALE * (int(c) + 1) // r for c in row] for row, r in zip(counts, room)]
    want = [[sum((a - b) ** 2 // b for a, b in zip(x, y)) for y in p] for x in p]
    assert divergence.joint_prices(owner, term, counts[owner, term], room).tolist() == want
