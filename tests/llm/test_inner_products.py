"""Top-k search against all products, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import inner_products

SCHEMA = "vec_id long, embedding array<float>, vector string, length int"


def plain_search(rows, k, every):
    good = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for query, q in {(i, tuple(v)) for i, v in good if i % every == 0}:
        scores = sorted((-int(np.dot(v, q)), i) for i, v in good if i != query and len(v) == len(q))
        out += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(out)


def clustered(n, seed, size=12):
    """Directions in clusters, lengths over three powers of ten, some vectors equal."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    v = centres[rng.integers(0, 6, n)] + rng.normal(size=(n, size)) * rng.choice([0, 0.02, 1], (n, 1))
    return (v * 10 ** rng.uniform(-1, 2, (n, 1))).astype(np.float32).tolist()


@pytest.mark.parametrize("bucket, block", [(65_536, 65_536), (40, 16)])
def test_search_equals_all_products(spark, monkeypatch, bucket, block):
    for name, value in {"SMALLEST_BUCKET": min(bucket, 64), "BUCKET_VECTORS": bucket, "QUERY_BLOCK": block, "FIRST_QUERIES": block, "FIRST_VECTORS": 30}.items():
        monkeypatch.setattr(inner_products, name, value)
    rows = list(enumerate(clustered(500, 5)))
    nan, inf = float("nan"), float("inf")
    rows += [(10, rows[3][1]), rows[20], rows[20], (600, None), (605, [1.0, None]), (610, [nan] * 12), (615, [inf] * 12), (None, rows[0][1]),
             (620, [0.0] * 12), (625, [1.0, 2.0]), (626, [3.0, -1.0]), (630, []), (-5, rows[7][1]), (700, [9.0, 9.0, 9.0])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in inner_products.top_products(table, F.col("vec_id") % 5 == 0, k=4).select("query_id", "rank", "vec_id", "score").collect())
    assert got == plain_search(rows, 4, 5)


def test_empty_table(spark):
    assert inner_products.top_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []


@pytest.mark.parametrize("scale", [1, 2**14, 2**26])
def test_products_are_exact_at_any_scale(scale):
    rng = np.random.default_rng(2)
    v = rng.integers(-scale, scale, (300, 8))
    q, exact = inner_products._exact(v[:9], v)
    want = v[:9].astype(object) @ v.T.astype(object)
    found = {i: sorted(scores.astype(int).tolist()) for i, scores, _ in inner_products.Bucket(exact, np.arange(300)).search(q, np.full(9, -1), np.full(9, -np.inf), 300)}
    assert all(found[i] == sorted(want[i].tolist()) for i in range(9))


def test_coordinates_lose_no_vector():
    v = np.array(clustered(2000, 8))
    bucket = inner_products.Bucket(v, np.arange(2000))
    unit = bucket.vectors / bucket.length[:, None]
    for query in unit[:40]:
        for cosine in (0.8, 0.95, 0.9999):
            assert set(np.flatnonzero(unit @ query >= cosine)) <= set(bucket.near(query, cosine))
