"""Table operators: reshaping, sequence keys, ordered checks (against brute force), unions and sinks."""

import datetime as dt
import random
from collections import Counter

import pandas as pd
import pytest

from starforge.operators import approx, generators, quality as Q, sequence
from starforge.sources import sinks


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_generators(spark):
    assert [r[0] for r in generators.generate_series(spark, 10).collect()] == list(range(1, 11))
    with pytest.raises(ValueError):
        generators.generate_series(spark, 0)
    spine = [r[0] for r in generators.date_spine(spark, "day", "2018-01-01", "2018-01-10").collect()]
    assert len(spine) == 9 and spine[-1] == dt.date(2018, 1, 9)
    assert generators.date_spine(spark, "day", "2018-01-01", "2018-01-01").count() == 0
    assert generators.date_spine(spark, "day", "2018-01-01", "2018-01-01", include_end=True).count() == 1
    spine = lambda part, a, b, **kw: [r[0] for r in generators.date_spine(spark, part, a, b, **kw).collect()]
    assert spine("month", "2024-01-15", "2024-03-20") == [dt.date(2024, 1, 15), dt.date(2024, 2, 15)]
    assert spine("week", "2024-01-01", "2024-01-10", include_end=True) == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
    assert spine("quarter", "2024-03-01", "2023-03-01") == []
    assert spine("hour", "2024-01-01 22:30:00", "2024-01-02 00:10:00") == [dt.datetime(2024, 1, 1, 22, 30), dt.datetime(2024, 1, 1, 23, 30)]


def test_repeated_integers_are_found_by_bitmaps(spark):
    numbers = [*range(100_000), 7, 7, 99_999, 5_000_000_000, 5_000_000_000, -3, -3, None, None]
    df = spark.createDataFrame([(n,) for n in numbers], "n long").repartition(6)
    assert sorted(rows(Q.check_unique_integers(df, "n"))) == sorted(rows(Q.check_unique(df, "n"))) == [
        (-3, 2), (7, 3), (99_999, 2), (5_000_000_000, 2)]


def test_sketches_of_months_are_merged_within_their_error(spark):
    rng = random.Random(6)
    lines = [(m, f"p{int(rng.paretovariate(0.7)) % 3000}") for m in range(6) for _ in range(5000)] + [(2, None)]
    df = spark.createDataFrame(lines, "month int, product string").repartition(5)
    exact = Counter(p for m, p in lines if m >= 3)
    for tracked, error in ((8192, 0), (256, 4 * 15_000 / 256)):
        span = approx.frequent_value_sketches(df, "month", "product", tracked).where("month >= 3")
        found = rows(approx.top_values_of_span(span, "product", 5))
        assert len(found) == 5 and all(0 <= n - exact[p] <= error for p, n in found)
        assert all(p in dict(found) for p, n in exact.items() if n > sorted(exact.values())[-6] + error)


def test_sketches_are_merged_when_tasks_have_none(spark):
    df = spark.createDataFrame([(m, p) for m in (1, 2) for p in "aab"], "month int, product string")
    sketches = approx.frequent_value_sketches(df, "month", "product").coalesce(1)
    spread = sketches.unionByName(sketches.where("month > 2").repartition(5))
    assert rows(approx.top_values_of_span(spread, "product", 2)) == [("a", 4), ("b", 2)]
    assert rows(approx.top_values_of_span(spread.where("month > 2"), "product", 2)) == []


def test_sequence_keys_dense_with_hot_ties(spark):
    # one value holds a third of the rows, many identical copies, plus NULLs that sort last
    data = [("b",)] * 300 + [(f"k{i:03d}",) for i in range(500)] + [(None,)] * 100 + [("a",)] * 100
    df = spark.createDataFrame(data, "code string").repartition(7)
    keyed = sequence.assign_sequence_keys(df, ["code"], "key").toPandas()
    assert sorted(keyed["key"]) == list(range(1, len(data) + 1))
    order = keyed.assign(isnull=keyed["code"].isna()).sort_values("key")
    assert list(order["isnull"]) == sorted(order["isnull"])
    non_null = order[~order["isnull"]]["code"].tolist()
    assert non_null == sorted(non_null)


def test_mark_one_per_group(spark):
    data = [(1,)] * 50 + [(None,)] * 20 + [(2,)]
    out = sequence.mark_one_per_group(spark.createDataFrame(data, "g int").repartition(5), ["g"], "pick")
    picks = out.where("pick").groupBy("g").count().collect()
    assert sorted((r[0] is None, r[0], r[1]) for r in picks) == [(False, 1, 1), (False, 2, 1), (True, None, 1)]
    assert out.count() == len(data)


def _brute_neighbours(pairs):
    out = {}
    for g, vals in pairs.groupby("g", dropna=False):
        vs = sorted(vals["v"])
        for i, v in enumerate(vs):
            out[(None if pd.isna(g) else g, v)] = (vs[i - 1] if i else None, vs[i + 1] if i + 1 < len(vs) else None)
    return out


def test_sequential_values_repeats_fail(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (1, 4), (None, 1), (None, 3), (2, None)], "o long, n long")
    out = rows(Q.check_sequential_values(df, "n", group_by=["o"], previous_name="prev"))
    assert out == sorted([(1, 2, 2), (1, 4, 2), (None, 3, 1)], key=repr)


def _brute_ranges(pdf):
    fails = []
    for _, grp in pdf.groupby("p", dropna=False):
        g = grp.sort_values(["lo", "hi", "id"], na_position="first").to_dict("records")
        for i, r in enumerate(g):
            if pd.isna(r["lo"]) or pd.isna(r["hi"]):
                fails.append(_key(r, "null_bound"))
            elif not r["lo"] < r["hi"]:
                fails.append(_key(r, "not_increasing"))
            elif i + 1 < len(g) and not pd.isna(g[i + 1]["lo"]) and not r["hi"] <= g[i + 1]["lo"]:
                fails.append(_key(r, "overlap"))
    return sorted(fails, key=repr)


def _key(r, reason):
    # rows with equal bounds are interchangeable, so compare bounds and reasons, not ids
    return tuple(None if pd.isna(r[c]) else int(r[c]) for c in ("p", "lo", "hi")) + (reason,)


def test_mutually_exclusive_ranges_matches_brute_force(spark):
    rnd = random.Random(11)
    data = []
    for i in range(400):
        lo = rnd.choice([None] + list(range(0, 60)))
        hi = None if rnd.random() < 0.05 else (None if lo is None else lo + rnd.randint(-1, 6))
        data.append((i, rnd.choice([1, 2, None]), lo, hi))
    df = spark.createDataFrame(data, "id int, p int, lo int, hi int").repartition(4)
    got = sorted(((r.p, r.lo, r.hi, r.reason) for r in Q.check_mutually_exclusive_ranges(df, "lo", "hi", ["p"]).collect()),
                 key=repr)
    assert got == _brute_ranges(pd.DataFrame(data, columns=["id", "p", "lo", "hi"]).astype(object))


def test_group_checks(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1.0), ("b", 1.0), (None, 2.0), (None, 3.0)],
                               "k string, v double")
    assert rows(Q.check_at_least_one(df, "v", ["k"])) == [("a", 2)]
    assert rows(Q.check_not_constant(df, "v", ["k"])) == [("b", 1.0, 2)]
    assert rows(Q.check_not_null_proportion(df, "v", 0.6, group_by=["k"], share_name="s")) == [("a", 0.0)]


def test_rowcount_checks_absent_groups_count_zero(spark):
    a = spark.createDataFrame([(1,), (1,), (None,)], "g int")
    b = spark.createDataFrame([(1,), (2,), (None,)], "g int")
    assert rows(Q.check_equal_rowcount(a, b, ["g"])) == sorted([(1, 2, 1, 1), (2, 0, 1, 1)], key=repr)
    assert rows(Q.check_fewer_rows_than(a, b, ["g"])) == sorted([(1, 2, 1, 1), (None, 1, 1, 1)], key=repr)


def test_recency_with_fixed_as_of(spark):
    now = dt.datetime(2024, 7, 1, 12, 0)
    df = spark.createDataFrame([(1, dt.datetime(2024, 6, 30, 13, 0)), (2, dt.datetime(2024, 6, 30, 0, 0))],
                               "g int, ts timestamp_ntz")
    assert [r[0] for r in Q.check_recency(df, "ts", "day", 1, group_by=["g"], as_of=now).collect()] == [2]
    assert Q.check_recency(df, "ts", "day", 1, ignore_time_component=True, group_by=["g"], as_of=now).count() == 0


def test_equality_ignores_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "i int, s string")
    b = spark.createDataFrame([(1, "x"), (3, "z"), (2, None)], "i int, s string")
    assert rows(Q.check_equality(a, b)) == [("b_minus_a", 3, "z")]


def test_quality_report_thresholds(spark):
    bad = spark.range(150)
    checks = [Q.Check("none", bad.where("id < 0")), Q.Check("some", bad.where("id < 5"), warn_if=lambda n: n > 0,
                                                               error_if=lambda n: n > 100),
              Q.Check("many", bad, warn_if=lambda n: n > 0, error_if=lambda n: n > 100)]
    assert rows(Q.quality_report(checks)) == [("many", 150, "error"), ("none", 0, "pass"), ("some", 5, "warn")]


def test_truncate_reload_keeps_definition(spark, tmp_path):
    sinks.ensure_database(spark, "t_reload")
    name = "t_reload.dim"
    old = spark.createDataFrame([(1, "old"), (1, "old")], "k bigint, v string")
    sinks.create_or_replace(spark, old, name, str(tmp_path / "dim"))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('owner_team' = 'warehouse')")
    new = spark.createDataFrame([("new", 2)], "v string, k bigint")
    for _ in range(2):
        out = sinks.truncate_reload(spark, new, name)
    assert rows(out) == [(2, "new")] and out.columns == ["k", "v"]
    props = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert props.get("owner_team") == "warehouse"
