"""Stored tables, the incremental refresh, the reporting tree and repaired operators on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.operators import sequence
from starforge.plans import hierarchy, star
from starforge.plans.warehouse import StarStore, build_star, refresh_incremental
from starforge.sources.raw import read_sources


def test_failed_load_leaves_the_old_rows(spark, tmp_path):
    store = StarStore(spark, "t_safe", str(tmp_path))
    store.store("t", spark.range(5))
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).cast("long").alias("id"))
    with pytest.raises(Exception):
        store.store("t", broken).count()
    assert store.read("t").count() == 5
    assert store.store("t", spark.range(7)).count() == 7


def test_refresh_moves_a_whole_month_without_repeating_lines(spark, data_root, tmp_path):
    raw = read_sources(spark, f"{data_root}/sf0.001")
    raw["order_headers"] = raw["order_headers"].where("orderNumber is not null").dropDuplicates(["orderNumber"])
    store = StarStore(spark, "t_refresh", str(tmp_path))
    build_star(raw, store)
    before = store.read("fact_sales").count()
    newest = raw["order_headers"].agg(F.max("orderDate")).first()[0]
    date = F.when(F.trunc("orderDate", "month") == dt.date(2021, 3, 1), F.lit(newest)).otherwise(F.col("orderDate"))
    moved = raw["order_headers"].withColumn("orderDate", date)
    assert store.read("fact_sales").where(F.col(star.ORDER_MONTH) == dt.date(2021, 3, 1)).count() > 0
    first = sorted(map(repr, refresh_incremental(moved, raw, store).collect()))
    assert len(first) == before
    assert store.read("fact_sales").where(F.col(star.ORDER_MONTH) == dt.date(2021, 3, 1)).count() == 0
    assert sorted(map(repr, refresh_incremental(moved, raw, store).collect())) == first


def test_readers_see_all_partitions_change_at_once(spark, tmp_path):
    store = StarStore(spark, "t_months", str(tmp_path))
    rows = lambda *pairs: spark.createDataFrame(pairs, "n long, month date")
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    store.store_partitions("t", rows((1, jan), (2, feb), (3, None), (4, mar)), "month")
    reader = store.read("t")  # on its way while the next loads run
    stopped = rows((10, jan), (20, feb)).withColumn("n", F.when(F.col("n") < 20, F.col("n")).otherwise(F.raise_error(F.lit("stop")).cast("long")))
    with pytest.raises(Exception):
        store.store_partitions("t", stopped, "month", [jan, feb])
    held = lambda: sorted(r.n for r in store.read("t").collect())
    assert held() == [1, 2, 3, 4]
    with pytest.raises(Exception):
        store.store_partitions("t", rows((40, mar)), "month", [jan])  # March is stored and not listed
    assert held() == [1, 2, 3, 4]
    folders = lambda: {r.f.rsplit("/", 1)[0] for r in store.read("t").where("n in (2, 4)").select(F.input_file_name().alias("f")).collect()}
    before = folders()
    store.store_partitions("t", rows((10, jan), (11, jan)), "month", [jan, None])
    assert held() == [2, 4, 10, 11] and folders() == before
    assert sorted(r.n for r in reader.collect()) == [1, 2, 3, 4]
    store.store_partitions("t", rows((5, feb)), "month")
    assert held() == [5]
    plan = store.store_partitions("t", rows((6, jan)), "month", [jan]).where(F.col("month") == jan)._jdf.queryExecution().toString()
    assert "InMemoryFileIndex(1 paths)" in plan


def test_undeclared_columns_are_read_too(spark, data_root, tmp_path):
    spark.read.parquet(f"{data_root}/odd/offices.parquet").withColumn("extra", F.lit(1)).write.parquet(str(tmp_path / "offices.parquet"))
    assert read_sources(spark, str(tmp_path), ["offices"])["offices"].columns[-1] == "extra"


def test_sequence_keys_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        keyed = sequence.assign_sequence_keys(spark.range(200_000).select(F.xxhash64("id").alias("k")), ["k"], "n")
        assert keyed.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()[:] == (200_000, 1, 200_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_reporting_tree_with_chain_loop_and_self_manager(spark):
    rows = [(1, None), (2, 1.0), (3, 2.0), (4, 3.0), (7, 8.0), (8, 7.0), (9, 8.0), (10, 10.0)]
    got = hierarchy.total_reports(spark.createDataFrame(rows, "employeeNumber long, reportsTo double")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {
        1: (1, 3), 2: (1, 2), 3: (1, 1), 4: (0, 0), 7: (1, 2), 8: (2, 2), 9: (0, 0), 10: (0, 0)}
