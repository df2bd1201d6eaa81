"""Change sets, snapshots and observed checks on small made-up rows."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from starforge.operators import quality, snapshots
from starforge.plans.changes import record_night, restore_night
from starforge.plans.warehouse import StarStore

MAY, JUNE, JULY = (dt.date(2024, m, 1) for m in (5, 6, 7))


def held(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_every_night_is_restored_from_its_change_sets(spark, tmp_path):
    store = StarStore(spark, "t_changes", str(tmp_path))
    rows = lambda *r: spark.createDataFrame(r, "n long, status string")
    nights = {MAY: rows((1, "new"), (1, "new"), (2, None), (None, "x")), JUNE: rows((1, "new"), (2, "sent"), (None, "x")), JULY: rows((1, "new"), (2, "sent"), (3, ""))}
    for night, table in nights.items():
        changes = record_night(store, "log", night, table)
    assert held(changes.where(F.col("night") == JUNE).select("change", "copies", "n", "status")) == [
        ("added", 1, 2, "sent"), ("removed", 1, 1, "new"), ("removed", 1, 2, None)]
    before = held(changes)
    assert held(record_night(store, "log", JUNE, nights[JUNE])) == before
    nights[MAY] = rows((9, "corrected"))
    record_night(store, "log", MAY, nights[MAY])
    for night, table in nights.items():
        assert held(restore_night(store, "log", night)) == held(table)
    assert held(restore_night(store, "log", dt.date(2024, 6, 15))) == held(nights[JUNE])


def test_snapshots_are_compared_by_their_differing_parts(spark, tmp_path):
    rng = random.Random(4)
    rows = [(rng.randrange(3000), rng.choice(["a", "b", None]), rng.choice([0.5, None])) for _ in range(4000)]
    table = lambda rows: spark.createDataFrame(rows, "n long, t string, v double")
    a, b = table(rows), table([(7, "z", 0.5), (None, None, None), *rows[5:], rows[9]])
    for name, df in {"a": a, "b": b, "c": a.repartition(7), "none": a.limit(0)}.items():
        snapshots.write_snapshot(df, f"{tmp_path}/{name}", buckets=16, parts=8)
    compare = lambda x, y: snapshots.compare_snapshots(spark, f"{tmp_path}/{x}", f"{tmp_path}/{y}")
    assert held(compare("a", "b")) == held(quality.check_equality(a, b)) != []
    assert held(compare("a", "none")) == held(quality.check_equality(a, a.limit(0)))
    assert held(compare("a", "c")) == []
    plan = compare("a", "b")._jdf.queryExecution().toString()
    read = re.findall(r"PartitionFilters: \[_bucket#\d+ IN \(([\d,]*)\)", plan)
    assert read and all(0 < len(x.split(",")) <= 8 for x in read) and "_part" in plan.split("PushedFilters: ")[1]


def test_row_checks_are_counted_while_rows_are_stored(spark, tmp_path):
    store = StarStore(spark, "t_checks", str(tmp_path))
    orders = spark.createDataFrame([(1, None), (2, 5), (3, -1), (4, None)], "n long, v int")
    scans = spark.sparkContext.accumulator(0)
    seen = orders.mapInPandas(lambda parts: [scans.add(len(p)) or p for p in parts], orders.schema)
    rules = {"empty": F.col("v").isNull(), "negative": F.col("v") < 0, "large": F.col("v") > 9}
    checks = [quality.RowChecks("orders", seen, rules, error_if=lambda n: n > 1),
              quality.Check("repeated", quality.check_unique(orders, "v"), severity="warn")]
    assert held(quality.store_and_report(checks, store.store)) == [
        ("empty", 2, "error"), ("large", 0, "pass"), ("negative", 1, "warn"), ("repeated", 0, "pass")]
    assert scans.value == 4
    assert held(store.read("violations_orders")) == [(1, None, ["empty"]), (3, -1, ["negative"]), (4, None, ["empty"])]
    assert store.read("violations_repeated").count() == 0
