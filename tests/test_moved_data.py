"""What jobs move between tasks and keep in memory, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from small_tables import FEB1, write_small_tables
from starforge.jobs.common import raw_tables
from starforge.operators.approx import approx_distinct_per_group
from starforge.plans import reports, star
from starforge.plans.warehouse import StarStore, backfill_orders, build_star, differing_orders, refresh_incremental
from starforge.sources.files import stage_delimited

JAN1 = dt.date(2024, 1, 1)


@pytest.fixture
def raw(spark, tmp_path):
    """The small tables, in a session that broadcasts nothing by itself."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield raw_tables(spark, write_small_tables(spark, str(tmp_path / "raw")))
    for k, v in before.items():
        spark.conf.set(k, v)


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows(df) -> list[str]:
    return sorted(map(repr, df.collect()))


def test_stored_sales_move_lines_to_their_order_and_month_only(raw, spark, tmp_path):
    for variant in star.VARIANTS:
        dims = build_star(raw, StarStore(spark, f"t_moved_{variant}", str(tmp_path / variant)), variant, tables=["fact_sales"])
        fact = star.fact_sales(raw["order_headers"], raw["orderdetails"], dims["dim_product"], dims["dim_customer"],
                               dims["dim_employee"], dims["dim_date"], variant, gather_months=True)
        assert "hashpartitioning(productCode" not in physical(fact)
        moved = next(line for line in fact._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")[1].splitlines() if "Project" in line)
        assert "profit" not in moved and "totalLineAmount" not in moved


def test_many_sales_are_stored_where_orders_meet_their_lines(raw, spark, tmp_path, monkeypatch):
    for variant in star.VARIANTS:
        few = build_star(raw, StarStore(spark, f"t_few_{variant}", str(tmp_path / f"few_{variant}")), variant)
        assert "RebalancePartitions" in star.sales_to_store(raw["order_headers"], raw["orderdetails"], few, variant)._jdf.queryExecution().optimizedPlan().toString()
        with monkeypatch.context() as patch:
            patch.setattr(star, "GATHERED_FILE_BYTES", 0)
            many = build_star(raw, StarStore(spark, f"t_many_{variant}", str(tmp_path / f"many_{variant}")), variant)
            fact = star.sales_to_store(raw["order_headers"], raw["orderdetails"], many, variant)
        assert "RebalancePartitions" not in fact._jdf.queryExecution().optimizedPlan().toString()
        assert "hashpartitioning(productCode" not in physical(fact)
        assert rows(many["fact_sales"]) == rows(few["fact_sales"]) != []


def test_monthly_revenue_counts_orders_in_parts_that_do_not_grow(raw, monkeypatch):
    monkeypatch.setattr(reports, "ORDER_PART_BYTES", 50)
    dims = star.build_dimensions(raw)
    halves = star.sales_halves(raw["order_headers"], raw["orderdetails"], *[dims[d] for d in ("dim_product", "dim_customer", "dim_employee", "dim_date")])
    monthly = reports.monthly_revenue_by_office(*halves)
    parts = 1 + reports.file_bytes(halves[1]) // 50
    assert parts > 8 and physical(monthly).count(f", {parts}), REPARTITION_BY_NUM") == 2
    assert "Aggregate [orderNumber" in monthly._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[1]
    fact = star.sales_fact_plan(raw, "elt", dims)
    assert sum(r.lines for r in monthly.collect()) == fact.count()


def test_orders_without_customer_number_meet_all_such_customers(raw, spark, tmp_path):
    orders = raw["order_headers"].selectExpr("* except (customerNumber)", "if(orderNumber = 2, null, customerNumber) as customerNumber")
    tables = {**raw, "order_headers": orders, "customers": raw["customers"].unionAll(raw["customers"].where("customerNumber is null"))}
    built = build_star(tables, StarStore(spark, "t_unnumbered", str(tmp_path / "star")), "etl")
    found = [(r.orderNumber, r.CustomerKey, r.profit) for r in built["fact_sales"].collect()]
    assert sorted(found) == [(1, 2, -1.0), (1, 2, 10.0), (2, 4, 30.0), (2, 5, 30.0)]
    assert rows(star.sales_fact_plan(tables, "etl", built)) == rows(built["fact_sales"])


def test_refresh_moves_the_lines_of_its_window_only(raw, spark, tmp_path, monkeypatch):
    store = StarStore(spark, "t_window", str(tmp_path / "star"))
    build_star(raw, store)
    stored, put = [], store.store_partitions
    monkeypatch.setattr(store, "store_partitions", lambda table, df, *a, **k: (stored.append(physical(df)), put(table, df, *a, **k))[1])
    refresh_incremental(raw["order_headers"], raw, store)
    assert "BroadcastHashJoin [orderNumber" in stored[0] and "LeftSemi" in stored[0]


def test_vendor_ranking_reads_the_lines_once(raw):
    ranked = reports.vendors_by_revenue(raw["order_headers"], raw["orderdetails"], raw["products"])
    assert physical(ranked).count("FileScan parquet") == 3  # orders, lines and products
    assert [tuple(r) for r in ranked.collect()] == [(1, None, 106.0)]
    nothing = reports.vendors_by_revenue(raw["order_headers"].limit(0), raw["orderdetails"], raw["products"])
    assert [tuple(r) for r in nothing.collect()] == [(1, "none", 0.0)]


def test_product_pairs_are_counted_in_parts_that_do_not_grow(raw, monkeypatch):
    monkeypatch.setattr(reports, "PAIR_PART_BYTES", 50)
    assert reports.file_bytes(raw["orderdetails"]) // 50 > 8
    pairs = reports.product_pair_affinity(raw["orderdetails"], min_orders=1)
    assert "REPARTITION_BY_NUM" in physical(pairs)
    assert {(r.product_a, r.product_b, r.orders_together) for r in pairs.collect()} == {("A1", "B1", 1), ("A1", "zz", 1), ("B1", "zz", 1)}


def test_distinct_estimates_deal_groups_to_tasks_first(raw):
    counted = approx_distinct_per_group(raw["orderdetails"], ["productCode"], "orderNumber", "n")
    assert "REPARTITION_BY_COL" in physical(counted)
    assert {tuple(r) for r in counted.collect()} == {("B1", 5), ("A1", 1), ("zz", 1)}


def test_staged_text_is_compressed(raw, tmp_path):
    stage_delimited(raw["offices"], str(tmp_path / "stage"))
    assert list((tmp_path / "stage").glob("*.csv.gz")) and not list((tmp_path / "stage").glob("*.csv"))


def test_stored_orders_are_compared_without_joining_their_lines(raw, spark, tmp_path, monkeypatch):
    store = StarStore(spark, "t_compared", str(tmp_path / "star"))
    build_star(raw, store)
    plans, put = [], store.recreate
    monkeypatch.setattr(store, "recreate", lambda table, df: (plans.append(physical(df)), put(table, df))[1])
    backfill_orders(raw, store)
    assert len(plans) == 1 and plans[0].count("hashpartitioning(orderNumber") == 1


def test_differing_orders_show_whatever_the_stored_rows_are(raw, spark, tmp_path):
    orders = raw["order_headers"].unionAll(raw["order_headers"].where("orderNumber = 1").selectExpr("* except (status)", "'Disputed' as status").select(*raw["order_headers"].columns))
    dims = build_star({**raw, "order_headers": orders}, StarStore(spark, "t_differing", str(tmp_path / "star")))
    sides = [dims[d] for d in ("dim_product", "dim_customer", "dim_employee", "dim_date")]
    full = star.fact_sales(orders, raw["orderdetails"], *sides, keep_order_month=True)

    def found(stored):
        return {r[0] for r in differing_orders(*star.sales_halves(orders, raw["orderdetails"], *sides), stored).collect()}

    assert full.where("orderNumber = 1").count() == 6 and found(full) == set()
    assert found(full.where("orderNumber != 2")) == {2}
    assert found(full.unionAll(full.where("orderNumber = 3"))) == {3}
    assert found(full.unionAll(full.where("orderNumber = 4").withColumn("orderNumber", F.lit(None).cast("long")))) == {None}
    assert found(full.withColumn("CustomerKey", F.expr("if(orderNumber = 2, null, CustomerKey)"))) == {2}
    # as many rows of each header and of each line as before, but paired otherwise
    crossed = full.where("orderNumber != 1 or orderLineNumber = 3 or (orderStatus = 'Shipped') = (orderLineNumber = 1)")
    assert found(crossed.unionAll(crossed.where("orderNumber = 1 and orderLineNumber != 3"))) == {1}


def test_product_lines_are_found_without_moving_the_sales(raw):
    dims = star.build_dimensions(raw)
    by_line = reports.product_line_profitability(star.sales_fact_plan(raw, "elt", dims), dims["dim_product"])
    assert "hashpartitioning(ProductKey" not in physical(by_line)


def test_revenue_matrix_sums_by_line_where_orders_meet_their_lines(raw):
    matrix = reports.product_line_revenue_matrix(raw["order_headers"], raw["orderdetails"], raw["products"])
    assert "BroadcastHashJoin [productCode" in physical(matrix)
    assert sorted(map(str, (r.asDict() for r in matrix.select("order_month", "cars", "trains", "no_line").collect()))) == sorted(map(str, [
        {"order_month": JAN1, "cars": 30.0, "trains": 4.0, "no_line": 10.0}, {"order_month": FEB1, "cars": 61.0, "trains": 0.0, "no_line": 0.0},
        {"order_month": None, "cars": 1.0, "trains": 0.0, "no_line": 0.0}]))
