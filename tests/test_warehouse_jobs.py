"""Star, load, check and report jobs on a hand-made order system, with every expected row written out."""

import pytest

from small_tables import TABLES, write_small_tables
from starforge.jobs import analytics, checks, common, loads, reports
from starforge.sources.raw import read_sources

N = None


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_small_tables(spark, str(tmp_path_factory.mktemp("small")))


def held(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def by_text(rows):
    return sorted(rows, key=repr)


def test_whole_builds_report_and_store_every_table(spark, source):
    assert dict(held(loads.warehouse_build_etl(spark, source))) == {
        "dim_date": 4, "dim_office": 3, "dim_product": 3, "dim_employee": 3, "dim_customer": 4, "fact_payments": 3, "fact_sales": 3}
    want = {"stg_date_range": 1, "dim_date": 3, "dim_office": 3, "dim_product": 3, "dim_employee": 3, "dim_customer": 4, "fact_payments": 1, "fact_sales": 6}
    for build in (loads.warehouse_build_elt, loads.warehouse_build_elt_sanitized):
        assert {t: n for t, n in held(build(spark, source)) if t in want} == {t: want[t] for t, _ in held(build(spark, source)) if t in want}
    stored = common.star_store(spark, "warehouse_elt", source).read("fact_sales")
    assert held(stored, "OrderDateKey", "ProductKey", "CustomerKey", "EmployeeKey", "OfficeKey", "orderNumber", "profit") == by_text([
        (20240130, "B1", 500, 20, "2", 1, 10.0), (20240130, "A1", 500, 20, "2", 1, -1.0), (20240130, N, 500, 20, "2", 1, N),
        (N, "B1", 600, N, N, 2, 30.0), (N, "B1", 500, 20, "2", 3, -9.0), (20240201, "B1", N, N, N, 4, -9.0)])


def test_landed_copies(spark, source):
    rows = {t: len(r) for t, r in TABLES.items()}
    assert dict(held(loads.raw_snapshot_load(spark, source))) == rows
    landing = common.star_store(spark, "landing", source)
    assert all(held(landing.read(t)) == held(raw) for t, raw in read_sources(spark, source).items())
    assert dict(held(loads.sanitized_bulk_load(spark, source))) == rows
    bulk = common.star_store(spark, "bulk_landing", source)
    assert held(bulk.read("order_headers"), "comments")[0] == ("a b c",)
    assert held(bulk.read("employees"), "employeeNumber", "reportsTo") == [(10, N), (20, 10), (30, 20)]


def test_column_profile_and_rejected_types(spark, source, tmp_path):
    profile = held(loads.typed_source_read(spark, source).where("table_name = 'payments'"))
    assert by_text(profile) == by_text([("payments", "customerNumber", 1, "bigint", 5, 1), ("payments", "checkNumber", 2, "string", 5, 0),
                                        ("payments", "paymentDate", 3, "date", 5, 1), ("payments", "amount", 4, "double", 5, 0)])
    spark.read.parquet(f"{source}/payments.parquet").withColumnRenamed("amount", "sum").write.parquet(str(tmp_path / "payments.parquet"))
    with pytest.raises(ValueError, match="amount"):
        read_sources(spark, str(tmp_path), ["payments"])


def test_declared_tests_and_reconciliations(spark, source):
    assert {name: n for name, n, _ in held(checks.warehouse_declared_tests(spark, source))} == {
        "not_null_fact_sales_OrderDateKey": 2, "not_null_fact_sales_ProductKey": 1, "not_null_fact_sales_CustomerKey": 1,
        "relationships_fact_sales_CustomerKey": 0, "not_null_dim_customer_CustomerKey": 1, "unique_dim_customer_CustomerKey": 0}
    assert held(checks.order_line_cardinality_diff(spark, source)) == [("a_minus_b", 9, 1)]
    assert held(checks.payment_key_agreement(spark, source)) == []
    assert held(checks.star_variant_payment_diff(spark, source)) == [("b_minus_a", "x2", 20.0, 20240202), ("b_minus_a", "x4", 2.0, 20240131)]


def test_quality_report_counts_what_each_check_returns(spark, data_root):
    found = {name: n for name, n, _ in held(checks.raw_quality_report(spark, f"{data_root}/odd"))}
    assert len(found) == 9 and found == {name: getattr(checks, name)(spark, f"{data_root}/odd").count() for name in found}


def test_reports_on_the_sales_fact(spark, source):
    assert held(reports.monthly_revenue_by_office(spark, source)) == by_text([
        ("2", 2024, 1, 44.0, 9.0, 1, 3), ("2", N, N, 1.0, -9.0, 1, 1), (N, 2024, 2, 1.0, -9.0, 1, 1), (N, N, N, 60.0, 30.0, 1, 1)])
    assert held(reports.product_line_profitability(spark, source)) == by_text([
        ("Cars", 2024, 31.0, 1.0, 1 / 31, 3), ("Cars", N, 61.0, 21.0, 21 / 61, 4), ("Trains", 2024, 4.0, -1.0, -0.25, 1), (N, 2024, 10.0, N, N, 5)])
    assert held(reports.sales_rep_leaderboard(spark, source)) == [(2024, 20, 44.0, 1, 1)]
    assert held(reports.revenue_by_year_territory(spark, source)) == by_text([
        (2024, "EMEA", 3, 44.0, 9.0), (2024, N, 1, 1.0, -9.0), (N, "EMEA", 1, 1.0, -9.0), (N, N, 1, 60.0, 30.0)])
    assert held(checks.sales_rowcount_by_month(spark, source)) == by_text([(202402, 1, 2, 1), (N, 2, 1, 1)])


def test_estimates_and_reporting_levels(spark, source):
    assert held(analytics.employee_reporting_levels(spark, source)) == [(10, 1, 10), (20, 2, 10), (30, 3, 10)]
    assert held(analytics.approx_distinct_customers_per_product(spark, source)) == [("A1", 1), ("B1", 3), ("zz", 1)]
    assert held(analytics.approx_order_value_quantiles(spark, source)) == [(0.5, 1.0), (0.9, 60.0), (0.99, 60.0)]
    assert held(analytics.heavy_hitter_products(spark, source)) == [("A1", 1 / 7), ("B1", 5 / 7), ("zz", 1 / 7)]
