"""Named data-quality checks on the raw tables and the star, built from the generic checks.

Each function takes DataFrames and returns the violating rows in the shape the
check reports.  :func:`raw_quality_suite` bundles the raw-table checks for
:func:`starforge.operators.quality.store_and_report`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators import quality as Q
from starforge.plans.reports import order_lines_joined

# Order statuses the order system may hold, compared exactly.
ACCEPTED_ORDER_STATUSES = ["Shipped", "Cancelled", "Resolved", "On Hold", "In Process", "Disputed"]
# Office codes no employee may reference: the unknown-office code, the zero code and blank.
FORBIDDEN_OFFICE_CODES = ["0", "99", ""]
# Order quantities a line may carry, inclusive.
QUANTITY_RANGE = (1, 1000)
# Expected share of orders with a ship date, per status.
SHIPPED_FILL_RANGE = (0.95, 1.0)
# Reference date and age limit for customers considered stale.
STALE_AS_OF = dt.date(2024, 7, 1)
STALE_AFTER_DAYS = 90


def missing_order_dates(order_headers: DataFrame) -> DataFrame:
    return Q.check_not_null(order_headers, "orderDate")


def duplicate_customer_numbers(customers: DataFrame) -> DataFrame:
    return Q.check_unique(customers, "customerNumber")


def orphan_order_customers(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    return (Q.check_relationships(order_headers, "customerNumber", customers, "customerNumber")
            .select("orderNumber", "orderDate", "customerNumber"))


def orphan_lines_of_known_products(orderdetails: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Lines of non-zero quantity whose order is missing among the orders that are not cancelled."""
    return (Q.check_relationships_where(orderdetails, "orderNumber", order_headers, "orderNumber",
                                        from_condition=F.col("quantityOrdered") != 0,
                                        to_condition=F.col("status") != "Cancelled")
            .select("orderNumber", "orderLineNumber", "productCode"))


def duplicate_order_line_keys(orderdetails: DataFrame) -> DataFrame:
    return Q.check_unique_combination(orderdetails, ["orderNumber", "orderLineNumber"])


def unexpected_order_statuses(order_headers: DataFrame) -> DataFrame:
    return Q.check_accepted_values(order_headers, "status", ACCEPTED_ORDER_STATUSES)


def out_of_range_quantities(orderdetails: DataFrame) -> DataFrame:
    return Q.check_accepted_range(orderdetails, "quantityOrdered", *QUANTITY_RANGE)


def forbidden_office_codes(employees: DataFrame) -> DataFrame:
    return Q.check_not_accepted_values(employees, "officeCode", FORBIDDEN_OFFICE_CODES)


def shipped_before_ordered(order_headers: DataFrame) -> DataFrame:
    return (Q.check_expression_is_true(order_headers, F.col("shippedDate") >= F.col("orderDate"))
            .select("orderNumber", "orderDate", "shippedDate"))


def countries_without_credit(customers: DataFrame) -> DataFrame:
    return Q.check_at_least_one(customers, "creditLimit", group_by=["country"])


def constant_price_products(orderdetails: DataFrame) -> DataFrame:
    return Q.check_not_constant(orderdetails, "priceEach", group_by=["productCode"], value_name="price")


def blank_customer_names(customers: DataFrame) -> DataFrame:
    return Q.check_not_empty_string(customers, "customerName").select("customerNumber", "customerName")


def shipped_date_fill_rate(order_headers: DataFrame) -> DataFrame:
    return Q.check_not_null_proportion(order_headers, "shippedDate", *SHIPPED_FILL_RANGE, group_by=["status"])


def stale_customers(order_headers: DataFrame, as_of: dt.date = STALE_AS_OF,
                    days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Customers whose newest order is older than ``days`` before ``as_of`` (or who have no dated order)."""
    return Q.check_recency(order_headers, "orderDate", "day", days, group_by=["customerNumber"],
                           as_of=as_of, newest_name="newest_order_date")


def payments_not_fewer_than_orders(payments: DataFrame, order_headers: DataFrame) -> DataFrame:
    return Q.check_fewer_rows_than(payments, order_headers, group_by=["customerNumber"])


def order_line_sequence_breaks(orderdetails: DataFrame) -> DataFrame:
    """Lines whose number is not the previous line number of the order plus one."""
    lines = orderdetails.select("orderNumber", "orderLineNumber")
    return Q.check_sequential_values(lines, "orderLineNumber", group_by=["orderNumber"],
                                     previous_name="previous_line_number")


def overlapping_order_windows(order_headers: DataFrame) -> DataFrame:
    """Per customer, order windows [orderDate, requiredDate] that are invalid or overlap the next one."""
    windows = order_headers.select("orderNumber", "customerNumber", "orderDate", "requiredDate")
    return (Q.check_mutually_exclusive_ranges(windows, "orderDate", "requiredDate",
                                              partition_by=["customerNumber"])
            .select("orderNumber", "customerNumber", "orderDate", "requiredDate", "reason"))


def sales_rowcount_by_month(fact_sales: DataFrame, order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """Per order month (yyyymm), sales-fact rows against raw order-line pairs; months that differ."""
    a = fact_sales.select((F.col("OrderDateKey") / 100).cast("int").alias("order_month"))
    b = order_lines_joined(order_headers, orderdetails).select(
        (F.year("orderDate") * 100 + F.month("orderDate")).cast("int").alias("order_month"))
    return Q.check_equal_rowcount(a, b, ["order_month"])


def order_line_cardinality_diff(orderdetails: DataFrame, fact_sales: DataFrame) -> DataFrame:
    return Q.check_cardinality_equality(orderdetails, "orderNumber", fact_sales, "orderNumber")


def payment_key_agreement(fact_payments_enriched: DataFrame) -> DataFrame:
    """Payment facts whose CustomerKey differs from the customer number of the matched dimension row."""
    return (Q.check_columns_equal(fact_payments_enriched, "CustomerKey", "customerNumber")
            .select("CustomerKey", "customerNumber", "checkNumber"))


def star_variant_payment_diff(fact_payments_elt: DataFrame, fact_payments_etl: DataFrame) -> DataFrame:
    return Q.check_equality(fact_payments_elt, fact_payments_etl, ["checkNumber", "amount", "PaymentDateKey"])


def raw_quality_suite(raw: dict[str, DataFrame]) -> list[Q.Check | Q.RowChecks]:
    """The nightly raw-table checks: pass at 0 failures, error above 100, warn in between."""
    oh, od, cu = raw["order_headers"], raw["orderdetails"], raw["customers"]
    error_above_100 = dict(warn_if=lambda n: n > 0, error_if=lambda n: n > 100)
    return [
        Q.RowChecks("order_headers", oh, {"missing_order_dates": F.col("orderDate").isNull(),
                                          "shipped_before_ordered": F.col("shippedDate") < F.col("orderDate")}, **error_above_100),
        Q.RowChecks("orderdetails", od, {"out_of_range_quantities": ~F.col("quantityOrdered").between(*QUANTITY_RANGE)}, **error_above_100),
        Q.RowChecks("customers", cu, {"blank_customer_names": F.trim("customerName") == ""}, **error_above_100),
        Q.Check("orphan_order_customers", orphan_order_customers(oh, cu), **error_above_100),
        Q.Check("duplicate_order_line_keys", duplicate_order_line_keys(od), **error_above_100),
        Q.Check("unexpected_order_statuses", unexpected_order_statuses(oh), **error_above_100),
        Q.Check("order_line_sequence_breaks", order_line_sequence_breaks(od), **error_above_100),
        Q.Check("duplicate_customer_numbers", duplicate_customer_numbers(cu), **error_above_100),
    ]


def declared_star_tests(fact_sales: DataFrame, dim_customer: DataFrame) -> list[Q.Check]:
    """The six data tests the star declares."""
    distinct_dup_keys = Q.check_unique(dim_customer, "CustomerKey")
    return [
        Q.Check("not_null_fact_sales_OrderDateKey", Q.check_not_null(fact_sales, "OrderDateKey")),
        Q.Check("not_null_fact_sales_ProductKey", Q.check_not_null(fact_sales, "ProductKey")),
        Q.Check("not_null_fact_sales_CustomerKey", Q.check_not_null(fact_sales, "CustomerKey")),
        Q.Check("relationships_fact_sales_CustomerKey",
                Q.check_relationships(fact_sales, "CustomerKey", dim_customer, "CustomerKey")),
        Q.Check("not_null_dim_customer_CustomerKey", Q.check_not_null(dim_customer, "CustomerKey")),
        Q.Check("unique_dim_customer_CustomerKey", distinct_dup_keys),
    ]


def refresh_rebuild_diff(refreshed: DataFrame, rebuilt: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Orders whose line count differs between a refreshed and a rebuilt sales fact, with their order date."""
    r = refreshed.where(F.col("orderNumber").isNotNull()).groupBy("orderNumber").agg(
        F.count(F.lit(1)).alias("refreshed_rows"))
    f = rebuilt.where(F.col("orderNumber").isNotNull()).groupBy("orderNumber").agg(
        F.count(F.lit(1)).alias("rebuilt_rows"))
    dates = order_headers.groupBy("orderNumber").agg(F.min("orderDate").alias("order_date"))
    both = r.join(f, "orderNumber", "full").select(
        "orderNumber", F.coalesce("refreshed_rows", F.lit(0)).alias("refreshed_rows"),
        F.coalesce("rebuilt_rows", F.lit(0)).alias("rebuilt_rows"))
    return (both.where(F.col("refreshed_rows") != F.col("rebuilt_rows"))
            .join(dates, "orderNumber", "left")
            .select("orderNumber", "order_date", "refreshed_rows", "rebuilt_rows"))


def missing_order_line_numbers(orderdetails: DataFrame) -> DataFrame:
    """Line numbers that an order skips between 1 and its highest, from the gaps between neighbours."""
    lines = orderdetails.where("orderNumber is not null and orderLineNumber >= 1").select("orderNumber", "orderLineNumber").distinct()
    before = F.lag("orderLineNumber", 1, 0).over(Window.partitionBy("orderNumber").orderBy("orderLineNumber"))
    gaps = lines.select("orderNumber", "orderLineNumber", before.alias("before")).where("orderLineNumber > before + 1")
    return gaps.select("orderNumber", F.explode(F.expr("sequence(before + 1, orderLineNumber - 1)")).alias("missing_line_number"))
