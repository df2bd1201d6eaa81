"""Data-quality jobs over the raw tables and the star.

Each job reads the tables under ``source_dir`` and returns the violating rows
(none means the check passes).  The ``*_SQL`` constants state the same results
in plain SQL over the raw tables, for cross-checking with another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.jobs.common import raw_tables, star_store
from starforge.operators.joins import lookup_date_keys
from starforge.operators.quality import quality_report, store_and_report
from starforge.plans import checks as C
from starforge.plans import star
from starforge.plans.warehouse import build_star


def missing_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers without an order date."""
    return C.missing_order_dates(raw_tables(spark, source_dir, "order_headers")["order_headers"])


MISSING_ORDER_DATES_SQL = "SELECT * FROM order_headers WHERE orderDate IS NULL"


def duplicate_customer_numbers(spark, source_dir):
    """Customer numbers held by more than one customer row."""
    return C.duplicate_customer_numbers(raw_tables(spark, source_dir, "customers")["customers"])


DUPLICATE_CUSTOMER_NUMBERS_SQL = """
SELECT customerNumber, count(*) AS n_records FROM customers
WHERE customerNumber IS NOT NULL GROUP BY customerNumber HAVING count(*) > 1"""


def orphan_order_customers(spark, source_dir):
    """Order headers whose customer number matches no customer."""
    t = raw_tables(spark, source_dir, "order_headers", "customers")
    return C.orphan_order_customers(t["order_headers"], t["customers"])


ORPHAN_ORDER_CUSTOMERS_SQL = """
SELECT orderNumber, orderDate, customerNumber FROM order_headers o
WHERE customerNumber IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customerNumber = o.customerNumber)"""


def orphan_lines_of_known_products(spark, source_dir):
    """Non-zero-quantity lines whose order is missing among orders that are not cancelled."""
    t = raw_tables(spark, source_dir, "orderdetails", "order_headers")
    return C.orphan_lines_of_known_products(t["orderdetails"], t["order_headers"])


ORPHAN_LINES_OF_KNOWN_PRODUCTS_SQL = """
SELECT orderNumber, orderLineNumber, productCode FROM orderdetails d
WHERE quantityOrdered <> 0 AND orderNumber IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_headers o
                  WHERE o.status <> 'Cancelled' AND o.orderNumber = d.orderNumber)"""


def duplicate_order_line_keys(spark, source_dir):
    """(order number, line number) pairs held by more than one line."""
    return C.duplicate_order_line_keys(raw_tables(spark, source_dir, "orderdetails")["orderdetails"])


DUPLICATE_ORDER_LINE_KEYS_SQL = """
SELECT orderNumber, orderLineNumber, count(*) AS n_records FROM orderdetails
GROUP BY orderNumber, orderLineNumber HAVING count(*) > 1"""


def unexpected_order_statuses(spark, source_dir):
    """Status values outside the accepted set, with counts."""
    return C.unexpected_order_statuses(raw_tables(spark, source_dir, "order_headers")["order_headers"])


UNEXPECTED_ORDER_STATUSES_SQL = """
SELECT status, count(*) AS n_records FROM order_headers
WHERE status IS NOT NULL
  AND status NOT IN ('Shipped', 'Cancelled', 'Resolved', 'On Hold', 'In Process', 'Disputed')
GROUP BY status"""


def out_of_range_quantities(spark, source_dir):
    """Order lines with quantity outside 1..1000."""
    return C.out_of_range_quantities(raw_tables(spark, source_dir, "orderdetails")["orderdetails"])


OUT_OF_RANGE_QUANTITIES_SQL = """
SELECT * FROM orderdetails WHERE quantityOrdered < 1 OR quantityOrdered > 1000"""


def forbidden_office_codes(spark, source_dir):
    """Forbidden office codes that employees reference."""
    return C.forbidden_office_codes(raw_tables(spark, source_dir, "employees")["employees"])


FORBIDDEN_OFFICE_CODES_SQL = """
SELECT DISTINCT officeCode FROM employees WHERE officeCode IN ('0', '99', '')"""


def shipped_before_ordered(spark, source_dir):
    """Orders shipped before they were ordered."""
    return C.shipped_before_ordered(raw_tables(spark, source_dir, "order_headers")["order_headers"])


SHIPPED_BEFORE_ORDERED_SQL = """
SELECT orderNumber, orderDate, shippedDate FROM order_headers WHERE shippedDate < orderDate"""


def countries_without_credit(spark, source_dir):
    """Customer countries where no customer has a credit limit."""
    return C.countries_without_credit(raw_tables(spark, source_dir, "customers")["customers"])


COUNTRIES_WITHOUT_CREDIT_SQL = """
SELECT country, count(*) AS n_records FROM customers GROUP BY country HAVING count(creditLimit) = 0"""


def constant_price_products(spark, source_dir):
    """Products sold at one single price on all their lines."""
    return C.constant_price_products(raw_tables(spark, source_dir, "orderdetails")["orderdetails"])


CONSTANT_PRICE_PRODUCTS_SQL = """
SELECT productCode, min(priceEach) AS price, count(*) AS n_records FROM orderdetails
GROUP BY productCode HAVING count(DISTINCT priceEach) = 1"""


def blank_customer_names(spark, source_dir):
    """Customers whose name is empty or only spaces."""
    return C.blank_customer_names(raw_tables(spark, source_dir, "customers")["customers"])


BLANK_CUSTOMER_NAMES_SQL = """
SELECT customerNumber, customerName FROM customers WHERE trim(customerName, ' ') = ''"""


def shipped_date_fill_rate(spark, source_dir):
    """Order statuses whose share of filled ship dates lies outside 0.95..1."""
    return C.shipped_date_fill_rate(raw_tables(spark, source_dir, "order_headers")["order_headers"])


SHIPPED_DATE_FILL_RATE_SQL = """
SELECT status, count(shippedDate) / count(*) AS fill_share FROM order_headers GROUP BY status
HAVING count(shippedDate) / count(*) < 0.95 OR count(shippedDate) / count(*) > 1"""


def stale_customers(spark, source_dir):
    """Customers whose newest order is older than 90 days on 2024-07-01."""
    return C.stale_customers(raw_tables(spark, source_dir, "order_headers")["order_headers"])


STALE_CUSTOMERS_SQL = """
SELECT customerNumber, max(orderDate) AS newest_order_date FROM order_headers GROUP BY customerNumber
HAVING max(orderDate) IS NULL OR max(orderDate) < DATE '2024-04-02'"""


def payments_not_fewer_than_orders(spark, source_dir):
    """Customers with at least as many payments as orders."""
    t = raw_tables(spark, source_dir, "payments", "order_headers")
    return C.payments_not_fewer_than_orders(t["payments"], t["order_headers"])


PAYMENTS_NOT_FEWER_THAN_ORDERS_SQL = """
WITH a AS (SELECT customerNumber, count(*) AS n FROM payments GROUP BY customerNumber),
     b AS (SELECT customerNumber, count(*) AS n FROM order_headers GROUP BY customerNumber),
     j AS (SELECT coalesce(a.customerNumber, b.customerNumber) AS customerNumber,
                  coalesce(a.n, 0) AS a_count, coalesce(b.n, 0) AS b_count
           FROM a FULL JOIN b ON a.customerNumber IS NOT DISTINCT FROM b.customerNumber)
SELECT customerNumber, a_count, b_count,
       CASE WHEN a_count = b_count THEN 1 ELSE a_count - b_count END AS row_count_delta
FROM j WHERE a_count >= b_count"""


def order_line_sequence_breaks(spark, source_dir):
    """Order lines whose number is not the previous line number plus one."""
    return C.order_line_sequence_breaks(raw_tables(spark, source_dir, "orderdetails")["orderdetails"])


ORDER_LINE_SEQUENCE_BREAKS_SQL = """
WITH w AS (
  SELECT orderNumber, orderLineNumber,
         lag(orderLineNumber) OVER (PARTITION BY orderNumber ORDER BY orderLineNumber) AS previous_line_number
  FROM orderdetails WHERE orderLineNumber IS NOT NULL)
SELECT orderNumber, orderLineNumber, previous_line_number FROM w
WHERE previous_line_number IS NOT NULL AND orderLineNumber <> previous_line_number + 1"""


def overlapping_order_windows(spark, source_dir):
    """Per customer, order-to-required-date windows that are invalid or overlap the next one."""
    return C.overlapping_order_windows(raw_tables(spark, source_dir, "order_headers")["order_headers"])


def raw_quality_report(spark, source_dir):
    """Run the raw-table checks, store each check's violating rows, report failures and severity."""
    raw = raw_tables(spark, source_dir)
    store = star_store(spark, "raw_quality", source_dir)
    return store_and_report(C.raw_quality_suite(raw), store.store)


def _elt_star(spark, source_dir, tables):
    raw = raw_tables(spark, source_dir)
    return raw, build_star(raw, star_store(spark, "star_elt", source_dir), "elt", tables=tables)


def warehouse_declared_tests(spark, source_dir):
    """The six data tests declared on the star: failures per test and pass / fail."""
    _, built = _elt_star(spark, source_dir, ["fact_sales", "dim_customer"])
    rows = quality_report(C.declared_star_tests(built["fact_sales"], built["dim_customer"]))
    return rows.select(F.col("check_name").alias("test_name"), "failures",
                       F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


def sales_rowcount_by_month(spark, source_dir):
    """Per order month, sales-fact rows against raw order-line pairs, where they differ."""
    raw, built = _elt_star(spark, source_dir, ["fact_sales"])
    return C.sales_rowcount_by_month(built["fact_sales"], raw["order_headers"], raw["orderdetails"])


def order_line_cardinality_diff(spark, source_dir):
    """(order, line count) pairs present on one side only: raw lines versus the sales fact."""
    raw, built = _elt_star(spark, source_dir, ["fact_sales"])
    return C.order_line_cardinality_diff(raw["orderdetails"], built["fact_sales"])


def payment_key_agreement(spark, source_dir):
    """Payment facts whose customer key disagrees with the customer number of the matched customer."""
    raw = raw_tables(spark, source_dir)
    dims = star.build_dimensions(raw, "elt")
    cust = dims["dim_customer"]
    base = raw["payments"].select("customerNumber", "checkNumber", "paymentDate", "amount")
    matched = base.join(cust.select("CustomerKey", F.col("customerNumber").alias("__c")),
                        F.col("customerNumber") == F.col("__c"), "inner").drop("__c")
    enriched = lookup_date_keys(matched, dims["dim_date"], {"PaymentDateKey": "paymentDate"})
    enriched = enriched.where(F.col("PaymentDateKey").isNotNull())
    return C.payment_key_agreement(enriched)


def star_variant_payment_diff(spark, source_dir):
    """Payment rows found in only one of the two star variants (as sets)."""
    raw = raw_tables(spark, source_dir)
    a = star.payments_fact_plan(raw, "elt")
    b = star.payments_fact_plan(raw, "etl")
    return C.star_variant_payment_diff(a, b)


def missing_order_line_numbers(spark, source_dir):
    """Line numbers missing from an order's sequence, a sign of lines lost on the way."""
    return C.missing_order_line_numbers(raw_tables(spark, source_dir, "orderdetails")["orderdetails"])


MISSING_ORDER_LINE_NUMBERS_SQL = """
SELECT o.orderNumber, n.n AS missing_line_number
FROM (SELECT orderNumber, max(orderLineNumber) AS h FROM orderdetails
      WHERE orderNumber IS NOT NULL AND orderLineNumber IS NOT NULL GROUP BY orderNumber) o,
     LATERAL (SELECT unnest(range(1, o.h + 1)) AS n) n
WHERE NOT EXISTS (SELECT 1 FROM orderdetails d WHERE d.orderNumber = o.orderNumber AND d.orderLineNumber = n.n)"""
