"""Report and transform jobs over the raw tables and the SQL-model star.

Each job reads the tables under ``source_dir`` and returns its result.  The
``*_SQL`` constants state the same results in plain SQL over the raw tables,
for cross-checking with another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.cleaning import blank_to_null as blank_to_null_columns
from starforge.functions.cleaning import restore_integer_keys as restore_integer_columns
from starforge.functions.cleaning import sanitize_text, select_except
from starforge.jobs.common import raw_tables, star_store
from starforge.operators.approx import frequent_value_sketches, top_values_of_span
from starforge.operators.reshape import union_tables
from starforge.plans import reports as R
from starforge.plans import star
from starforge.sources.raw import read_table


def _t(spark, source_dir, *names):
    return raw_tables(spark, source_dir, *names)


# Shared SQL building block: order lines with their header and line amount.
ORDER_LINES_JOINED_SQL = """
SELECT h.orderNumber, h.orderDate, h.status, h.customerNumber, d.orderLineNumber, d.productCode,
       d.quantityOrdered, d.priceEach, d.quantityOrdered * d.priceEach AS line_amount
FROM order_headers h JOIN orderdetails d ON h.orderNumber = d.orderNumber"""


def order_lines_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line paired with its order header, with the line amount."""
    t = _t(spark, source_dir, "order_headers", "orderdetails")
    return R.order_lines_joined(t["order_headers"], t["orderdetails"])


def recent_orders_lookback(spark, source_dir):
    """Orders dated within three days of the newest order date."""
    return R.recent_orders_lookback(_t(spark, source_dir, "order_headers")["order_headers"])


RECENT_ORDERS_LOOKBACK_SQL = """
SELECT orderNumber, orderDate, status, customerNumber FROM order_headers
WHERE orderDate >= (SELECT max(orderDate) FROM order_headers) - INTERVAL 3 DAY"""


def payments_after_last_order(spark, source_dir):
    """Every payment with the newest order date and the days between."""
    t = _t(spark, source_dir, "payments", "order_headers")
    return R.payments_after_last_order(t["payments"], t["order_headers"])


PAYMENTS_AFTER_LAST_ORDER_SQL = """
SELECT p.customerNumber, p.checkNumber, p.paymentDate, p.amount, m.last_order_date,
       CAST(p.paymentDate - m.last_order_date AS INTEGER) AS days_after
FROM payments p, (SELECT max(orderDate) AS last_order_date FROM order_headers) m"""


def revenue_by_status_month(spark, source_dir):
    """Order-line revenue by order status and order month."""
    t = _t(spark, source_dir, "order_headers", "orderdetails")
    return R.revenue_by_status_month(t["order_headers"], t["orderdetails"])


REVENUE_BY_STATUS_MONTH_SQL = f"""
SELECT status, CAST(date_trunc('month', orderDate) AS DATE) AS order_month, count(*) AS line_count,
       sum(quantityOrdered) AS quantity, sum(line_amount) AS revenue
FROM ({ORDER_LINES_JOINED_SQL}) GROUP BY 1, 2"""


def customer_status_pivot(spark, source_dir):
    """Orders per customer and status, one column per status."""
    return R.customer_status_pivot(_t(spark, source_dir, "order_headers")["order_headers"])


CUSTOMER_STATUS_PIVOT_SQL = """
SELECT customerNumber,
  sum(CASE WHEN status = 'Shipped' THEN 1 ELSE 0 END) AS shipped,
  sum(CASE WHEN status = 'Cancelled' THEN 1 ELSE 0 END) AS cancelled,
  sum(CASE WHEN status = 'Resolved' THEN 1 ELSE 0 END) AS resolved,
  sum(CASE WHEN status = 'On Hold' THEN 1 ELSE 0 END) AS on_hold,
  sum(CASE WHEN status = 'In Process' THEN 1 ELSE 0 END) AS in_process,
  sum(CASE WHEN status = 'Disputed' THEN 1 ELSE 0 END) AS disputed
FROM order_headers GROUP BY customerNumber"""


def product_measures_unpivot(spark, source_dir):
    """Each product's stock and price columns as (field name, text value) rows."""
    return R.product_measures_unpivot(_t(spark, source_dir, "products")["products"])


PRODUCT_MEASURES_UNPIVOT_SQL = """
SELECT productCode, 'quantityInStock' AS field_name, CAST(quantityInStock AS VARCHAR) AS value FROM products
UNION ALL SELECT productCode, 'buyPrice', CAST(buyPrice AS VARCHAR) FROM products
UNION ALL SELECT productCode, 'MSRP', CAST(MSRP AS VARCHAR) FROM products"""


def latest_order_per_customer(spark, source_dir):
    """Each customer's most recent order header."""
    return R.latest_order_per_customer(_t(spark, source_dir, "order_headers")["order_headers"])


LATEST_ORDER_PER_CUSTOMER_SQL = """
SELECT customerNumber, orderNumber, orderDate, requiredDate, shippedDate, status, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY customerNumber
                               ORDER BY orderDate DESC NULLS LAST, orderNumber DESC NULLS LAST) AS rn
  FROM order_headers WHERE customerNumber IS NOT NULL) WHERE rn = 1"""


def customer_sequence_keys(spark, source_dir):
    """Dense integer keys for customers in customer-number order."""
    return R.customer_sequence_keys(_t(spark, source_dir, "customers")["customers"])


CUSTOMER_SEQUENCE_KEYS_SQL = """
SELECT customerNumber, dense_rank() OVER (ORDER BY customerNumber) AS customer_key
FROM (SELECT DISTINCT customerNumber FROM customers WHERE customerNumber IS NOT NULL)"""


def sales_rep_office_chain(spark, source_dir):
    """Each order's customer, the customer's sales rep and the rep's office."""
    t = _t(spark, source_dir, "order_headers", "customers", "employees", "offices")
    return R.sales_rep_office_chain(t["order_headers"], t["customers"], t["employees"], t["offices"])


SALES_REP_OFFICE_CHAIN_SQL = """
SELECT o.orderNumber, o.customerNumber,
       CAST(CASE WHEN isnan(c.salesRepEmployeeNumber) THEN NULL ELSE c.salesRepEmployeeNumber END AS BIGINT)
         AS salesRepEmployeeNumber,
       f.officeCode, f.territory
FROM order_headers o
LEFT JOIN customers c ON o.customerNumber = c.customerNumber
LEFT JOIN employees e ON e.employeeNumber = c.salesRepEmployeeNumber
LEFT JOIN offices f ON f.officeCode = e.officeCode"""


def leading_columns_rollup(spark, source_dir):
    """Payments grouped by customer and payment date: count and total amount."""
    return R.leading_columns_rollup(_t(spark, source_dir, "payments")["payments"])


LEADING_COLUMNS_ROLLUP_SQL = """
SELECT customerNumber, paymentDate, count(*) AS payment_count, sum(amount) AS total_amount
FROM payments GROUP BY 1, 2"""


def _fact_sales(spark, source_dir):
    raw = raw_tables(spark, source_dir)
    dims = star.build_dimensions(raw, "elt")
    return raw, dims, star.sales_fact_plan(raw, "elt", dims)


def monthly_revenue_by_office(spark, source_dir):
    """Revenue, profit, orders and lines per sales office and month, from the sales fact."""
    raw = raw_tables(spark, source_dir)
    dims = star.build_dimensions(raw, "elt")
    return R.monthly_revenue_by_office(*star.sales_halves(raw["order_headers"], raw["orderdetails"], dims["dim_product"], dims["dim_customer"],
                                                          dims["dim_employee"], dims["dim_date"]))


def product_line_profitability(spark, source_dir):
    """Revenue, profit and margin per product line and year, from the sales fact."""
    _, dims, fact = _fact_sales(spark, source_dir)
    return R.product_line_profitability(fact, dims["dim_product"])


def sales_rep_leaderboard(spark, source_dir):
    """Sales reps ranked by their customers' revenue within each year."""
    _, _, fact = _fact_sales(spark, source_dir)
    return R.sales_rep_leaderboard(fact)


def customer_lifetime_value(spark, source_dir):
    """First and last order, order count, revenue and average order value per customer."""
    t = _t(spark, source_dir, "order_headers", "orderdetails")
    return R.customer_lifetime_value(t["order_headers"], t["orderdetails"])


CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT customerNumber, min(orderDate) AS first_order, max(orderDate) AS last_order,
       count(DISTINCT orderNumber) AS orders, sum(line_amount) AS revenue,
       sum(line_amount) / count(DISTINCT orderNumber) AS avg_order_value
FROM ({ORDER_LINES_JOINED_SQL}) WHERE customerNumber IS NOT NULL GROUP BY customerNumber"""


def top_customers_per_country(spark, source_dir):
    """The five highest-revenue customers of each country."""
    t = _t(spark, source_dir, "customers", "order_headers", "orderdetails")
    return R.top_customers_per_country(t["customers"], t["order_headers"], t["orderdetails"])


TOP_CUSTOMERS_PER_COUNTRY_SQL = f"""
WITH rev AS (SELECT customerNumber, sum(line_amount) AS revenue FROM ({ORDER_LINES_JOINED_SQL})
             WHERE customerNumber IS NOT NULL GROUP BY customerNumber),
     who AS (SELECT DISTINCT customerNumber, country FROM customers WHERE customerNumber IS NOT NULL),
     r AS (SELECT w.country, w.customerNumber, rev.revenue,
                  row_number() OVER (PARTITION BY w.country ORDER BY rev.revenue DESC, w.customerNumber) AS rank
           FROM who w JOIN rev ON w.customerNumber = rev.customerNumber WHERE rev.revenue IS NOT NULL)
SELECT country, CAST(rank AS INTEGER) AS rank, customerNumber, revenue FROM r WHERE rank <= 5"""


def _credit_balance(t):
    return R.customer_credit_balance(t["customers"], t["order_headers"], t["orderdetails"], t["payments"])


def customer_credit_balance(spark, source_dir):
    """Ordered, paid and outstanding amounts per customer and the share of its credit limit."""
    return _credit_balance(_t(spark, source_dir, "customers", "order_headers", "orderdetails", "payments"))


CUSTOMER_CREDIT_BALANCE_SQL = f"""
WITH lim AS (SELECT customerNumber, max(creditLimit) AS credit_limit FROM customers
             WHERE customerNumber IS NOT NULL GROUP BY customerNumber),
     ord AS (SELECT customerNumber, sum(line_amount) AS ordered FROM ({ORDER_LINES_JOINED_SQL})
             WHERE customerNumber IS NOT NULL GROUP BY customerNumber),
     pay AS (SELECT customerNumber, sum(amount) AS paid FROM payments GROUP BY customerNumber)
SELECT l.customerNumber, l.credit_limit, o.ordered, p.paid,
       coalesce(o.ordered, 0) - coalesce(p.paid, 0) AS outstanding,
       CASE WHEN l.credit_limit = 0 THEN NULL
            ELSE (coalesce(o.ordered, 0) - coalesce(p.paid, 0)) / l.credit_limit END AS credit_usage
FROM lim l LEFT JOIN ord o ON l.customerNumber = o.customerNumber
LEFT JOIN pay p ON l.customerNumber = p.customerNumber"""


def customer_outstanding_aging(spark, source_dir):
    """Customers with an unpaid balance, aged by days since their last payment on 2024-07-31."""
    t = _t(spark, source_dir, "customers", "order_headers", "orderdetails", "payments")
    return R.customer_outstanding_aging(_credit_balance(t), t["payments"])


CUSTOMER_OUTSTANDING_AGING_SQL = f"""
WITH b AS ({CUSTOMER_CREDIT_BALANCE_SQL}),
     lp AS (SELECT customerNumber, max(paymentDate) AS last_payment FROM payments GROUP BY customerNumber)
SELECT b.customerNumber, b.outstanding, lp.last_payment,
       CASE WHEN lp.last_payment IS NULL THEN 'never_paid'
            WHEN DATE '2024-07-31' - lp.last_payment <= 30 THEN '0-30'
            WHEN DATE '2024-07-31' - lp.last_payment <= 60 THEN '31-60'
            WHEN DATE '2024-07-31' - lp.last_payment <= 90 THEN '61-90' ELSE '90+' END AS aging_bucket
FROM b LEFT JOIN lp ON b.customerNumber = lp.customerNumber WHERE b.outstanding > 0"""


def shipping_latency_by_month(spark, source_dir):
    """Per order month: shipped orders, lower-median days to ship and share shipped late."""
    return R.shipping_latency_by_month(_t(spark, source_dir, "order_headers")["order_headers"])


SHIPPING_LATENCY_BY_MONTH_SQL = """
WITH s AS (SELECT DISTINCT * FROM order_headers),
     d AS (SELECT CAST(date_trunc('month', orderDate) AS DATE) AS month_start,
                  shippedDate - orderDate AS days,
                  CASE WHEN shippedDate > requiredDate THEN 1.0 ELSE 0.0 END AS late
           FROM s WHERE orderDate IS NOT NULL AND shippedDate IS NOT NULL AND shippedDate >= orderDate)
SELECT month_start, count(*) AS shipped_orders,
       CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days, avg(late) AS late_share
FROM d GROUP BY month_start"""


def late_entered_orders(spark, source_dir):
    """Orders entered after later-dated orders of the same number range."""
    return R.late_entered_orders(_t(spark, source_dir, "order_headers")["order_headers"])


LATE_ENTERED_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT orderNumber, orderDate FROM order_headers
           WHERE orderNumber IS NOT NULL AND orderDate IS NOT NULL),
     p AS (SELECT orderNumber, orderDate,
                  max(orderDate) OVER (PARTITION BY floor(orderNumber / 1000000000) ORDER BY orderNumber
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_date
           FROM o)
SELECT orderNumber, orderDate, max_prior_date, CAST(max_prior_date - orderDate AS INTEGER) AS lag_days
FROM p WHERE max_prior_date - orderDate > 3"""


def product_pair_affinity(spark, source_dir):
    """Product pairs on at least 20 common orders, with their support."""
    return R.product_pair_affinity(_t(spark, source_dir, "orderdetails")["orderdetails"])


PRODUCT_PAIR_AFFINITY_SQL = """
WITH l AS (SELECT DISTINCT orderNumber, productCode FROM orderdetails
           WHERE orderNumber IS NOT NULL AND productCode IS NOT NULL)
SELECT a.productCode AS product_a, b.productCode AS product_b, count(*) AS orders_together,
       count(*) / (SELECT count(DISTINCT orderNumber) FROM orderdetails) AS support
FROM l a JOIN l b ON a.orderNumber = b.orderNumber AND a.productCode < b.productCode
GROUP BY 1, 2 HAVING count(*) >= 20"""


def customer_cohort_retention(spark, source_dir):
    """Share of each first-order-month cohort that orders again in each later month."""
    return R.customer_cohort_retention(_t(spark, source_dir, "order_headers")["order_headers"])


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customerNumber, CAST(date_trunc('month', orderDate) AS DATE) AS month
           FROM order_headers WHERE customerNumber IS NOT NULL AND orderDate IS NOT NULL),
     c AS (SELECT customerNumber, min(month) AS cohort_month FROM a GROUP BY customerNumber),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER)
         AS months_after,
       count(*) AS active_customers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM a JOIN c ON a.customerNumber = c.customerNumber JOIN s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_after, s.cohort_size"""


def monthly_revenue_spine(spark, source_dir):
    """Order-line revenue for every month from the first to the last order month, zero-filled."""
    t = _t(spark, source_dir, "order_headers", "orderdetails")
    return R.monthly_revenue_spine(t["order_headers"], t["orderdetails"])


MONTHLY_REVENUE_SPINE_SQL = f"""
WITH b AS (SELECT date_trunc('month', min(orderDate)) AS lo, date_trunc('month', max(orderDate)) AS hi
           FROM order_headers),
     m AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM b
           WHERE lo IS NOT NULL),
     x AS (SELECT CAST(date_trunc('month', orderDate) AS DATE) AS month_start, count(*) AS line_count,
                  sum(line_amount) AS revenue
           FROM ({ORDER_LINES_JOINED_SQL}) WHERE orderDate IS NOT NULL GROUP BY 1)
SELECT m.month_start, coalesce(x.line_count, 0) AS line_count, coalesce(x.revenue, 0.0) AS revenue
FROM m LEFT JOIN x ON m.month_start = x.month_start"""


def order_fulfilment_intervals(spark, source_dir):
    """Days, week boundaries and month boundaries between ordering and shipping, per order."""
    return R.order_fulfilment_intervals(_t(spark, source_dir, "order_headers")["order_headers"])


ORDER_FULFILMENT_INTERVALS_SQL = """
SELECT orderNumber, orderDate, shippedDate,
       CAST(shippedDate - orderDate AS INTEGER) AS days_to_ship,
       CAST(datediff('day', date_trunc('week', orderDate), date_trunc('week', shippedDate)) / 7 AS INTEGER)
         AS weeks_crossed,
       CAST((year(shippedDate) * 12 + month(shippedDate)) - (year(orderDate) * 12 + month(orderDate)) AS INTEGER)
         AS months_crossed,
       CAST(requiredDate - orderDate AS INTEGER) AS days_to_require
FROM order_headers"""


def order_line_surrogate_keys(spark, source_dir):
    """A hashed surrogate key for every order line."""
    return R.order_line_surrogate_keys(_t(spark, source_dir, "orderdetails")["orderdetails"])


ORDER_LINE_SURROGATE_KEYS_SQL = """
SELECT orderNumber, orderLineNumber, productCode,
       md5(concat_ws('-', coalesce(CAST(orderNumber AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(CAST(orderLineNumber AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                          coalesce(productCode, '_dbt_utils_surrogate_key_null_'))) AS line_key
FROM orderdetails"""


def credit_limit_buckets(spark, source_dir):
    """Each customer's credit limit in one of ten equal-width buckets over 0..200,000."""
    return R.credit_limit_buckets(_t(spark, source_dir, "customers")["customers"])


CREDIT_LIMIT_BUCKETS_SQL = """
SELECT customerNumber, creditLimit,
       CASE WHEN creditLimit IS NULL THEN NULL WHEN creditLimit < 0 THEN 0 WHEN creditLimit >= 200000 THEN 11
            ELSE 1 + CAST(floor(creditLimit / 20000) AS BIGINT) END AS credit_bucket
FROM customers"""


def page_url_parts(spark, source_dir):
    """Host, path and two tracking parameters of each page URL, by plain text rules."""
    return R.page_url_parts(read_table(spark, source_dir, "pages"))


PAGE_URL_PARTS_SQL = """
WITH s AS (SELECT page_id, url,
                  replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '') AS h,
                  replace(replace(url, 'http://', ''), 'https://', '') AS p
           FROM pages)
SELECT page_id,
       split_part(split_part(h, '/', 1), '?', 1) AS url_host,
       split_part(CASE WHEN strpos(p, '/') > 0 THEN substr(p, strpos(p, '/') + 1)
                       WHEN strpos(p, '?') > 0 THEN substr(p, strpos(p, '?'))
                       ELSE p END, '?', 1) AS url_path,
       nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') AS utm_source,
       nullif(split_part(split_part(url, 'utm_medium=', 2), '&', 1), '') AS utm_medium
FROM s"""


def top_products_by_lines(spark, source_dir):
    """The twenty product codes on the most order lines."""
    return R.top_products_by_lines(_t(spark, source_dir, "orderdetails")["orderdetails"])


TOP_PRODUCTS_BY_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, productCode ASC NULLS LAST) AS INTEGER) AS rank,
       productCode, count(*) AS line_count
FROM orderdetails GROUP BY productCode ORDER BY rank LIMIT 20"""


def sanitize_text_columns(spark, source_dir):
    """Order headers made safe for a pipe-delimited bulk file."""
    return sanitize_text(_t(spark, source_dir, "order_headers")["order_headers"])


SANITIZE_TEXT_COLUMNS_SQL = """
SELECT orderNumber, orderDate, requiredDate, shippedDate,
       translate(coalesce(status, ''), chr(10) || chr(13) || '|"`', '     ') AS status,
       translate(coalesce(comments, ''), chr(10) || chr(13) || '|"`', '     ') AS comments,
       customerNumber
FROM order_headers"""


def restore_integer_keys(spark, source_dir):
    """Employees with the float manager reference turned back into a nullable integer."""
    return restore_integer_columns(_t(spark, source_dir, "employees")["employees"], ["reportsTo"])


RESTORE_INTEGER_KEYS_SQL = """
SELECT employeeNumber, lastName, firstName, extension, email, officeCode,
       CAST(CASE WHEN isnan(reportsTo) THEN NULL ELSE reportsTo END AS BIGINT) AS reportsTo, jobTitle
FROM employees"""


def blank_to_null(spark, source_dir):
    """Customers with empty strings replaced by NULL in every text column."""
    return blank_to_null_columns(_t(spark, source_dir, "customers")["customers"])


BLANK_TO_NULL_SQL = """
SELECT customerNumber, nullif(customerName, '') AS customerName, nullif(contactLastName, '') AS contactLastName,
       nullif(contactFirstName, '') AS contactFirstName, nullif(phone, '') AS phone,
       nullif(addressLine1, '') AS addressLine1, nullif(addressLine2, '') AS addressLine2,
       nullif(city, '') AS city, nullif(state, '') AS state, nullif(postalCode, '') AS postalCode,
       nullif(country, '') AS country, salesRepEmployeeNumber, creditLimit
FROM customers"""


def customer_columns_except(spark, source_dir):
    """All customer columns but the address block, prefixed with 'cust_'."""
    return select_except(_t(spark, source_dir, "customers")["customers"],
                         exclude=["addressline1", "ADDRESSLINE2", "postalcode"], prefix="cust_")


CUSTOMER_COLUMNS_EXCEPT_SQL = """
SELECT customerNumber AS cust_customerNumber, customerName AS cust_customerName,
       contactLastName AS cust_contactLastName, contactFirstName AS cust_contactFirstName,
       phone AS cust_phone, city AS cust_city, state AS cust_state, country AS cust_country,
       salesRepEmployeeNumber AS cust_salesRepEmployeeNumber, creditLimit AS cust_creditLimit
FROM customers"""


def address_directory_union(spark, source_dir):
    """Customers and offices stacked into one address directory tagged with the source table."""
    t = _t(spark, source_dir, "customers", "offices")
    return union_tables({"customers": t["customers"], "offices": t["offices"]})


ADDRESS_DIRECTORY_UNION_SQL = """
SELECT 'customers' AS _source, customerNumber, customerName, contactLastName, contactFirstName, phone,
       addressLine1, addressLine2, city, state, postalCode, country, salesRepEmployeeNumber, creditLimit,
       CAST(NULL AS VARCHAR) AS officeCode, CAST(NULL AS VARCHAR) AS territory
FROM customers
UNION ALL
SELECT 'offices', NULL, NULL, NULL, NULL, phone, addressLine1, addressLine2, city, state, postalCode, country,
       NULL, NULL, officeCode, territory
FROM offices"""


def revenue_by_year_territory(spark, source_dir):
    """Lines, revenue and profit per order year and sales territory, from the SQL-model star."""
    _, dims, fact = _fact_sales(spark, source_dir)
    return R.revenue_by_year_territory(fact, dims["dim_office"])


def vendors_by_revenue(spark, source_dir):
    """All product vendors ranked by the revenue of their products."""
    t = _t(spark, source_dir, "order_headers", "orderdetails", "products")
    return R.vendors_by_revenue(t["order_headers"], t["orderdetails"], t["products"])


VENDORS_BY_REVENUE_SQL = """
WITH pairs AS (SELECT d.productCode, d.quantityOrdered * d.priceEach AS amount
               FROM order_headers h JOIN orderdetails d ON h.orderNumber = d.orderNumber),
     vendors AS (SELECT DISTINCT productCode, productVendor FROM products WHERE productVendor IS NOT NULL),
     sums AS (SELECT productVendor, round(coalesce(sum(amount), 0), 2) AS revenue
              FROM pairs LEFT JOIN vendors USING (productCode) GROUP BY productVendor)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, productVendor ASC NULLS LAST) AS INTEGER), productVendor, revenue FROM sums"""


def hourly_event_activity(spark, source_dir):
    """Events, active users and total value for every hour, quiet hours included."""
    return R.hourly_event_activity(read_table(spark, source_dir, "events"))


HOURLY_EVENT_ACTIVITY_SQL = """
WITH e AS (SELECT *, date_trunc('hour', ts) AS h FROM events WHERE ts IS NOT NULL),
     g AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM e)
SELECT g.h, count(e.h), count(DISTINCT user_id), coalesce(sum(value), 0) FROM g LEFT JOIN e ON g.h = e.h GROUP BY g.h"""


def product_line_revenue_matrix(spark, source_dir):
    """Revenue per order month with one column for each product line."""
    t = _t(spark, source_dir, "order_headers", "orderdetails", "products")
    return R.product_line_revenue_matrix(t["order_headers"], t["orderdetails"], t["products"])


def rolling_top_products(spark, source_dir):
    """The ten products on the most order lines of the last twelve months, for every month."""
    t = raw_tables(spark, source_dir, "order_headers", "orderdetails")
    return R.rolling_top_products(t["order_headers"], t["orderdetails"])


ROLLING_TOP_PRODUCTS_SQL = f"""
WITH l AS (SELECT date_trunc('month', orderDate) AS m, productCode FROM ({ORDER_LINES_JOINED_SQL}) WHERE orderDate IS NOT NULL AND productCode IS NOT NULL),
     months AS (SELECT unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH)) AS month_start FROM l),
     c AS (SELECT month_start, productCode, count(*) AS line_count FROM months JOIN l ON m <= month_start AND m > month_start - INTERVAL 12 MONTH GROUP BY ALL)
SELECT CAST(month_start AS DATE), row_number() OVER (PARTITION BY month_start ORDER BY line_count DESC, productCode) AS position, productCode, line_count,
       line_count / sum(line_count) OVER (PARTITION BY month_start) AS share
FROM c QUALIFY position <= 10"""


def unposted_payments(spark, source_dir):
    """Payments missing from the SQL-model payment fact, with the reason."""
    raw = raw_tables(spark, source_dir)
    dims = star.build_dimensions(raw, "elt")
    return R.unposted_payments(raw["payments"], dims["dim_customer"], dims["dim_date"])


UNPOSTED_PAYMENTS_SQL = """
SELECT * FROM (
  SELECT customerNumber, checkNumber, paymentDate, amount,
         CASE WHEN paymentDate IS NULL THEN 'no_date'
              WHEN paymentDate < (SELECT min(orderDate) FROM order_headers) OR paymentDate >= (SELECT max(orderDate) FROM order_headers) THEN 'outside_calendar'
              WHEN customerNumber IS NULL THEN 'no_customer'
              WHEN customerNumber NOT IN (SELECT customerNumber FROM customers WHERE customerNumber IS NOT NULL) THEN 'unknown_customer' END AS reason
  FROM payments) WHERE reason IS NOT NULL"""


def order_stock_allocation(spark, source_dir):
    """What each open order gets of the stock on hand, what it lacks, and whether it can ship complete."""
    t = raw_tables(spark, source_dir, "order_headers", "orderdetails", "products")
    return R.order_stock_allocation(t["order_headers"], t["orderdetails"], t["products"])


ORDER_STOCK_ALLOCATION_SQL = """
WITH o AS (SELECT orderNumber, min(orderDate) AS order_date FROM order_headers
           WHERE orderNumber IS NOT NULL AND shippedDate IS NULL AND status IS DISTINCT FROM 'Cancelled' GROUP BY ALL),
     w AS (SELECT orderNumber, productCode, order_date, CAST(sum(quantityOrdered) AS BIGINT) AS q
           FROM orderdetails JOIN o USING (orderNumber) GROUP BY ALL HAVING sum(quantityOrdered) > 0),
     s AS (SELECT productCode AS code, greatest(max(quantityInStock), 0) AS stock FROM products GROUP BY ALL),
     r AS (SELECT w.*, coalesce(stock, 0) - coalesce(sum(q) OVER (PARTITION BY productCode ORDER BY order_date NULLS LAST, orderNumber
                                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS room
           FROM w LEFT JOIN s ON productCode = code),
     g AS (SELECT *, CAST(greatest(0, least(q, room)) AS BIGINT) AS given FROM r)
SELECT orderNumber, productCode, order_date, q, given, q - given, max(q - given) OVER (PARTITION BY orderNumber) = 0 FROM g"""


def recent_top_products(spark, source_dir):
    """The twenty products most often ordered in the last twelve months, estimated from monthly sketches.

    Sketches of finished months can be kept: a new night adds one month and merges twelve.
    """
    t = raw_tables(spark, source_dir, "order_headers", "orderdetails")
    lines = R.order_lines_joined(t["order_headers"], t["orderdetails"]).withColumn("month", F.trunc("orderDate", "month"))
    sketches = star_store(spark, "product_sketches", source_dir).store("monthly_products", frequent_value_sketches(lines.where("month is not null"), "month", "productCode"))
    return top_values_of_span(sketches.where(F.col("month") > F.add_months(sketches.agg(F.max("month")).scalar(), -12)), "productCode", 20)
