"""Customer master and recommendation jobs, each with the same result in plain SQL over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.common import raw_tables
from starforge.operators.joins import lookup
from starforge.plans import customers
from starforge.session import job_database, job_location
from starforge.sources.sinks import ensure_database, store_bucketed

CUSTOMER_BUCKETS = 32


def customer_master_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer numbers that belong to one business, under the smallest number of each."""
    return customers.customer_master_groups(raw_tables(spark, source_dir, "customers")["customers"])


CUSTOMER_MASTER_GROUPS_SQL = r"""
WITH RECURSIVE c AS (SELECT customerNumber AS n, nullif(trim(lower(customerName)), '') AS name, nullif(trim(lower(city)), '') AS city,
                nullif(trim(lower(contactFirstName)), '') AS given, nullif(trim(lower(contactLastName)), '') AS family,
                nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone FROM customers WHERE customerNumber IS NOT NULL),
     links AS (SELECT a.n AS a, b.n AS b FROM c a JOIN c b ON a.name = b.name AND a.city = b.city
               UNION SELECT a.n, b.n FROM c a JOIN c b ON a.given = b.given AND a.family = b.family AND a.city = b.city
               UNION SELECT a.n, b.n FROM c a JOIN c b ON a.phone = b.phone),
     reach AS (SELECT DISTINCT n AS a, n AS b FROM c UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a, min(b), count(*) FROM reach GROUP BY a"""


def customer_product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each customer that it has not ordered and that similar customers order most."""
    t = raw_tables(spark, source_dir, "order_headers", "orderdetails", "products")
    return customers.product_recommendations(t["order_headers"], t["orderdetails"], t["products"])


CUSTOMER_PRODUCT_RECOMMENDATIONS_SQL = """
WITH p AS (SELECT productCode, coalesce(min(lower(trim(productLine))), '') AS line FROM products WHERE productCode IS NOT NULL GROUP BY 1),
     o AS (SELECT DISTINCT customerNumber, productCode, line FROM order_headers JOIN orderdetails USING (orderNumber) JOIN p USING (productCode)
           WHERE customerNumber IS NOT NULL),
     t AS (SELECT customerNumber, line AS favourite FROM o GROUP BY customerNumber, line
           QUALIFY row_number() OVER (PARTITION BY customerNumber ORDER BY count(*) DESC, line) = 1),
     b AS (SELECT favourite, productCode, count(*) AS buyers FROM o JOIN t USING (customerNumber) GROUP BY ALL),
     s AS (SELECT favourite, count(*) AS customers FROM t GROUP BY 1)
SELECT customerNumber, row_number() OVER w AS rank, productCode, favourite, buyers / customers
FROM t JOIN b USING (favourite) JOIN s USING (favourite) ANTI JOIN o USING (customerNumber, productCode)
WINDOW w AS (PARTITION BY customerNumber ORDER BY buyers DESC, productCode) QUALIFY rank <= 10"""


def orders_with_credit_limit(spark: SparkSession, source_dir: str, buckets: int = CUSTOMER_BUCKETS) -> DataFrame:
    """Every order row with the highest credit limit of its customer.

    Orders and customers are stored in buckets of the customer number first, so that this lookup and later ones
    move no rows, also where the customers are too many to be sent to every task.
    """
    t = raw_tables(spark, source_dir, "order_headers", "customers")
    database, location = job_database("by_customer", source_dir), job_location(spark, "by_customer", source_dir)
    ensure_database(spark, database, location)
    limits = (t["customers"].where(F.col("customerNumber").isNotNull()).groupBy("customerNumber").agg(F.max("creditLimit").alias("creditLimit")))
    orders = store_bucketed(t["order_headers"], f"{database}.orders", f"{location}/orders", "customerNumber", buckets)
    stored = store_bucketed(limits, f"{database}.credit_limits", f"{location}/credit_limits", "customerNumber", buckets)
    return lookup(orders, stored, "customerNumber", ["creditLimit"]).select("orderNumber", "customerNumber", "orderDate", "creditLimit")


ORDERS_WITH_CREDIT_LIMIT_SQL = """
SELECT orderNumber, customerNumber, orderDate, creditLimit FROM order_headers
LEFT JOIN (SELECT customerNumber, max(creditLimit) AS creditLimit FROM customers GROUP BY 1) USING (customerNumber)"""
