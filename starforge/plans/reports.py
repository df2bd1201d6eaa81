"""Reports over the raw tables and the star.

All are aggregation plans: grouped totals use partial aggregation before the
shuffle, top-k per group uses a ``row_number`` filter that Spark limits per map
task (WindowGroupLimit), and calendar attributes of a ``yyyyMMdd`` date key
are computed from the key itself instead of joining the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.cleaning import restored_integer
from starforge.functions.dates import intervals_between, month_start
from starforge.functions.keys import surrogate_key
from starforge.functions.numeric import haversine_distance, safe_divide, width_bucket
from starforge.functions.web import url_host, url_parameter, url_path
from starforge.operators.joins import file_bytes, lookup, sent_if_small, with_scalar
from starforge.operators.ordered import running_max_before
from starforge.operators.reshape import group_by_leading, latest_per_key, pivot, top_values, unpivot
from starforge.operators.sequence import dense_rank_keys

# Statuses that get their own column in the per-customer status pivot.
PIVOT_STATUSES = ["Shipped", "Cancelled", "Resolved", "On Hold", "In Process", "Disputed"]
# Credit-limit buckets: ten of 20,000 between 0 and 200,000.
CREDIT_BUCKETS = (0.0, 200000.0, 10)
# Reference date of the outstanding-balance aging.
AGING_AS_OF = dt.date(2024, 7, 31)
# Bytes of order-line files whose product pairs one task counts.
PAIR_PART_BYTES = 2 * 1024 * 1024
# Bytes of order-line files whose orders one task counts.
ORDER_PART_BYTES = 2 * 1024 * 1024
# Order numbers are issued in ranges of this size, one per sales desk.
ORDER_NUMBER_RANGE = 1_000_000_000


def order_lines_joined(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """Each order line with its header; line_amount = quantity * price (NULL in, NULL out)."""
    heads = order_headers.select("orderNumber", "orderDate", "status", "customerNumber")
    lines = orderdetails.select("orderNumber", "orderLineNumber", "productCode", "quantityOrdered", "priceEach")
    return (heads.join(lines, "orderNumber", "inner")
            .withColumn("line_amount", F.col("quantityOrdered") * F.col("priceEach")))


def _year_of_key(key: str) -> Column:
    return (F.col(key) / 10000).cast("int")


def _month_of_key(key: str) -> Column:
    return ((F.col(key) / 100).cast("int") % 100).cast("int")


def recent_orders_lookback(order_headers: DataFrame, days: int = 3) -> DataFrame:
    """Orders dated on or after the newest order date minus ``days``."""
    newest = order_headers.agg(F.max("orderDate")).scalar()
    return (order_headers.where(F.col("orderDate") >= F.date_sub(newest, days))
            .select("orderNumber", "orderDate", "status", "customerNumber"))


def payments_after_last_order(payments: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Every payment with the newest order date and the days between them."""
    out = with_scalar(payments.select("customerNumber", "checkNumber", "paymentDate", "amount"),
                      order_headers.agg(F.max("orderDate")), "last_order_date")
    return out.withColumn("days_after", F.datediff("paymentDate", "last_order_date"))


def revenue_by_status_month(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    pairs = order_lines_joined(order_headers, orderdetails)
    return (pairs.groupBy("status", month_start("orderDate").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantityOrdered").alias("quantity"),
                 F.sum("line_amount").alias("revenue")))


def customer_status_pivot(order_headers: DataFrame) -> DataFrame:
    """Orders per customer and status, one column per status."""
    return pivot(order_headers, ["customerNumber"], "status", {s: s.lower().replace(" ", "_") for s in PIVOT_STATUSES})


def product_measures_unpivot(products: DataFrame) -> DataFrame:
    """Stock level and prices of each product as (field_name, text value) rows."""
    return unpivot(products.select("productCode", "quantityInStock", "buyPrice", "MSRP"),
                   cast_to="string", exclude=["productCode"])


def latest_order_per_customer(order_headers: DataFrame) -> DataFrame:
    """Each customer's latest order (then largest order number), returned whole."""
    best = latest_per_key(order_headers, "customerNumber", ["orderDate", "orderNumber"])
    return best.select("customerNumber", "orderNumber", "orderDate", "requiredDate", "shippedDate",
                       "status", "comments")


def customer_sequence_keys(customers: DataFrame) -> DataFrame:
    return dense_rank_keys(customers, "customerNumber", "customer_key")


def sales_rep_office_chain(order_headers: DataFrame, customers: DataFrame, employees: DataFrame,
                           offices: DataFrame) -> DataFrame:
    """Order -> customer -> sales rep -> office, each a left lookup; repeats multiply."""
    chain = lookup(order_headers.select("orderNumber", "customerNumber"), customers, "customerNumber",
                   ["salesRepEmployeeNumber"])
    chain = lookup(chain, employees, [("salesRepEmployeeNumber", "employeeNumber")],
                   {"officeCode": "__rep_office"})
    chain = lookup(chain, offices, [("__rep_office", "officeCode")], ["officeCode", "territory"])
    return chain.select("orderNumber", "customerNumber",
                        restored_integer("salesRepEmployeeNumber").alias("salesRepEmployeeNumber"),
                        "officeCode", "territory")


def leading_columns_rollup(payments: DataFrame) -> DataFrame:
    return group_by_leading(payments.select("customerNumber", "paymentDate", "amount"), 2,
                            F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("total_amount"))


def monthly_revenue_by_office(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue, profit, orders and lines per rep office and order month of the sales fact.

    ``heads`` and ``lines`` are the halves of the fact, see :func:`starforge.plans.star.sales_halves`.  All lines of an
    order fall to the same offices and months, so they are summed first.  The orders are dealt out in parts of bounded
    size, since a task keeps all of its orders in memory to count them.
    """
    parts = 1 + file_bytes(lines) // ORDER_PART_BYTES
    heads, lines = (half.repartition(parts, "orderNumber") for half in (heads.where("orderNumber is not null"), lines.where("orderNumber is not null")))
    per_order = lines.groupBy("orderNumber").agg(
        F.sum("totalLineAmount").alias("revenue"), F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("lines"))
    return (heads.join(per_order, "orderNumber")
            .groupBy("OfficeKey", _year_of_key("OrderDateKey").alias("Year"), _month_of_key("OrderDateKey").alias("MonthOfYear"))
            .agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
                 F.count_distinct("orderNumber").alias("orders"), F.sum("lines").alias("lines")))


def product_line_profitability(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, profit, margin and quantity per product line and year."""
    with_line = lookup(fact_sales, sent_if_small(dim_product), "ProductKey", ["productLine"])
    return (with_line.groupBy("productLine", _year_of_key("OrderDateKey").alias("Year"))
            .agg(F.sum("totalLineAmount").alias("revenue"), F.sum("profit").alias("profit"),
                 F.sum("quantityOrdered").alias("quantity"))
            .withColumn("margin", safe_divide("profit", "revenue"))
            .select("productLine", "Year", "revenue", "profit", "margin", "quantity"))


def sales_rep_leaderboard(fact_sales: DataFrame) -> DataFrame:
    """Reps ranked by their customers' revenue within each year (ties share a rank)."""
    per_rep = (fact_sales.where(F.col("EmployeeKey").isNotNull() & F.col("OrderDateKey").isNotNull())
               .groupBy(_year_of_key("OrderDateKey").alias("Year"), "EmployeeKey")
               .agg(F.sum("totalLineAmount").alias("revenue"), F.count_distinct("CustomerKey").alias("customers")))
    w = Window.partitionBy("Year").orderBy(F.col("revenue").desc_nulls_last())
    return per_rep.withColumn("rank_in_year", F.rank().over(w).cast("int"))


def customer_revenue(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """customerNumber -> sum of line amounts over its order lines (NULL when no amount)."""
    return (order_lines_joined(order_headers, orderdetails).where(F.col("customerNumber").isNotNull())
            .groupBy("customerNumber").agg(F.sum("line_amount").alias("revenue")))


def customer_lifetime_value(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    pairs = order_lines_joined(order_headers, orderdetails).where(F.col("customerNumber").isNotNull())
    return (pairs.groupBy("customerNumber")
            .agg(F.min("orderDate").alias("first_order"), F.max("orderDate").alias("last_order"),
                 F.count_distinct("orderNumber").alias("orders"), F.sum("line_amount").alias("revenue"))
            .withColumn("avg_order_value", safe_divide("revenue", "orders")))


def top_customers_per_country(customers: DataFrame, order_headers: DataFrame, orderdetails: DataFrame,
                              k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue customers of each country (ties by smaller customer number)."""
    revenue = customer_revenue(order_headers, orderdetails).where(F.col("revenue").isNotNull())
    who = customers.select("customerNumber", "country").where(F.col("customerNumber").isNotNull()).distinct()
    ranked = who.join(revenue, "customerNumber", "inner")
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc(), F.col("customerNumber").asc())
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("country", F.col("rank").cast("int").alias("rank"), "customerNumber", "revenue"))


def customer_credit_balance(customers: DataFrame, order_headers: DataFrame, orderdetails: DataFrame,
                            payments: DataFrame) -> DataFrame:
    """Ordered, paid and outstanding amounts per customer and the share of its credit limit used."""
    limits = (customers.where(F.col("customerNumber").isNotNull()).groupBy("customerNumber")
              .agg(F.max("creditLimit").alias("credit_limit")))
    ordered = customer_revenue(order_headers, orderdetails).withColumnRenamed("revenue", "ordered")
    paid = payments.groupBy("customerNumber").agg(F.sum("amount").alias("paid"))
    out = limits.join(ordered, "customerNumber", "left").join(paid, "customerNumber", "left")
    outstanding = F.coalesce("ordered", F.lit(0.0)) - F.coalesce("paid", F.lit(0.0))
    return (out.withColumn("outstanding", outstanding)
            .withColumn("credit_usage", safe_divide("outstanding", "credit_limit"))
            .select("customerNumber", "credit_limit", "ordered", "paid", "outstanding", "credit_usage"))


def customer_outstanding_aging(balance: DataFrame, payments: DataFrame, as_of: dt.date = AGING_AS_OF) -> DataFrame:
    """Customers with an unpaid balance, aged by days since their last payment."""
    last = payments.groupBy("customerNumber").agg(F.max("paymentDate").alias("last_payment"))
    owing = balance.where(F.col("outstanding") > 0).select("customerNumber", "outstanding")
    aged = owing.join(last, "customerNumber", "left")
    days = F.datediff(F.lit(as_of), F.col("last_payment"))
    bucket = (F.when(F.col("last_payment").isNull(), F.lit("never_paid"))
              .when(days <= 30, F.lit("0-30")).when(days <= 60, F.lit("31-60"))
              .when(days <= 90, F.lit("61-90")).otherwise(F.lit("90+")))
    return aged.select("customerNumber", "outstanding", "last_payment", bucket.alias("aging_bucket"))


def shipping_latency_by_month(order_headers: DataFrame) -> DataFrame:
    """Shipped orders per order month: count, lower-median days to ship and the share shipped late."""
    shipped = (order_headers.distinct()
               .where(F.col("orderDate").isNotNull() & F.col("shippedDate").isNotNull()
                      & (F.col("shippedDate") >= F.col("orderDate"))))
    late = F.coalesce(F.col("shippedDate") > F.col("requiredDate"), F.lit(False)).cast("double")
    return (shipped.groupBy(month_start("orderDate").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("shipped_orders"),
                 # lower median: the ceil(n/2)-th smallest; its state is a value->count map
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY datediff(shippedDate, orderDate))")
                 .cast("int").alias("median_days"),
                 F.avg(late).alias("late_share")))


def late_entered_orders(order_headers: DataFrame, lag_days: int = 3) -> DataFrame:
    """Orders dated more than ``lag_days`` before an order of the same number range with a smaller number."""
    orders = (order_headers.select("orderNumber", "orderDate")
              .where(F.col("orderNumber").isNotNull() & F.col("orderDate").isNotNull()).distinct()
              .withColumn("__range", F.floor(F.col("orderNumber") / ORDER_NUMBER_RANGE)))
    prior = running_max_before(orders, ["__range"], "orderNumber", "orderDate", "max_prior_date")
    gap = F.datediff("max_prior_date", "orderDate")
    return (prior.where(gap > lag_days)
            .select("orderNumber", "orderDate", "max_prior_date", gap.cast("int").alias("lag_days")))


def product_pair_affinity(orderdetails: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs of products on at least ``min_orders`` common orders, with their support.

    Only products on ``min_orders`` or more orders can form such a pair, so
    the others are pruned before the self-join on order number.  The orders are
    cut into parts by the size of the table, since a task counts all pairs of
    its orders in memory.
    """
    lines = (orderdetails.select("orderNumber", "productCode")
             .where(F.col("orderNumber").isNotNull() & F.col("productCode").isNotNull()).distinct())
    frequent = (lines.groupBy("productCode").agg(F.count(F.lit(1)).alias("__orders"))
                .where(F.col("__orders") >= min_orders).select("productCode"))
    parts = max(int(orderdetails.sparkSession.conf.get("spark.sql.shuffle.partitions")), file_bytes(orderdetails) // PAIR_PART_BYTES)
    kept = lines.join(frequent, "productCode", "left_semi").repartition(parts, "orderNumber")
    a = kept.select("orderNumber", F.col("productCode").alias("product_a"))
    b = kept.select(F.col("orderNumber").alias("__o"), F.col("productCode").alias("product_b"))
    pairs = a.join(b, (F.col("orderNumber") == F.col("__o")) & (F.col("product_a") < F.col("product_b")))
    together = (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
                .where(F.col("orders_together") >= min_orders))
    total = orderdetails.agg(F.count_distinct("orderNumber")).scalar()
    return together.withColumn("support", F.col("orders_together") / total)


def customer_cohort_retention(order_headers: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort active in each later month."""
    active = (order_headers.where(F.col("customerNumber").isNotNull() & F.col("orderDate").isNotNull())
              .select("customerNumber", month_start("orderDate").alias("month")).distinct())
    cohort = active.groupBy("customerNumber").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_month = (active.join(cohort, "customerNumber")
                 .withColumn("months_after", intervals_between("cohort_month", "month", "month"))
                 .groupBy("cohort_month", "months_after").agg(F.count(F.lit(1)).alias("active_customers")))
    return (per_month.join(sizes, "cohort_month")
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
            .select("cohort_month", "months_after", "active_customers", "cohort_size", "retention"))


def monthly_revenue_spine(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """Revenue and line count for every month from the first to the last order month, zero-filled."""
    bounds = order_headers.agg(month_start(F.min("orderDate")).alias("lo"),
                               month_start(F.max("orderDate")).alias("hi"))
    months = bounds.select(F.explode(F.when(F.col("lo").isNotNull(),
                                            F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))))
                           .alias("month_start"))
    monthly = (order_lines_joined(order_headers, orderdetails).where(F.col("orderDate").isNotNull())
               .groupBy(month_start("orderDate").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("line_count"), F.sum("line_amount").alias("revenue")))
    return (months.join(monthly, "month_start", "left")
            .select("month_start", F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def order_fulfilment_intervals(order_headers: DataFrame) -> DataFrame:
    return order_headers.select(
        "orderNumber", "orderDate", "shippedDate",
        intervals_between("orderDate", "shippedDate", "day").alias("days_to_ship"),
        intervals_between("orderDate", "shippedDate", "week").alias("weeks_crossed"),
        intervals_between("orderDate", "shippedDate", "month").alias("months_crossed"),
        intervals_between("orderDate", "requiredDate", "day").alias("days_to_require"),
    )


def order_line_surrogate_keys(orderdetails: DataFrame) -> DataFrame:
    return orderdetails.select("orderNumber", "orderLineNumber", "productCode",
                               surrogate_key(["orderNumber", "orderLineNumber", "productCode"]).alias("line_key"))


def credit_limit_buckets(customers: DataFrame) -> DataFrame:
    return customers.select("customerNumber", "creditLimit",
                            width_bucket("creditLimit", *CREDIT_BUCKETS).alias("credit_bucket"))


def page_url_parts(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", url_host("url").alias("url_host"), url_path("url").alias("url_path"),
                        url_parameter("url", "utm_source").alias("utm_source"),
                        url_parameter("url", "utm_medium").alias("utm_medium"))


def top_products_by_lines(orderdetails: DataFrame, k: int = 20) -> DataFrame:
    return top_values(orderdetails, "productCode", k)


def customer_office_distance(customers: DataFrame, employees: DataFrame, offices: DataFrame) -> DataFrame:
    """Distance from each customer to its sales rep's office, in miles and kilometres.

    ``customers`` and ``offices`` carry ``lat`` / ``lon`` columns in degrees.
    Customers chain to employees on the rep number and to offices on the
    office code (inner matches; repeats multiply).
    """
    c = customers.select("customerNumber", "salesRepEmployeeNumber", F.col("lat").alias("c_lat"),
                         F.col("lon").alias("c_lon"))
    e = employees.select(F.col("employeeNumber").alias("__emp"), F.col("officeCode").alias("__emp_office"))
    o = offices.select("officeCode", F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"))
    chain = (c.join(e, F.col("salesRepEmployeeNumber") == F.col("__emp"))
             .join(o, F.col("__emp_office") == F.col("officeCode")))
    return chain.select("customerNumber", "officeCode",
                        haversine_distance("c_lat", "c_lon", "o_lat", "o_lon", "mi").alias("distance_mi"),
                        haversine_distance("c_lat", "c_lon", "o_lat", "o_lon", "km").alias("distance_km"))


def revenue_by_year_territory(fact_sales: DataFrame, dim_office: DataFrame) -> DataFrame:
    """Lines, revenue and profit of the sales fact per order year and sales territory (NULL groups kept)."""
    with_territory = lookup(fact_sales, dim_office, "OfficeKey", ["territory"])
    return (with_territory.groupBy(_year_of_key("OrderDateKey").alias("Year"), "territory")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("totalLineAmount").alias("revenue"),
                 F.sum("profit").alias("profit")))


def vendors_by_revenue(order_headers: DataFrame, orderdetails: DataFrame, products: DataFrame) -> DataFrame:
    """Vendors by the revenue of their products, highest first; a row 'none' when nothing was sold.

    Revenue is summed per product before vendors are looked up, so a frequent product is one row there.
    Products that are unknown or have no vendor count for the NULL vendor.
    """
    sold = order_lines_joined(order_headers, orderdetails).groupBy("productCode").agg(
        F.coalesce(F.sum("line_amount"), F.lit(0.0)).alias("amount"))
    vendors = products.where("productVendor is not null").select("productCode", "productVendor").distinct()
    revenue = sold.join(vendors, "productCode", "left").groupBy("productVendor").agg(F.round(F.sum("amount"), 2).alias("revenue"))
    order = Window.orderBy(F.col("revenue").desc(), F.col("productVendor").asc_nulls_last())  # one row per vendor
    ranked = revenue.select(F.row_number().over(order).alias("position"), "productVendor", "revenue")
    # one row that meets all vendors, so the lines are read once; it stays alone when there are none
    found = order_headers.sparkSession.range(1).select(F.lit("none").alias("nothing")).join(ranked, F.lit(True), "left")
    return found.select(F.coalesce("position", F.lit(1)).alias("position"),
                        F.when(F.col("position").isNull(), F.col("nothing")).otherwise(F.col("productVendor")).alias("productVendor"),
                        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def hourly_event_activity(events: DataFrame) -> DataFrame:
    """Events, distinct users and total value of every hour from the first to the last event."""
    ts = F.col("ts").cast("timestamp_ntz")
    timed = events.where("ts is not null").select(
        (ts - F.make_dt_interval(mins=F.minute(ts), secs=F.expr("extract(second from cast(ts as timestamp_ntz))"))).alias("hour_start"),
        "user_id", "value")
    active = timed.groupBy("hour_start").agg(F.count("*").alias("event_count"), F.count_distinct("user_id").alias("users"),
                                             F.sum("value").alias("total_value"))
    hours = (timed.agg(F.min("hour_start").alias("a"), F.max("hour_start").alias("b")).where("a is not null")
             .select(F.explode(F.expr("sequence(a, b, interval 1 hour)")).alias("hour_start")))
    return hours.join(active, "hour_start", "left").na.fill(0)


def product_line_revenue_matrix(order_headers: DataFrame, orderdetails: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per order month, one column for each product line in the data.

    Lines that differ in case or outer spaces share a column; products that are unknown or have no line
    count for ``no_line``.
    """
    name = F.regexp_replace(F.lower(F.trim("productLine")), "[^a-z0-9]+", "_")
    lines = products.where("productCode is not null").groupBy("productCode").agg(F.min(name).alias("line"))
    by_line = (order_lines_joined(order_headers, orderdetails).join(sent_if_small(lines), "productCode", "left")
               .groupBy(month_start("orderDate").alias("order_month"), F.coalesce("line", F.lit("no_line")).alias("line"))
               .agg(F.coalesce(F.sum("line_amount"), F.lit(0.0)).alias("revenue")))
    found = [r[0] for r in lines.select(F.coalesce("line", F.lit("no_line")).alias("line")).distinct().collect()]
    return pivot(by_line, ["order_month"], "line", sorted({*found, "no_line"}), then_value=F.col("revenue"), else_value=0.0)


def rolling_top_products(order_headers: DataFrame, orderdetails: DataFrame, months: int = 12, k: int = 10) -> DataFrame:
    """Per calendar month, the ``k`` products on the most order lines in the ``months`` months that end with it.

    Lines are counted per month first; each count then goes to every list whose span holds its month.
    """
    lines = order_lines_joined(order_headers, orderdetails).where("orderDate is not null and productCode is not null")
    monthly = lines.groupBy(month_start("orderDate").alias("month"), "productCode").agg(F.count("*").alias("n"))
    newest = monthly.agg(F.max("month")).scalar()
    lists = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i)))
    spans = (monthly.select(lists.alias("month_start"), "productCode", "n").where(F.col("month_start") <= newest)
             .groupBy("month_start", "productCode").agg(F.sum("n").alias("line_count")))
    totals = spans.groupBy("month_start").agg(F.sum("line_count").alias("all_lines"))
    ranked = spans.withColumn("position", F.row_number().over(Window.partitionBy("month_start").orderBy(F.desc("line_count"), "productCode")))
    return ranked.where(F.col("position") <= k).join(totals, "month_start").select(
        "month_start", "position", "productCode", "line_count", (F.col("line_count") / F.col("all_lines")).alias("share"))


def unposted_payments(payments: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Payments that the payment fact leaves out, with the first reason that applies."""
    known = dim_customer.select(F.col("customerNumber").alias("known")).distinct()
    days = dim_date.select(F.col("FullDate").alias("day"))
    found = payments.join(days, F.col("paymentDate") == F.col("day"), "left").join(known, F.col("customerNumber") == F.col("known"), "left")
    reason = (F.when(F.col("paymentDate").isNull(), "no_date").when(F.col("day").isNull(), "outside_calendar")
              .when(F.col("customerNumber").isNull(), "no_customer").when(F.col("known").isNull(), "unknown_customer"))
    return found.select("customerNumber", "checkNumber", "paymentDate", "amount", reason.alias("reason")).where("reason is not null")


def order_stock_allocation(order_headers: DataFrame, orderdetails: DataFrame, products: DataFrame) -> DataFrame:
    """Give each product's stock to the open orders that want it, oldest order first.

    What earlier days take is summed per product and day, so only one day's orders of a product meet in a window.
    """
    orders = (order_headers.where("orderNumber is not null and shippedDate is null and (status is null or status != 'Cancelled')")
              .groupBy("orderNumber").agg(F.min("orderDate").alias("order_date")))
    wanted = (orderdetails.groupBy("orderNumber", "productCode").agg(F.sum("quantityOrdered").alias("quantity_ordered"))
              .where("quantity_ordered > 0").join(orders, "orderNumber"))
    stock = products.groupBy(F.col("productCode").alias("code")).agg(F.greatest(F.max("quantityInStock"), F.lit(0)).alias("stock"))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    days = (wanted.groupBy("productCode", "order_date").agg(F.sum("quantity_ordered").alias("taken"))
            .withColumn("earlier", F.coalesce(F.sum("taken").over(before("productCode").orderBy(F.col("order_date").asc_nulls_last())), F.lit(0)))
            .join(stock, F.col("productCode") == F.col("code"), "left")
            .select(F.col("productCode").alias("product"), F.col("order_date").alias("day"), (F.coalesce("stock", F.lit(0)) - F.col("earlier")).alias("left")))
    same_day = F.coalesce(F.sum("quantity_ordered").over(before("productCode", "order_date").orderBy("orderNumber")), F.lit(0))
    given = (wanted.withColumn("today", same_day)
             .join(days, F.col("productCode").eqNullSafe(F.col("product")) & F.col("order_date").eqNullSafe(F.col("day")))
             .withColumn("quantity_allocated", F.greatest(F.lit(0), F.least("quantity_ordered", F.col("left") - F.col("today"))))
             .withColumn("quantity_short", F.col("quantity_ordered") - F.col("quantity_allocated")))
    complete = F.max("quantity_short").over(Window.partitionBy("orderNumber")) == 0
    return given.select("orderNumber", "productCode", "order_date", "quantity_ordered", "quantity_allocated", "quantity_short", complete.alias("ships_complete"))
