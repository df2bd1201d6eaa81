"""Estimate, hierarchy and model jobs.

Estimates state their error bounds; the reporting-tree jobs iterate per tree
level; the model jobs train with Spark ML and return scores, forecasts or
segments for every input row they cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.common import raw_tables
from starforge.operators.approx import (approx_distinct_per_group, approx_quantiles, bernoulli_sample,
                                        frequent_values)
from starforge.plans import hierarchy, models, star
from starforge.plans.reports import order_lines_joined

# Quantiles of order value reported, and the line sampling rate and seed of the revenue estimate.
ORDER_VALUE_QUANTILES = (0.5, 0.9, 0.99)
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240701
# Share of all order lines from which a product counts as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_customers_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per product (HyperLogLog; exact below 200)."""
    t = raw_tables(spark, source_dir, "order_headers", "orderdetails")
    pairs = (order_lines_joined(t["order_headers"], t["orderdetails"])
             .where(F.col("productCode").isNotNull() & F.col("customerNumber").isNotNull()))
    return approx_distinct_per_group(pairs, ["productCode"], "customerNumber", "approx_customers")


def approx_order_value_quantiles(spark, source_dir):
    """Median, 90th and 99th percentile of order value, rank error below 1e-4."""
    t = raw_tables(spark, source_dir, "order_headers", "orderdetails")
    values = (order_lines_joined(t["order_headers"], t["orderdetails"]).groupBy("orderNumber")
              .agg(F.sum("line_amount").alias("order_value")).where(F.col("order_value").isNotNull()))
    return approx_quantiles(values, "order_value", ORDER_VALUE_QUANTILES, value_name="order_value")


def sampled_revenue_estimate(spark, source_dir):
    """Yearly line revenue estimated from a one-percent sample of joined order lines, scaled up by 100."""
    t = raw_tables(spark, source_dir, "order_headers", "orderdetails")
    pairs = order_lines_joined(t["order_headers"], t["orderdetails"]).where(F.col("orderDate").isNotNull())
    return (bernoulli_sample(pairs, SAMPLE_FRACTION, SAMPLE_SEED).groupBy(F.year("orderDate").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("sampled_lines"),
                 (F.coalesce(F.sum("line_amount"), F.lit(0.0)) / SAMPLE_FRACTION).alias("est_revenue")))


def heavy_hitter_products(spark, source_dir):
    """Products on at least one percent of all order lines, with their share."""
    lines = raw_tables(spark, source_dir, "orderdetails")["orderdetails"]
    return frequent_values(lines, "productCode", HEAVY_HITTER_SHARE)


def employee_reporting_levels(spark, source_dir):
    """Depth of each employee in the reporting tree and the head at its top."""
    return hierarchy.reporting_levels(raw_tables(spark, source_dir, "employees")["employees"])


def employee_total_reports(spark, source_dir):
    """Direct reports and everyone below each employee."""
    return hierarchy.total_reports(raw_tables(spark, source_dir, "employees")["employees"])


def order_cancellation_model(spark, source_dir):
    """Risk that an open order ends cancelled or disputed, from a model fit on closed orders."""
    t = raw_tables(spark, source_dir, "order_headers", "orderdetails", "customers")
    scored, auc = models.order_cancellation_model(t["order_headers"], t["orderdetails"], t["customers"])
    return scored.withColumn("holdout_auc", F.lit(auc))


def monthly_revenue_forecast(spark, source_dir):
    """Next quarter's monthly revenue per sales office, from the trend of the sales fact."""
    raw = raw_tables(spark, source_dir)
    return models.monthly_revenue_forecast(star.sales_fact_plan(raw, "elt"))


def customer_segments(spark, source_dir):
    """Behaviour segments of customers from order frequency, recency, value and credit use."""
    t = raw_tables(spark, source_dir, "customers", "order_headers", "orderdetails", "payments")
    feats = models.customer_segment_features(t["customers"], t["order_headers"], t["orderdetails"], t["payments"])
    return models.customer_segments(feats)
