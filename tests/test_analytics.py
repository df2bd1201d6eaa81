"""Estimates and models against exact results and simple rules."""

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from starforge.jobs import analytics, reports
from starforge.operators.approx import bernoulli_sample
from starforge.plans.models import monthly_revenue_forecast, order_cancellation_model


def test_sample_does_not_depend_on_partitions_and_draws_repeated_rows_one_by_one(spark):
    rows = spark.range(300).select((F.col("id") % 3).alias("k"), F.lit(None).cast("string").alias("v"))
    rows = rows.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(100)))).drop("again")
    once = {tuple(r) for r in bernoulli_sample(rows, 0.1, 7).groupBy("k").count().collect()}
    again = {tuple(r) for r in bernoulli_sample(rows.repartition(13), 0.1, 7).groupBy("k").count().collect()}
    assert once == again and len(once) == 3
    assert all(850 < n < 1150 for _, n in once)


def test_forecast_uses_one_last_month_and_counts_quiet_months(spark):
    # office 1 earns 10, 20, 30, 40 in January to April; office 2 only 30 in January; May is not complete
    rows = [("1", 20240110, 10.0), ("1", 20240210, 20.0), ("1", 20240310, 30.0), ("1", 20240410, 40.0),
            ("2", 20240120, 30.0), ("1", 20240502, 1.0), ("1", None, 99.0)]
    fact = spark.createDataFrame(rows, "OfficeKey string, OrderDateKey int, totalLineAmount double")
    got = {(r.OfficeKey, r.month_start): (round(r.forecast_revenue, 6), r.history_months) for r in monthly_revenue_forecast(fact, 2).collect()}
    assert got == {("1", dt.date(2024, 6, 1)): (60.0, 4), ("1", dt.date(2024, 7, 1)): (70.0, 4),
                   ("2", dt.date(2024, 6, 1)): (0.0, 4), ("2", dt.date(2024, 7, 1)): (0.0, 4)}


def test_models_score_every_row_once_and_repeat(spark, data_root):
    src = f"{data_root}/sf0.001"
    scores = [sorted(map(tuple, analytics.order_cancellation_model(spark, src).collect())) for _ in range(2)]
    assert scores[0] == scores[1] and len({r[0] for r in scores[0]}) == len(scores[0]) > 0
    segments = analytics.customer_segments(spark, src).collect()
    assert len({r.customerNumber for r in segments}) == len(segments)
    assert all((r.recency_days is None) == (r.frequency == 0) for r in segments if r.frequency == 0)


def test_cancellation_model_scores_in_a_session_that_observed_a_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    day = dt.date(2024, 1, 1)
    # orders of customer 2 fail, the others are shipped; every tenth order is open
    heads = [(n, day, day, "On Hold" if n % 10 == 0 else "Cancelled" if n % 3 == 2 else "Shipped", n % 3) for n in range(300)]
    lines = [(n, 9 if n % 3 == 2 else 1, 10.0) for n in range(300)]
    scored, auc = order_cancellation_model(
        spark.createDataFrame(heads, "orderNumber long, orderDate date, requiredDate date, status string, customerNumber long"),
        spark.createDataFrame(lines, "orderNumber long, quantityOrdered long, priceEach double"),
        spark.createDataFrame([(0, 5.0), (1, 5.0), (2, 5.0)], "customerNumber long, creditLimit double"))
    found = scored.collect()
    assert seen.get == {"n": 3} and auc == 1.0 and len(found) == 30
    assert all((r.cancel_probability > 0.5) == (r.customerNumber == 2) for r in found)


def test_product_line_matrix_adds_up_to_all_revenue(spark, data_root):
    for name in ("odd", "sf0.001"):
        src = f"{data_root}/{name}"
        matrix = reports.product_line_revenue_matrix(spark, src)
        total = sum(v for r in matrix.collect() for v in r[1:])
        exact = reports.order_lines_joined(spark, src).agg(F.sum("line_amount")).first()[0]
        assert len(matrix.columns) > 3 and abs(total - exact) < 0.01
