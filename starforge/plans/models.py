"""Models on the warehouse: cancellation risk, revenue forecast and customer segments.

Features are built with DataFrame aggregations; training uses Spark ML
(distributed logistic regression and k-means), and the forecast is a per-office
least-squares trend solved in closed form from grouped sums.  Nothing is
collected to the driver except fitted model coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import month_index, month_start
from starforge.session import ensure_checkpoint_dir

# Outcomes counted as a failed order, statuses of orders still open, and of closed ones.
FAILED_STATUSES = ["Cancelled", "Disputed"]
OPEN_STATUSES = ["In Process", "On Hold"]
CLOSED_STATUSES = ["Shipped", "Resolved", "Cancelled", "Disputed"]
# Reference date of the customer segmentation.
SEGMENT_AS_OF = dt.date(2024, 7, 1)
SEED = 42


def order_features(order_headers: DataFrame, orderdetails: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per distinct dated order: size, value, lead time, season and customer history."""
    heads = (order_headers.where(F.col("orderNumber").isNotNull() & F.col("orderDate").isNotNull())
             .groupBy("orderNumber").agg(F.min("orderDate").alias("orderDate"),
                                         F.min("requiredDate").alias("requiredDate"),
                                         F.min("status").alias("status"),
                                         F.min("customerNumber").alias("customerNumber")))
    lines = (orderdetails.where(F.col("orderNumber").isNotNull()).groupBy("orderNumber")
             .agg(F.count(F.lit(1)).alias("n_lines"),
                  F.sum(F.col("quantityOrdered") * F.col("priceEach")).alias("order_value"),
                  F.sum("quantityOrdered").alias("units")))
    credit = (customers.where(F.col("customerNumber").isNotNull()).groupBy("customerNumber")
              .agg(F.max("creditLimit").alias("credit_limit")))
    # customer order counts aggregate per task first, so a busy customer is no hot spot
    history = heads.groupBy("customerNumber").agg(F.count(F.lit(1)).alias("customer_orders"))
    feats = (heads.join(lines, "orderNumber", "left").join(credit, "customerNumber", "left")
             .join(history, "customerNumber", "left"))
    return feats.select(
        "orderNumber", "customerNumber", "status",
        F.coalesce("n_lines", F.lit(0)).cast("double").alias("n_lines"),
        F.log1p(F.greatest(F.coalesce("order_value", F.lit(0.0)), F.lit(0.0))).alias("log_value"),
        F.coalesce("units", F.lit(0)).cast("double").alias("units"),
        F.coalesce(F.datediff("requiredDate", "orderDate"), F.lit(0)).cast("double").alias("lead_days"),
        F.month("orderDate").cast("double").alias("month"),
        F.log1p(F.greatest(F.coalesce("credit_limit", F.lit(0.0)), F.lit(0.0))).alias("log_credit"),
        F.col("credit_limit").isNull().cast("double").alias("no_credit"),
        F.log1p(F.coalesce("customer_orders", F.lit(0)).cast("double")).alias("log_customer_orders"),
    )


FEATURES = ["n_lines", "log_value", "units", "lead_days", "month", "log_credit", "no_credit", "log_customer_orders"]


def order_cancellation_model(order_headers: DataFrame, orderdetails: DataFrame, customers: DataFrame,
                             holdout: float = 0.2) -> tuple[DataFrame, float]:
    """Fit failed-order risk on closed orders; score open orders.  Returns (scores, held-out AUC).

    Features are stored once, and a hash of the order number decides which closed orders are held out.
    """
    ensure_checkpoint_dir(order_headers.sparkSession)
    feats = order_features(order_headers, orderdetails, customers).checkpoint()
    closed = (feats.where(F.col("status").isin(CLOSED_STATUSES))
              .withColumn("label", F.col("status").isin(FAILED_STATUSES).cast("double")))
    held_out = F.pmod(F.xxhash64(F.lit(SEED), "orderNumber"), F.lit(1000)) < holdout * 1000
    train, test = closed.where(~held_out), closed.where(held_out)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])
    risk = _failure_risk(pipe.fit(train))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="risk").evaluate(test.select("label", risk.alias("risk")))
    open_orders = feats.where(F.col("status").isin(OPEN_STATUSES))
    return open_orders.select("orderNumber", "customerNumber", "status", risk.alias("cancel_probability")), auc


def _failure_risk(model: PipelineModel) -> Column:
    """The fitted probability as a column over the features.

    The model's own ``transform`` sends its training summary along, and with it the session, which can't be
    sent any more once any query of the session was observed.
    """
    _, scaler, fitted = model.stages
    margin = F.lit(float(fitted.intercept))
    for name, weight, mean, std in zip(FEATURES, fitted.coefficients, scaler.mean, scaler.std):
        if std:
            margin += F.lit(float(weight)) * ((F.col(name) - F.lit(float(mean))) / F.lit(float(std)))
    return 1 / (1 + F.exp(-margin))


def monthly_office_revenue(fact_sales: DataFrame) -> DataFrame:
    """Revenue per rep office and month of the sales fact (months from the order date key)."""
    month = F.to_date(F.concat_ws("-", (F.col("OrderDateKey") / 10000).cast("int"),
                                  F.lpad(((F.col("OrderDateKey") / 100).cast("int") % 100).cast("string"), 2, "0"),
                                  F.lit("01")))
    return (fact_sales.where(F.col("OrderDateKey").isNotNull())
            .groupBy("OfficeKey", month.alias("month_start"))
            .agg(F.sum("totalLineAmount").alias("revenue"), F.max("OrderDateKey").alias("last_key")))


def monthly_revenue_forecast(fact_sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of revenue per office from a least-squares trend over its history.

    All offices are forecast for the months after the last one of the fact.  A history runs from the
    office's first month to the last complete month of the fact; months without revenue count as 0.
    Sums over the month numbers 0..n-1 have closed forms, so only months with revenue are read.
    Forecasts below 0 are given as 0, and offices without a complete month have none.
    """
    monthly = monthly_office_revenue(fact_sales)
    newest = F.to_date(F.max("last_key").over(Window.partitionBy()).cast("string"), "yyyyMMdd")  # offices x months
    hist = monthly.withColumn("newest", newest).withColumn("x", month_index("month_start").cast("double"))
    complete = month_index("newest") - F.when(F.col("newest") == F.last_day("newest"), 0).otherwise(1)
    hist = hist.withColumn("last_x", complete.cast("double")).where("x <= last_x")
    hist = hist.withColumn("y", F.coalesce("revenue", F.lit(0.0)))
    stats = hist.groupBy("OfficeKey").agg(
        F.min("x").alias("x0"), F.max("last_x").alias("last_x"), F.max("newest").alias("newest"),
        F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    n = F.col("n")
    mean = (n - 1) / 2
    spread = n * (n * n - 1) / 12
    slope = F.when(n > 1, (F.col("sxy") - F.col("x0") * F.col("sy") - mean * F.col("sy")) / spread).otherwise(0.0)
    fitted = stats.withColumn("n", F.col("last_x") - F.col("x0") + 1).withColumn("slope", slope)
    steps = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    month = F.add_months(month_start("newest"), F.col("step"))
    ahead = month_index(month) - F.col("x0") - mean
    return steps.select("OfficeKey", month.alias("month_start"),
                        F.greatest(F.col("sy") / n + F.col("slope") * ahead, F.lit(0.0)).alias("forecast_revenue"),
                        n.cast("long").alias("history_months"))


def customer_segment_features(customers: DataFrame, order_headers: DataFrame, orderdetails: DataFrame,
                              payments: DataFrame, as_of: dt.date = SEGMENT_AS_OF) -> DataFrame:
    """Frequency, recency (NULL without an order), value and credit use per distinct customer number."""
    # one row per order before headers are joined, so lines are not moved again to their customer
    amounts = orderdetails.groupBy("orderNumber").agg(F.sum(F.col("quantityOrdered") * F.col("priceEach")).alias("amount"))
    per = (order_headers.where(F.col("customerNumber").isNotNull()).join(amounts, "orderNumber").groupBy("customerNumber")
           .agg(F.count_distinct("orderNumber").alias("orders"), F.max("orderDate").alias("last_order"), F.sum("amount").alias("revenue")))
    paid = payments.groupBy("customerNumber").agg(F.sum("amount").alias("paid"))
    lim = (customers.where(F.col("customerNumber").isNotNull()).groupBy("customerNumber")
           .agg(F.max("creditLimit").alias("credit_limit")))
    f = lim.join(per, "customerNumber", "left").join(paid, "customerNumber", "left")
    outstanding = F.coalesce("revenue", F.lit(0.0)) - F.coalesce("paid", F.lit(0.0))
    return f.select(
        "customerNumber",
        F.coalesce("orders", F.lit(0)).cast("double").alias("frequency"),
        F.datediff(F.lit(as_of), "last_order").cast("double").alias("recency_days"),
        F.coalesce("revenue", F.lit(0.0)).alias("monetary"),
        F.coalesce(F.try_divide(outstanding, F.col("credit_limit")), F.lit(0.0)).alias("credit_use"),
    )


def customer_segments(features: DataFrame, k: int = 4) -> DataFrame:
    """k-means segments over standardized (log) behaviour features, with a readable label per segment.

    Customers without an order are grouped as if their last one were the oldest of all.
    """
    recency = F.coalesce("recency_days", features.agg(F.max("recency_days")).scalar(), F.lit(0.0))
    prepared = features.select(
        "customerNumber", "frequency", "recency_days", "monetary", "credit_use",
        F.log1p("frequency").alias("f1"), F.log1p(F.greatest(recency, F.lit(0.0))).alias("f2"),
        F.log1p(F.greatest("monetary", F.lit(0.0))).alias("f3"),
        (F.signum("credit_use") * F.log1p(F.abs("credit_use"))).alias("f4"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["f1", "f2", "f3", "f4"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED),
    ])
    assigned = pipe.fit(prepared).transform(prepared)
    profile = assigned.groupBy("segment").agg(F.avg("monetary").alias("__m"), F.avg("recency_days").alias("__r"))
    rank = Window.orderBy(F.col("__m").desc())
    label = F.concat(F.lit("value_rank_"), F.row_number().over(rank).cast("string"),
                     F.when(F.col("__r") <= 365, F.lit("_active")).otherwise(F.lit("_lapsed")))
    named = profile.select("segment", label.alias("segment_label"))
    return (assigned.join(F.broadcast(named), "segment")
            .select("customerNumber", F.col("segment").cast("int").alias("segment"), "segment_label",
                    "frequency", "recency_days", "monetary", "credit_use"))
