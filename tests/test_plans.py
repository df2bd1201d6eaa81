"""Physical plans: no Python in the hot path, filters and column pruning reach the Parquet scan."""

from small_tables import write_small_tables
from starforge.jobs.common import raw_tables
from starforge.plans import reports, star
from starforge.plans.models import customer_segment_features


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_fact_plan_stays_in_the_jvm(spark, data_root):
    raw = raw_tables(spark, f"{data_root}/sf0.001")
    text = plan_text(star.sales_fact_plan(raw, "elt"))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_recent_orders_prunes_columns_and_pushes_filter(spark, data_root):
    oh = raw_tables(spark, f"{data_root}/sf0.001", "order_headers")["order_headers"]
    text = plan_text(reports.recent_orders_lookback(oh))
    assert "PushedFilters: [IsNotNull(orderDate)" in text
    assert "comments" not in text.split("ReadSchema:")[-1].split("\n")[0]


def test_sales_fact_looks_up_keys_before_lines_meet_their_orders(spark, tmp_path):
    raw = raw_tables(spark, write_small_tables(spark, str(tmp_path / "raw")))
    for variant in star.VARIANTS:
        plan = star.sales_fact_plan(raw, variant)._jdf.queryExecution().optimizedPlan().toString()
        last_join = next(line for line in plan.splitlines() if "Join " in line)
        assert "Inner" in last_join and last_join.count("orderNumber") == 2


def test_customer_segments_sum_lines_per_order_first(spark, tmp_path):
    raw = raw_tables(spark, write_small_tables(spark, str(tmp_path / "raw")))
    features = customer_segment_features(raw["customers"], raw["order_headers"].unionAll(raw["order_headers"]), raw["orderdetails"], raw["payments"])
    assert "Aggregate [orderNumber" in features._jdf.queryExecution().optimizedPlan().toString()
    found = {r.customerNumber: (r.frequency, r.monetary) for r in features.collect()}
    assert found == {400: (0.0, 0.0), 500: (2.0, 90.0), 600: (1.0, 120.0)}  # every header comes twice
