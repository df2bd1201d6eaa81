"""Customer groups and recommendations on made-up customers."""

from small_tables import write_small_tables
from starforge.jobs.customers import orders_with_credit_limit
from starforge.plans.customers import customer_master_groups, product_recommendations


def test_chains_of_matches_share_one_master_and_blanks_match_nobody(spark):
    rows = [(5, "Ann", "Lee", "ACME ", "Oslo", "1-2"), (3, "Bo", "Ek", "acme", "oslo", "77"), (9, "Cy", "Ax", "Other", "Rome", "(77)"),
            (3, "Di", "Fay", "Moved", "Bonn", None), (1, "di", " FAY", "Third", "bonn", ""), (8, "", None, " ", "Bonn", "-"), (7, "", None, " ", "Bonn", "+"),
            (None, "Ann", "Lee", "acme", "Oslo", "77")]
    customers = spark.createDataFrame(rows, "customerNumber long, contactFirstName string, contactLastName string, customerName string, city string, phone string")
    got = {tuple(r) for r in customer_master_groups(customers).collect()}
    assert got == {(1, 1, 4), (3, 1, 4), (5, 1, 4), (9, 1, 4), (7, 7, 1), (8, 8, 1)}
    assert customer_master_groups(customers.limit(0)).count() == 0


def test_recommends_what_others_of_the_same_taste_ordered(spark):
    products = spark.createDataFrame([("a", "Cars"), ("b", "cars "), ("c", "Cars"), ("d", "Ships"), ("e", None)], "productCode string, productLine string")
    baskets = {1: "ab", 2: "abc", 3: "acd", 4: "d", 5: "de", 6: "x"}
    heads = spark.createDataFrame([(c, c) for c in baskets] + [(7, None), (None, 1)], "orderNumber long, customerNumber long")
    lines = spark.createDataFrame([(c, p) for c, ps in baskets.items() for p in ps * 2] + [(7, "c"), (None, "d")], "orderNumber long, productCode string")
    got = [tuple(r) for r in product_recommendations(heads, lines, products, count=1).orderBy("customerNumber").collect()]
    # customer 5 ties between its lines and takes the first, the one without a name; nobody shares it
    assert got == [(1, 1, "c", "cars", 2 / 3), (2, 1, "d", "cars", 1 / 3), (3, 1, "b", "cars", 2 / 3)]


def test_lookup_in_stored_buckets_moves_no_rows(spark, tmp_path):
    source = write_small_tables(spark, str(tmp_path))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = {name: spark.conf.get(name) for name in (limit, "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    for name in before:
        spark.conf.set(name, "-1")
    try:
        found = orders_with_credit_limit(spark, source, buckets=4)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert {(r.orderNumber, r.creditLimit) for r in found.collect()} == {(1, 9.0), (2, None), (3, 9.0), (4, None)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
