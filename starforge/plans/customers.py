"""Customer master data and recommendations: which numbers are one business, and what to offer a customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.components import connected_components

# Customer columns that name one business when all columns of an entry agree.
MATCHING_COLUMNS = [["customerName", "city"], ["contactFirstName", "contactLastName", "city"], ["phone"]]
RECOMMENDED = 10


def _comparable(column: str) -> Column:
    """Digits of a phone number, else the text in lower case without outer spaces; NULL if nothing is left."""
    plain = F.regexp_replace(column, "[^0-9]", "") if column == "phone" else F.trim(F.lower(column))
    return F.nullif(plain, F.lit(""))


def customer_master_groups(customers: DataFrame) -> DataFrame:
    """The smallest customer number of each business, and how many numbers the business has.

    Two numbers are one business if any entry of ``MATCHING_COLUMNS`` agrees between their rows, or if a chain of
    such matches links them.  Each number is linked to the smallest number with the same values only, so a value
    shared by very many customers gives one link for each of them and no pairs.
    """
    known = customers.where(F.col("customerNumber").isNotNull())
    keys = F.array(*[F.array(F.lit(str(i)), *map(_comparable, columns)) for i, columns in enumerate(MATCHING_COLUMNS)])
    values = (known.select("customerNumber", F.explode(keys).alias("value"))
              .where(~F.exists("value", lambda part: part.isNull())).distinct())
    least = values.groupBy("value").agg(F.min("customerNumber").alias("least"), F.max("customerNumber").alias("most"))
    links = values.join(least.where("least < most"), "value").select("customerNumber", "least")
    grouped = (known.select("customerNumber").distinct()
               .join(connected_components(links), F.col("customerNumber") == F.col("node"), "left")
               .select("customerNumber", F.coalesce("component", "customerNumber").alias("master_number")))
    sizes = grouped.groupBy("master_number").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "master_number").select("customerNumber", "master_number", "group_size")


def product_recommendations(order_headers: DataFrame, orderdetails: DataFrame, products: DataFrame,
                            count: int = RECOMMENDED) -> DataFrame:
    """Up to ``count`` products for each customer that it has not ordered but similar customers order most.

    Similar customers have the same favourite product line: the one with most of their ordered products (ties:
    first by name).  Products rank by the share of similar customers that ordered them, then by code.  A customer
    with n products finds ``count`` new ones among the first n + ``count`` of its group's ranking, so only these are
    looked up, and the work grows with the number of ordered products.  Unknown products are not considered.
    """
    lines = products.where(F.col("productCode").isNotNull()).groupBy("productCode").agg(
        F.coalesce(F.min(F.lower(F.trim("productLine"))), F.lit("")).alias("line"))
    heads = order_headers.where("orderNumber is not null and customerNumber is not null").select("orderNumber", "customerNumber").distinct()
    ordered = (heads.join(orderdetails.select("orderNumber", "productCode"), "orderNumber").select("customerNumber", "productCode").distinct()
               .join(lines, "productCode"))
    per_line = ordered.groupBy("customerNumber", "line").agg(F.count("*").alias("n"))
    taste = per_line.groupBy("customerNumber").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "line")).getField("line").alias("favourite_line"), F.sum("n").alias("n_products"))
    buyers = (ordered.join(taste, "customerNumber").groupBy("favourite_line", "productCode").agg(F.count("*").alias("buyers")))
    sizes = taste.groupBy("favourite_line").agg(F.count("*").alias("customers"))
    place = F.row_number().over(Window.partitionBy("favourite_line").orderBy(F.desc("buyers"), "productCode"))
    ranking = buyers.withColumn("place", place).join(sizes, "favourite_line").select(
        "favourite_line", "place", "productCode", (F.col("buyers") / F.col("customers")).alias("share_of_similar"))
    offered = taste.withColumn("place", F.explode(F.sequence(F.lit(1), (F.col("n_products") + count).cast("int"))))
    new = (offered.join(ranking, ["favourite_line", "place"])
           .join(ordered.select("customerNumber", "productCode"), ["customerNumber", "productCode"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("customerNumber").orderBy("place"))
    return (new.withColumn("rank", rank).where(F.col("rank") <= count)
            .select("customerNumber", "rank", "productCode", "favourite_line", "share_of_similar"))
