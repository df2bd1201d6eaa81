"""The reporting tree: depth and head of each employee, and everyone below each employee.

Each employee has at most one manager, so the reporting lines form trees
(headed by employees without a manager, or hanging from a manager number that
is no employee) and possibly loops.  Both jobs iterate once per tree level,
joining only the current frontier, and cut the plan's lineage with
``checkpoint()`` after every level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir


def manager_edges(employees: DataFrame) -> DataFrame:
    """One row per distinct non-NULL employee number with its manager as bigint.

    NULL or NaN means no manager; when rows disagree, the smallest non-NaN value wins.
    """
    mgr = F.when(~F.isnan("reportsTo"), F.col("reportsTo"))
    return (employees.where(F.col("employeeNumber").isNotNull())
            .groupBy("employeeNumber").agg(F.min(mgr).alias("__m"))
            .select("employeeNumber", F.col("__m").cast("long").alias("manager")))


def reporting_levels(employees: DataFrame) -> DataFrame:
    """Level (head = 1) and top employee of each employee; NULL when the chain is broken or loops."""
    spark = employees.sparkSession
    ensure_checkpoint_dir(spark)
    edges = manager_edges(employees).checkpoint()
    frontier = edges.where(F.col("manager").isNull()).select(
        "employeeNumber", F.lit(1).alias("level"), F.col("employeeNumber").alias("top_employee"))
    reached = frontier
    level = 1
    while frontier.limit(1).count() > 0:
        level += 1
        nxt = (edges.join(frontier.select(F.col("employeeNumber").alias("manager"), "top_employee"), "manager")
               .select("employeeNumber", F.lit(level).alias("level"), "top_employee"))
        frontier = nxt.checkpoint()
        reached = reached.unionByName(frontier).checkpoint()
    return (edges.join(reached, "employeeNumber", "left")
            .select("employeeNumber", F.col("level").cast("int").alias("level"), "top_employee"))


def total_reports(employees: DataFrame) -> DataFrame:
    """Direct reports and everyone reaching each employee through manager links (never itself).

    Leaves are peeled level by level, each passing its subtree size up to its
    manager.  What cannot be peeled are the loops: every member of a loop is
    reached by the whole component (the loop plus the trees hanging into it).
    """
    spark = employees.sparkSession
    ensure_checkpoint_dir(spark)
    edges = manager_edges(employees).checkpoint()
    direct = (edges.where(F.col("manager") != F.col("employeeNumber")).groupBy("manager")
              .agg(F.count(F.lit(1)).alias("direct_reports")))
    # remaining nodes with the size of what has been peeled into them so far
    remaining = edges.select("employeeNumber", "manager", F.lit(1).cast("long").alias("size")).checkpoint()
    done = None
    while True:  # each round peels a leaf or ends
        has_child = remaining.where(F.col("manager").isNotNull()).select(
            F.col("manager").alias("employeeNumber")).distinct()
        leaves = remaining.join(has_child, "employeeNumber", "left_anti").checkpoint()
        if leaves.limit(1).count() == 0:
            break
        peeled = leaves.select("employeeNumber", (F.col("size") - 1).alias("total_reports"))
        done = peeled if done is None else done.unionByName(peeled)
        passed = (leaves.where(F.col("manager").isNotNull()).groupBy("manager")
                  .agg(F.sum("size").alias("__add")).withColumnRenamed("manager", "employeeNumber"))
        remaining = (remaining.join(leaves.select("employeeNumber"), "employeeNumber", "left_anti")
                     .join(passed, "employeeNumber", "left")
                     .select("employeeNumber", "manager", (F.col("size") + F.coalesce("__add", F.lit(0))).alias("size"))
                     .checkpoint())
        done = done.checkpoint()
    # loops: label each loop by its smallest member, then share the component size
    label = remaining.select("employeeNumber", "manager", F.col("employeeNumber").alias("label")).checkpoint()
    while True:  # labels only fall
        nxt = (label.alias("a").join(label.select(F.col("employeeNumber").alias("m"), F.col("label").alias("ml")),
                                     F.col("a.manager") == F.col("m"), "left")
               .select("employeeNumber", "manager", F.least("label", F.coalesce("ml", "label")).alias("label"))
               .checkpoint())
        changed = nxt.join(label.select("employeeNumber", F.col("label").alias("old")), "employeeNumber") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        label = nxt
        if changed == 0:
            break
    sizes = remaining.join(label.select("employeeNumber", "label"), "employeeNumber")
    comp = sizes.groupBy("label").agg(F.sum("size").alias("__comp"))
    looped = sizes.join(comp, "label").select("employeeNumber", (F.col("__comp") - 1).alias("total_reports"))
    totals = looped if done is None else done.unionByName(looped)
    out = (edges.select("employeeNumber").join(direct.withColumnRenamed("manager", "employeeNumber"),
                                               "employeeNumber", "left")
           .join(totals, "employeeNumber", "left"))
    return out.select("employeeNumber", F.coalesce("direct_reports", F.lit(0)).cast("long").alias("direct_reports"),
                      F.col("total_reports").cast("long").alias("total_reports"))
