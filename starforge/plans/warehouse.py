"""Warehouse jobs: land raw tables, build and store the star, refresh the sales fact.

Every stored table is replaced in one committed write, so a job that stops
part way can simply be run again from the start: it leaves the same tables and
counts as a run that never stopped.  Dimensions are stored and read back before
the facts use them, which fixes their keys for the fact lookups.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.keys import row_hash
from starforge.operators.joins import files_are_small
from starforge.plans import star
from starforge.session import BROADCAST_BYTES
from starforge.sources.sinks import create_or_replace, ensure_database, replace_partitions, replace_rows, table_exists

ROW_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])

# Moduli of the row digests by which stored orders are compared with their source.
DIGEST_PRIMES = (2**31 - 1, 2**31 - 19)

DIMENSIONS = ("dim_date", "dim_office", "dim_product", "dim_employee", "dim_customer")
FACTS = ("fact_payments", "fact_sales")
# Which stored tables each star table reads.
DEPENDS_ON = {
    "stg_date_range": (),
    "dim_date": (),
    "dim_office": (),
    "dim_product": (),
    "dim_employee": ("dim_office",),
    "dim_customer": ("dim_employee",),
    "fact_payments": ("dim_customer", "dim_date"),
    "fact_sales": ("dim_product", "dim_customer", "dim_employee", "dim_date"),
}


class StarStore:
    """Stored tables of one star: a catalog database whose tables live under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        ensure_database(spark, database)

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def exists(self, table: str) -> bool:
        return table_exists(self.spark, self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Empty the table (keeping its definition) and load ``df``; create it when missing."""
        return replace_rows(self.spark, df, self.name(table), self.path(table))

    def recreate(self, table: str, df: DataFrame) -> DataFrame:
        """Drop, recreate and fill the table."""
        return create_or_replace(self.spark, df, self.name(table), self.path(table))

    def store_partitions(self, table: str, df: DataFrame, partition_by: str, values: Collection | None = None,
                         rebalance: bool = True) -> DataFrame:
        """Replace the listed partitions, or all, in one step for readers; create the table when missing."""
        return replace_partitions(self.spark, df, self.name(table), self.path(table), partition_by, values, rebalance)

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """One row per stored table with its row count (a small summary frame)."""
        rows = [(t, self.read(t).count()) for t in tables]
        return self.spark.createDataFrame(rows, ROW_COUNT_SCHEMA)


def _closure(tables: Iterable[str]) -> list[str]:
    """The tables asked for plus everything they read, in build order."""
    wanted = set()

    def add(t):
        if t in wanted:
            return
        for dep in DEPENDS_ON[t]:
            add(dep)
        wanted.add(t)

    for t in tables:
        add(t)
    order = ("stg_date_range",) + DIMENSIONS + FACTS
    return [t for t in order if t in wanted]


def build_star(raw: dict[str, DataFrame], store: StarStore, variant: str = "elt",
               tables: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Build and store star tables (and those they depend on) in dependency order.

    Each dimension is read back from storage before a later table uses it.
    The sales fact is stored partitioned by order month.  Returns the stored
    tables, the sales fact without its partition column.
    """
    wanted = _closure(tables or (("stg_date_range",) if variant == "elt" else ()) + DIMENSIONS + FACTS)
    if variant == "etl" and "stg_date_range" in wanted:
        wanted.remove("stg_date_range")
    out: dict[str, DataFrame] = {}
    for t in wanted:
        if t == "stg_date_range":
            out[t] = store.store(t, star.stg_date_range(raw["order_headers"]))
        elif t == "dim_date":
            out[t] = store.store(t, star.dim_date(raw["order_headers"], variant))
        elif t == "dim_office":
            out[t] = store.store(t, star.dim_office(raw["offices"], variant))
        elif t == "dim_product":
            out[t] = store.store(t, star.dim_product(raw["products"], raw["productlines"], variant))
        elif t == "dim_employee":
            out[t] = store.store(t, star.dim_employee(raw["employees"], out["dim_office"], variant))
        elif t == "dim_customer":
            out[t] = store.store(t, star.dim_customer(raw["customers"], out["dim_employee"], variant))
        elif t == "fact_payments":
            out[t] = store.store(t, star.fact_payments(raw["payments"], out["dim_customer"],
                                                       out["dim_date"], variant))
        elif t == "fact_sales":
            fact = star.sales_to_store(raw["order_headers"], raw["orderdetails"], out, variant)
            stored = store.store_partitions(t, fact, star.ORDER_MONTH, rebalance=False)
            out[t] = stored.select(*star.FACT_SALES_COLUMNS)
    return out


def build_warehouse(raw: dict[str, DataFrame], store: StarStore, variant: str = "elt") -> DataFrame:
    """Build and store the whole star; one row per stored table with its row count."""
    built = build_star(raw, store, variant)
    return store.row_counts(list(built))


def land_raw(raw: dict[str, DataFrame], store: StarStore) -> DataFrame:
    """Copy raw tables unchanged: drop, recreate and fill each; one row per table with its count."""
    for t, df in raw.items():
        store.recreate(t, df)
    return store.row_counts(list(raw))


def refresh_incremental(orders: DataFrame, raw: dict[str, DataFrame], store: StarStore, lookback_days: int = 3) -> DataFrame:
    """Rebuild only the sales of orders dated within ``lookback_days`` of the newest loaded order date.

    The window start ``w`` is the newest calendar date among the stored fact's
    order date keys minus ``lookback_days``.  Every order month holding an
    order dated on or after ``w`` is rewritten: its stored rows of other
    orders are carried over and the window's orders are rebuilt from ``orders``
    and the stored dimensions.  Other months are not touched.  Readers see the
    fact as it was until all months are complete, so a refresh that stops half
    way changes nothing, and neither does running one again.  An empty (or
    missing) target gets the full fact.
    """
    dims = _stored_dimensions(store)
    if not store.exists("fact_sales") or store.read("fact_sales").isEmpty():
        return store.store_partitions("fact_sales", _sales(orders, raw, dims), star.ORDER_MONTH, rebalance=False).select(*star.FACT_SALES_COLUMNS)

    target = store.read("fact_sales")
    cal = dims["dim_date"].select(F.col("DateKey").alias("__k"), F.col("FullDate").alias("__d"))
    newest = (target.select("OrderDateKey").where(F.col("OrderDateKey").isNotNull()).distinct()
              .join(F.broadcast(cal), F.col("OrderDateKey") == F.col("__k")).agg(F.max("__d")))
    window_start = F.date_sub(newest.scalar(), lookback_days)
    window_orders = orders.where((F.col("orderDate") >= window_start) & F.col("orderNumber").isNotNull()).select("orderNumber").distinct()
    return _replace_orders(store, target, orders, raw, dims, store.recreate("fact_sales_window_orders", window_orders))


def _stored_dimensions(store: StarStore) -> dict[str, DataFrame]:
    return {d: store.read(d) for d in ("dim_product", "dim_customer", "dim_employee", "dim_date")}


def _sales(orders: DataFrame, raw: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """The sales fact of these orders, with its order month."""
    return star.sales_to_store(orders, raw["orderdetails"], dims)


def _replace_orders(store: StarStore, target: DataFrame, orders: DataFrame, raw: dict[str, DataFrame], dims: dict[str, DataFrame],
                    changed: DataFrame) -> DataFrame:
    """Rebuild the stored sales of the orders listed in ``changed`` and rewrite the months that hold them.

    The months are few, so they are listed, and the stored fact is read in those partitions only.  ``changed`` is a
    stored table.  If it is small, each executor gets it: then only the lines of these orders are moved, and the
    rows that stay are copied month by month.
    """
    small = files_are_small(changed, BROADCAST_BYTES)
    changed = changed.select(F.col("orderNumber").alias("changed"))
    if small:
        changed = F.broadcast(changed)
        lines = raw["orderdetails"]
        raw = {**raw, "orderdetails": lines.join(changed, F.col("orderNumber") == F.col("changed"), "left_semi")}
    own = orders.join(changed, F.col("orderNumber") == F.col("changed"), "left_semi")
    same = F.col("orderNumber").eqNullSafe(F.col("changed"))
    months = [r[0] for r in own.select(F.trunc("orderDate", "month").alias(star.ORDER_MONTH))
              .unionByName(target.join(changed, same, "left_semi").select(star.ORDER_MONTH)).distinct().collect()]
    if not months:
        return target.select(*star.FACT_SALES_COLUMNS)
    touched = F.col(star.ORDER_MONTH).isin([m for m in months if m is not None])
    kept = target.where(touched | F.col(star.ORDER_MONTH).isNull() if None in months else touched).join(changed, same, "left_anti")
    columns = [*star.FACT_SALES_COLUMNS, star.ORDER_MONTH]
    kept = kept.select(*columns)
    rows = (kept if small else kept.hint("rebalance", star.ORDER_MONTH)).unionByName(_sales(own, raw, dims).select(*columns))
    return store.store_partitions("fact_sales", rows, star.ORDER_MONTH, months, rebalance=False).select(*star.FACT_SALES_COLUMNS)


def differing_orders(heads: DataFrame, lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Numbers of the orders whose stored rows are not just every head of the order with every line of it.

    A stored row hashes to the product of the hashes of its two halves, modulo a prime.  Summed over all pairs
    of an order this is the sum over its heads times the sum over its lines, so the pairs need not be made: each
    side is added up where it is read.  Two primes together keep 62 bits of the hashes.
    """
    head, line = row_hash(star.SALES_HEAD_COLUMNS), row_hash(star.SALES_LINE_COLUMNS)

    def side(number: int, df: DataFrame, *hashes: Column) -> DataFrame:
        digests = [reduce(lambda a, b: F.pmod(a * b, F.lit(p)), [F.pmod(h, F.lit(p)) for h in hashes]) for p in DIGEST_PRIMES]
        return df.select("orderNumber", F.lit(number).alias("side"), F.lit(1).cast("long").alias("n"), *[d.alias(f"d{i}") for i, d in enumerate(digests)])

    sides = [side(0, heads.where("orderNumber is not null"), head), side(1, lines.where("orderNumber is not null"), line), side(2, stored, head, line)]
    sums = reduce(DataFrame.unionByName, sides).groupBy("orderNumber").agg(
        *[F.coalesce(F.sum(F.when(F.col("side") == k, F.col(c))), F.lit(0)).alias(f"{c}_{k}") for c in ("n", "d0", "d1") for k in range(3)])
    same = F.col("n_0") * F.col("n_1") == F.col("n_2")
    for i, p in enumerate(DIGEST_PRIMES):
        of_heads, of_lines, of_stored = (F.pmod(f"d{i}_{k}", F.lit(p)) for k in range(3))
        same &= F.pmod(of_heads * of_lines, F.lit(p)) == of_stored
    return sums.where(~same).select("orderNumber")


def backfill_orders(raw: dict[str, DataFrame], store: StarStore) -> DataFrame:
    """Replace the stored rows of every order that differs from a full rebuild; return the whole fact.

    Orders are compared by row count and sums of row hashes, so repeated, missing, outdated and vanished
    rows all show.  Only differing orders are built again, and only their order months are rewritten.
    """
    build_star(raw, store, "elt", tables=DIMENSIONS)
    dims = _stored_dimensions(store)
    if not store.exists("fact_sales"):
        return store.store_partitions("fact_sales", _sales(raw["order_headers"], raw, dims), star.ORDER_MONTH, rebalance=False).select(*star.FACT_SALES_COLUMNS)
    heads, lines = star.sales_halves(raw["order_headers"], raw["orderdetails"], dims["dim_product"], dims["dim_customer"],
                                     dims["dim_employee"], dims["dim_date"])
    target = store.read("fact_sales")
    differing = store.recreate("fact_sales_differing_orders", differing_orders(heads, lines, target))
    return _replace_orders(store, target, raw["order_headers"], raw, dims, differing)
