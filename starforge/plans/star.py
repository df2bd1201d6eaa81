"""Star-schema builders: five dimensions and two facts, in two variants.

``elt`` is the SQL-model star: dimension keys copy natural keys, lookups are
plain equi-joins (NULL matches nothing), the calendar leaves out the last order
date and no fact row is dropped.  ``etl`` is the transform-first star: keys are
dense sequences in natural-key order, every lookup also matches NULL to NULL,
the calendar includes the last order date (Monday = 0), and facts drop rows
that lack their required keys.

Each builder is a pure DataFrame plan.  Lookups go through
:func:`starforge.operators.joins.lookup`, which leaves the kind of join to
Spark; only the products of the sales fact are broadcast by their file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import calendar_columns, date_key
from starforge.operators.generators import date_range, spine_from_bounds
from starforge.operators.joins import add_unnumbered, files_are_small, lookup, lookup_date_keys, sent_if_small
from starforge.operators.sequence import assign_sequence_keys

VARIANTS = ("elt", "etl")

OFFICE_COLUMNS = ["officeCode", "city", "phone", "addressLine1", "addressLine2", "state",
                  "country", "postalCode", "territory"]

DIM_DATE_COLUMNS = ["DateKey", "FullDate", "DayName", "DayOfWeek", "DayOfMonth", "MonthName",
                    "MonthOfYear", "Quarter", "Year", "IsWeekend"]
DIM_OFFICE_COLUMNS = ["OfficeKey"] + OFFICE_COLUMNS
DIM_PRODUCT_COLUMNS = ["ProductKey", "productCode", "productName", "productScale", "productVendor",
                       "buyPrice", "MSRP", "productLine", "textDescription"]
DIM_EMPLOYEE_COLUMNS = {
    "elt": ["EmployeeKey", "OfficeKey", "employeeNumber", "lastName", "firstName", "jobTitle",
            "email", "officeCode", "reportsTo"],
    "etl": ["EmployeeKey", "employeeNumber", "lastName", "firstName", "jobTitle", "email",
            "OfficeKey", "reportsToEmployeeNumber"],
}
DIM_CUSTOMER_COLUMNS = ["CustomerKey", "customerNumber", "customerName", "contactLastName",
                        "contactFirstName", "phone", "city", "state", "country", "creditLimit",
                        "SalesRepEmployeeKey"]
FACT_PAYMENTS_COLUMNS = ["PaymentDateKey", "CustomerKey", "checkNumber", "amount"]
FACT_SALES_COLUMNS = ["OrderDateKey", "ShippedDateKey", "ProductKey", "CustomerKey", "EmployeeKey",
                      "OfficeKey", "orderNumber", "orderLineNumber", "orderStatus", "quantityOrdered",
                      "priceEach", "totalLineAmount", "profit"]

# Hidden partition column of the stored sales fact: first day of the order month.
ORDER_MONTH = "order_month"
# Order lines whose files hold at most so many bytes are gathered by month before they are stored.
GATHERED_FILE_BYTES = 16 * 1024 * 1024
# The columns of a stored sales row, besides the order number, that its order header and its order line decide.
SALES_HEAD_COLUMNS = ["OrderDateKey", "ShippedDateKey", "CustomerKey", "EmployeeKey", "OfficeKey", "orderStatus", ORDER_MONTH]
SALES_LINE_COLUMNS = ["ProductKey", "orderLineNumber", "quantityOrdered", "priceEach", "totalLineAmount", "profit"]


def _check(variant: str) -> None:
    if variant not in VARIANTS:
        raise ValueError(f"variant must be one of {VARIANTS}, got {variant!r}")


def stg_date_range(orders: DataFrame) -> DataFrame:
    """First and last non-NULL order date; one row even when there are none."""
    return date_range(orders, "orderDate")


def dim_date(orders: DataFrame, variant: str = "elt", include_end: bool | None = None) -> DataFrame:
    """Daily calendar over the order dates (the last one only in ``etl`` unless overridden)."""
    _check(variant)
    include = (variant == "etl") if include_end is None else include_end
    days = spine_from_bounds(stg_date_range(orders), "min_date", "max_date", "day", include, "FullDate")
    attrs = calendar_columns("FullDate", variant)
    return days.select(date_key("FullDate").alias("DateKey"), "FullDate",
                       *[attrs[c].alias(c) for c in DIM_DATE_COLUMNS[2:]])


def dim_office(offices: DataFrame, variant: str = "elt") -> DataFrame:
    """Every office row with its key: the office code (``elt``) or a sequence (``etl``)."""
    _check(variant)
    if variant == "elt":
        return offices.select(F.col("officeCode").alias("OfficeKey"), *OFFICE_COLUMNS)
    keyed = assign_sequence_keys(offices.select(*OFFICE_COLUMNS), ["officeCode"], "OfficeKey")
    return keyed.select(*DIM_OFFICE_COLUMNS)


def dim_product(products: DataFrame, productlines: DataFrame, variant: str = "elt") -> DataFrame:
    """Products with their line's text description; stock level and description dropped."""
    _check(variant)
    base = products.select("productCode", "productName", "productScale", "productVendor",
                           "buyPrice", "MSRP", "productLine")
    joined = lookup(base, productlines, "productLine", ["textDescription"], null_safe=(variant == "etl"))
    if variant == "elt":
        return joined.select(F.col("productCode").alias("ProductKey"), *DIM_PRODUCT_COLUMNS[1:])
    return assign_sequence_keys(joined, ["productCode"], "ProductKey").select(*DIM_PRODUCT_COLUMNS)


def dim_employee(employees: DataFrame, dim_office_df: DataFrame, variant: str = "elt") -> DataFrame:
    """Employees with the key of their office; the manager number is carried, not resolved."""
    _check(variant)
    base = employees.select("employeeNumber", "lastName", "firstName", "jobTitle", "email",
                            "officeCode", "reportsTo")
    if variant == "elt":
        joined = lookup(base.withColumnRenamed("officeCode", "__emp_office"), dim_office_df,
                        [("__emp_office", "officeCode")], {"OfficeKey": "OfficeKey", "officeCode": "officeCode"})
        return joined.select(F.col("employeeNumber").alias("EmployeeKey"), "OfficeKey", "employeeNumber",
                             "lastName", "firstName", "jobTitle", "email", "officeCode", "reportsTo")
    joined = lookup(base, dim_office_df, "officeCode", ["OfficeKey"], null_safe=True)
    keyed = assign_sequence_keys(joined, ["employeeNumber"], "EmployeeKey")
    return keyed.select("EmployeeKey", "employeeNumber", "lastName", "firstName", "jobTitle", "email",
                        "OfficeKey", F.col("reportsTo").alias("reportsToEmployeeNumber"))


def dim_customer(customers: DataFrame, dim_employee_df: DataFrame, variant: str = "elt") -> DataFrame:
    """Customers with their sales rep's employee key; address lines and postal code dropped."""
    _check(variant)
    base = customers.select("customerNumber", "customerName", "contactLastName", "contactFirstName",
                            "phone", "city", "state", "country", "creditLimit", "salesRepEmployeeNumber")
    joined = lookup(base, dim_employee_df, [("salesRepEmployeeNumber", "employeeNumber")],
                    {"EmployeeKey": "SalesRepEmployeeKey"}, null_safe=(variant == "etl"))
    if variant == "elt":
        return joined.select(F.col("customerNumber").alias("CustomerKey"), *DIM_CUSTOMER_COLUMNS[1:])
    return assign_sequence_keys(joined, ["customerNumber"], "CustomerKey").select(*DIM_CUSTOMER_COLUMNS)


def fact_payments(payments: DataFrame, dim_customer_df: DataFrame, dim_date_df: DataFrame,
                  variant: str = "elt") -> DataFrame:
    """Payments with calendar and customer keys; payments that resolve neither are dropped."""
    _check(variant)
    base = payments.select("customerNumber", "checkNumber", "paymentDate", "amount")
    with_cust = lookup(base, dim_customer_df, "customerNumber", ["CustomerKey"], how="inner")
    if variant == "etl":  # payments without a customer number match all customers without one, where they are read
        unnumbered = base.where("customerNumber is null").withColumn("CustomerKey", F.lit(None).cast("long"))
        with_cust = with_cust.unionByName(add_unnumbered(unnumbered, dim_customer_df, "customerNumber", "CustomerKey", ["CustomerKey"]))
    with_date = lookup_date_keys(with_cust, dim_date_df, {"PaymentDateKey": "paymentDate"})
    return (with_date.where(F.col("PaymentDateKey").isNotNull() & F.col("CustomerKey").isNotNull())
            .select(*FACT_PAYMENTS_COLUMNS))


def customer_rep_lookup(dim_customer_df: DataFrame, dim_employee_df: DataFrame,
                        variant: str = "elt") -> DataFrame:
    """customerNumber -> CustomerKey, rep EmployeeKey and the rep's OfficeKey.

    Resolving the rep on the (small) customer dimension first gives the same
    rows as chaining both lookups on every fact row, with one join less there.
    """
    cust = dim_customer_df.select("customerNumber", "CustomerKey", "SalesRepEmployeeKey")
    return lookup(cust, dim_employee_df, [("SalesRepEmployeeKey", "EmployeeKey")],
                  {"EmployeeKey": "EmployeeKey", "OfficeKey": "OfficeKey"},
                  null_safe=(variant == "etl")).drop("SalesRepEmployeeKey")


def _sales_heads(orders: DataFrame, customers: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Order headers with the keys and the order month of their sales rows; only numbered customers are looked up."""
    heads = orders.select("orderNumber", "orderDate", "shippedDate", F.col("status").alias("orderStatus"), "customerNumber")
    heads = lookup(heads, customers.where("customerNumber is not null"), "customerNumber", ["CustomerKey", "EmployeeKey", "OfficeKey"])
    heads = lookup_date_keys(heads, dim_date_df, {"OrderDateKey": "orderDate", "ShippedDateKey": "shippedDate"})
    return heads.withColumn(ORDER_MONTH, F.trunc("orderDate", "month")).drop("orderDate", "shippedDate")


def _with_amounts(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "totalLineAmount": F.col("quantityOrdered") * F.col("priceEach"),
        "profit": (F.col("priceEach") - F.col("buyPrice")) * F.col("quantityOrdered"),
    })


def sales_halves(orders: DataFrame, orderdetails: DataFrame, dim_product_df: DataFrame, dim_customer_df: DataFrame,
                 dim_employee_df: DataFrame, dim_date_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``elt`` sales fact before its join: every head of an order pairs with every line of it."""
    heads = _sales_heads(orders, customer_rep_lookup(dim_customer_df, dim_employee_df), dim_date_df)
    products = sent_if_small(dim_product_df)
    lines = _with_amounts(lookup(orderdetails, products, "productCode", ["ProductKey", "buyPrice"]))
    return heads.select("orderNumber", *SALES_HEAD_COLUMNS), lines.select("orderNumber", *SALES_LINE_COLUMNS)


def fact_sales(orders: DataFrame, orderdetails: DataFrame, dim_product_df: DataFrame,
               dim_customer_df: DataFrame, dim_employee_df: DataFrame, dim_date_df: DataFrame,
               variant: str = "elt", keep_order_month: bool = False, gather_months: bool = False) -> DataFrame:
    """One row per order line with six keys, status, quantity, price, amount and profit.

    Employee and office are those of the customer's current sales rep.  In
    ``etl`` rows without order date, product or customer key are dropped.
    With ``keep_order_month`` the first day of the order month is kept as the
    last column, for partitioning the stored fact; ``gather_months`` also
    brings the rows of a month together, so that they are written to few files.

    Whole fact rows are never moved for a lookup: keys are looked up on the
    headers and on the lines before these are joined.  For a fact that is stored,
    columns that can be had afterwards are not moved either: product
    keys and prices, unless the product table is large, the amounts, and the
    copies of orders without a customer number, which match every customer
    without one.
    """
    _check(variant)
    null_safe = variant == "etl"
    stored = keep_order_month or gather_months
    customer_keys = ["CustomerKey", "EmployeeKey", "OfficeKey"]
    customers = customer_rep_lookup(dim_customer_df, dim_employee_df, variant)
    send_products = files_are_small(dim_product_df)
    products = F.broadcast(dim_product_df) if send_products else dim_product_df

    def with_product(df: DataFrame) -> DataFrame:
        found = lookup(df, products, "productCode", ["ProductKey", "buyPrice"], null_safe=null_safe).drop("productCode")
        return found.where(F.col("ProductKey").isNotNull()) if null_safe else found

    def with_unnumbered(df: DataFrame) -> DataFrame:
        df = df.where("CustomerKey is not null or customerNumber is null")
        return add_unnumbered(df, customers, "customerNumber", "CustomerKey", customer_keys).where("CustomerKey is not null")

    heads = _sales_heads(orders, customers, dim_date_df)
    if null_safe:
        heads = heads.where(F.col("OrderDateKey").isNotNull())
    if null_safe and not stored:
        heads = with_unnumbered(heads)
    lines = orderdetails.select("orderNumber", "productCode", "quantityOrdered", "priceEach", "orderLineNumber")
    late_products = stored and send_products
    pairs = heads.join(lines if late_products else with_product(lines), "orderNumber", "inner")
    if gather_months:
        pairs = pairs.hint("rebalance", ORDER_MONTH)  # AQE splits large months and merges small ones
    if late_products:
        pairs = with_product(pairs)
    if null_safe and stored:
        pairs = with_unnumbered(pairs)
    pairs = _with_amounts(pairs)
    return pairs.select(*FACT_SALES_COLUMNS, *([ORDER_MONTH] if stored else []))


def sales_to_store(orders: DataFrame, orderdetails: DataFrame, dims: dict[str, DataFrame], variant: str = "elt") -> DataFrame:
    """The sales fact with its order month, as it is written to month partitions.

    Few lines are gathered by month, for few files.  Many lines are written by the tasks that join them to their
    orders: each of these holds enough rows of every month for a file, and the fact is not moved a second time.
    """
    return fact_sales(orders, orderdetails, dims["dim_product"], dims["dim_customer"], dims["dim_employee"], dims["dim_date"], variant,
                      keep_order_month=True, gather_months=files_are_small(orderdetails, GATHERED_FILE_BYTES))


def build_dimensions(raw: dict[str, DataFrame], variant: str = "elt") -> dict[str, DataFrame]:
    """All five dimensions as plans (not stored), each built on the ones it needs."""
    d_date = dim_date(raw["order_headers"], variant)
    d_office = dim_office(raw["offices"], variant)
    d_product = dim_product(raw["products"], raw["productlines"], variant)
    d_employee = dim_employee(raw["employees"], d_office, variant)
    d_customer = dim_customer(raw["customers"], d_employee, variant)
    return {"dim_date": d_date, "dim_office": d_office, "dim_product": d_product,
            "dim_employee": d_employee, "dim_customer": d_customer}


def sales_fact_plan(raw: dict[str, DataFrame], variant: str = "elt",
                    dims: dict[str, DataFrame] | None = None) -> DataFrame:
    dims = dims or build_dimensions(raw, variant)
    return fact_sales(raw["order_headers"], raw["orderdetails"], dims["dim_product"],
                      dims["dim_customer"], dims["dim_employee"], dims["dim_date"], variant)


def payments_fact_plan(raw: dict[str, DataFrame], variant: str = "elt",
                       dims: dict[str, DataFrame] | None = None) -> DataFrame:
    dims = dims or build_dimensions(raw, variant)
    return fact_payments(raw["payments"], dims["dim_customer"], dims["dim_date"], variant)
