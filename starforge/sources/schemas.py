"""Declared schemas of the eight raw order-management tables.

Every column is nullable: the nightly extract enforces no keys.  Money and the
two float employee references are doubles, numbers and order lines bigints,
dates ``date``, everything else text.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "string": T.StringType(),
}

# Raw table -> ordered (column, declared type) pairs.
RAW_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "offices": [
        ("officeCode", "string"), ("city", "string"), ("phone", "string"),
        ("addressLine1", "string"), ("addressLine2", "string"), ("state", "string"),
        ("country", "string"), ("postalCode", "string"), ("territory", "string"),
    ],
    "productlines": [
        ("productLine", "string"), ("textDescription", "string"),
        ("htmlDescription", "string"), ("image", "string"),
    ],
    "employees": [
        ("employeeNumber", "bigint"), ("lastName", "string"), ("firstName", "string"),
        ("extension", "string"), ("email", "string"), ("officeCode", "string"),
        ("reportsTo", "double"), ("jobTitle", "string"),
    ],
    "customers": [
        ("customerNumber", "bigint"), ("customerName", "string"), ("contactLastName", "string"),
        ("contactFirstName", "string"), ("phone", "string"), ("addressLine1", "string"),
        ("addressLine2", "string"), ("city", "string"), ("state", "string"),
        ("postalCode", "string"), ("country", "string"),
        ("salesRepEmployeeNumber", "double"), ("creditLimit", "double"),
    ],
    "products": [
        ("productCode", "string"), ("productName", "string"), ("productLine", "string"),
        ("productScale", "string"), ("productVendor", "string"), ("productDescription", "string"),
        ("quantityInStock", "bigint"), ("buyPrice", "double"), ("MSRP", "double"),
    ],
    "order_headers": [
        ("orderNumber", "bigint"), ("orderDate", "date"), ("requiredDate", "date"),
        ("shippedDate", "date"), ("status", "string"), ("comments", "string"),
        ("customerNumber", "bigint"),
    ],
    "orderdetails": [
        ("orderNumber", "bigint"), ("productCode", "string"), ("quantityOrdered", "bigint"),
        ("priceEach", "double"), ("orderLineNumber", "bigint"),
    ],
    "payments": [
        ("customerNumber", "bigint"), ("checkNumber", "string"), ("paymentDate", "date"),
        ("amount", "double"),
    ],
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)

# Float columns that hold employee numbers; they become bigint when landed cleanly.
FLOAT_EMPLOYEE_KEYS: dict[str, tuple[str, ...]] = {
    "employees": ("reportsTo",),
    "customers": ("salesRepEmployeeNumber",),
}


def raw_schema(table: str) -> T.StructType:
    """The declared ``StructType`` of a raw table."""
    return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in RAW_COLUMNS[table]])


def type_name(dtype: T.DataType) -> str:
    """Short SQL name of a Spark type as used in the declarations."""
    return dtype.simpleString()
