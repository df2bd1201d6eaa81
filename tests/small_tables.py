"""A made-up order system of a few rows, small enough to work out every result by hand."""

import datetime as dt

from starforge.sources.schemas import RAW_COLUMNS, raw_schema

JAN30, JAN31, FEB1, FEB2 = dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 2)

TABLES = {
    "offices": [dict(officeCode="2", city="Paris", territory="EMEA"), dict(officeCode="1", city="Boston", territory="NA"), dict(city="Nowhere")],
    "productlines": [dict(productLine="Cars", textDescription="small cars"), dict(productLine="Ships")],
    "employees": [dict(employeeNumber=20, lastName="Berg", firstName="Ana", officeCode="2", reportsTo=10.0),
                  dict(employeeNumber=10, lastName="Roth", firstName="Ida", officeCode="1"),
                  dict(employeeNumber=30, lastName="Lind", firstName="Max", officeCode="99", reportsTo=20.0)],
    "customers": [dict(customerNumber=500, customerName="Fifth", salesRepEmployeeNumber=20.0, creditLimit=9.0), dict(customerNumber=400, customerName="Fourth"),
                  dict(customerNumber=600, customerName="Sixth", salesRepEmployeeNumber=77.0), dict(customerName="None", salesRepEmployeeNumber=20.0)],
    "products": [dict(productCode="B1", productName="Coupe", productLine="Cars", quantityInStock=4, buyPrice=10.0),
                 dict(productCode="A1", productName="Tram", productLine="Trains", buyPrice=5.0), dict(productCode="C1", productName="Kite")],
    "order_headers": [dict(orderNumber=1, orderDate=JAN30, shippedDate=FEB1, status="Shipped", customerNumber=500, comments="a|b\nc"),
                      dict(orderNumber=2, orderDate=FEB2, status="In Process", customerNumber=600),
                      dict(orderNumber=3, status="On Hold", customerNumber=500), dict(orderNumber=4, orderDate=FEB1, status="Disputed", customerNumber=999)],
    "orderdetails": [dict(orderNumber=o, productCode=p, quantityOrdered=q, priceEach=e, orderLineNumber=n) for o, p, q, e, n in [
        (1, "B1", 2, 15.0, 1), (1, "A1", 1, 4.0, 2), (1, "zz", 5, 2.0, 3), (2, "B1", 3, 20.0, 1), (3, "B1", 1, 1.0, 1), (4, "B1", 1, 1.0, 1), (9, "B1", 1, 1.0, 1)]],
    "payments": [dict(customerNumber=c, checkNumber=n, paymentDate=d, amount=a) for c, n, d, a in [
        (500, "x1", JAN31, 10.0), (500, "x2", FEB2, 20.0), (999, "x3", JAN31, 1.0), (None, "x4", JAN31, 2.0), (600, "x5", None, 3.0)]],
}


def write_small_tables(spark, folder: str) -> str:
    for table, rows in TABLES.items():
        columns = [c for c, _ in RAW_COLUMNS[table]]
        spark.createDataFrame([[r.get(c) for c in columns] for r in rows], raw_schema(table)).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder
