"""Declared schemas of the staging, dimension and fact tables.

A ``TableSpec`` lists columns in their declared order (staging loads are
positional), with the Spark type, the declared string width in characters
(``None`` for unbounded text), whether the column is required and which
columns form the primary key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()
DATE = T.DateType()
STR = T.StringType()
BIN = T.BinaryType()
BOOL = T.BooleanType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required or c.name in self.key]

    @property
    def bounded(self) -> list[Column]:
        return [c for c in self.columns if c.width is not None]

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])


def _c(name, dtype, width=None, required=False):
    return Column(name, dtype, width, required)


# --- staging tables: typed copies of the sources, in source column order ---

STAGING_ORDERS = TableSpec("staging_orders", (
    _c("orderid", LONG), _c("customerid", LONG), _c("employeeid", LONG),
    _c("orderdate", TS), _c("requireddate", TS), _c("shippeddate", TS),
    _c("shipperid", LONG), _c("freight", MONEY), _c("shipname", STR, 40),
    _c("shipaddress", STR, 60), _c("shipcity", STR, 15), _c("shipregion", STR, 15),
    _c("shippostalcode", STR, 10), _c("shipcountry", STR, 15),
), key=("orderid",))

STAGING_ORDER_DETAILS = TableSpec("staging_order_details", (
    _c("orderid", LONG, required=True), _c("productid", LONG, required=True),
    _c("unitprice", MONEY, required=True), _c("qty", SHORT, required=True),
    _c("discount", MONEY, required=True),
))

STAGING_PRODUCTS = TableSpec("staging_products", (
    _c("productid", LONG), _c("productname", STR, 40, True), _c("supplierid", LONG),
    _c("categoryid", LONG), _c("quantityperunit", STR, 20), _c("unitprice", MONEY),
    _c("unitsinstock", SHORT), _c("unitsonorder", SHORT), _c("reorderlevel", SHORT),
    _c("discontinued", STR, 1, True),
), key=("productid",))

STAGING_CUSTOMERS = TableSpec("staging_customers", (
    _c("customerid", LONG), _c("companyname", STR, 40, True), _c("contactname", STR, 30),
    _c("contacttitle", STR, 30), _c("address", STR, 60), _c("city", STR, 15),
    _c("region", STR, 15), _c("postalcode", STR, 10), _c("country", STR, 15),
    _c("phone", STR, 24), _c("fax", STR, 24),
), key=("customerid",))

STAGING_EMPLOYEES = TableSpec("staging_employees", (
    _c("employeeid", LONG), _c("lastname", STR, 20, True), _c("firstname", STR, 10, True),
    _c("title", STR, 30), _c("titleofcourtesy", STR, 25), _c("birthdate", TS),
    _c("hiredate", TS), _c("address", STR, 60), _c("city", STR, 15), _c("region", STR, 15),
    _c("postalcode", STR, 10), _c("country", STR, 15), _c("phone", STR, 24),
    _c("extension", STR, 4), _c("photo", BIN), _c("notes", STR), _c("mgrid", LONG),
    _c("photopath", STR, 255),
), key=("employeeid",))

STAGING_CATEGORIES = TableSpec("staging_categories", (
    _c("categoryid", LONG), _c("categoryname", STR, 15, True), _c("description", STR),
    _c("picture", BIN),
), key=("categoryid",))

STAGING_SHIPPERS = TableSpec("staging_shippers", (
    _c("shipperid", LONG), _c("companyname", STR, 40, True), _c("phone", STR, 44),
), key=("shipperid",))

STAGING_SUPPLIERS = TableSpec("staging_suppliers", (
    _c("supplierid", LONG), _c("companyname", STR, 40, True), _c("contactname", STR, 30),
    _c("contacttitle", STR, 30), _c("address", STR, 60), _c("city", STR, 15),
    _c("region", STR, 15), _c("postalcode", STR, 10), _c("country", STR, 15),
    _c("phone", STR, 24), _c("fax", STR, 24), _c("homepage", STR),
), key=("supplierid",))

# Source table feeding each staging table, in load order.
STAGING_SOURCES: dict[str, tuple[str, TableSpec]] = {
    "staging_orders": ("src_salesorder", STAGING_ORDERS),
    "staging_order_details": ("src_orderdetail", STAGING_ORDER_DETAILS),
    "staging_products": ("src_product", STAGING_PRODUCTS),
    "staging_customers": ("src_customer", STAGING_CUSTOMERS),
    "staging_employees": ("src_employee", STAGING_EMPLOYEES),
    "staging_categories": ("src_category", STAGING_CATEGORIES),
    "staging_shippers": ("src_shipper", STAGING_SHIPPERS),
    "staging_suppliers": ("src_supplier", STAGING_SUPPLIERS),
}

# --- dimensions and facts ---

DIM_CUSTOMER = TableSpec("dimcustomer", (
    _c("customerid", LONG), _c("companyname", STR, 255), _c("contactname", STR, 255),
    _c("contacttitle", STR, 255), _c("address", STR, 255), _c("city", STR, 255),
    _c("region", STR, 255), _c("postalcode", STR, 10), _c("country", STR, 255),
    _c("phone", STR, 20),
), key=("customerid",))

DIM_PRODUCT = TableSpec("dimproduct", (
    _c("productid", LONG), _c("productname", STR, 255), _c("supplierid", LONG),
    _c("categoryid", LONG), _c("quantityperunit", STR, 255), _c("unitprice", MONEY),
    _c("unitsinstock", INT),
), key=("productid",))

DIM_EMPLOYEE = TableSpec("dimemployee", (
    _c("employeeid", LONG), _c("lastname", STR, 255), _c("firstname", STR, 255),
    _c("title", STR, 255), _c("birthdate", DATE), _c("hiredate", DATE),
    _c("address", STR, 255), _c("city", STR, 255), _c("region", STR, 255),
    _c("postalcode", STR, 10), _c("country", STR, 255), _c("homephone", STR, 20),
    _c("extension", STR, 10),
), key=("employeeid",))

DIM_CATEGORY = TableSpec("dimcategory", (
    _c("categoryid", LONG), _c("categoryname", STR, 255), _c("description", STR),
), key=("categoryid",))

DIM_SHIPPER = TableSpec("dimshipper", (
    _c("shipperid", LONG), _c("companyname", STR, 255), _c("phone", STR, 20),
), key=("shipperid",))

DIM_SUPPLIER = TableSpec("dimsupplier", (
    _c("supplierid", LONG), _c("companyname", STR, 255), _c("contactname", STR, 255),
    _c("contacttitle", STR, 255), _c("address", STR, 255), _c("city", STR, 255),
    _c("region", STR, 255), _c("postalcode", STR, 10), _c("country", STR, 255),
    _c("phone", STR, 20),
), key=("supplierid",))

DIM_DATE = TableSpec("dimdate", (
    _c("dateid", LONG), _c("date", DATE), _c("day", INT), _c("month", INT),
    _c("year", INT), _c("quarter", INT), _c("weekofyear", INT),
), key=("dateid",))

FACT_SALES = TableSpec("factsales", (
    _c("salesid", LONG), _c("dateid", LONG), _c("customerid", LONG), _c("productid", LONG),
    _c("employeeid", LONG), _c("categoryid", LONG), _c("shipperid", LONG),
    _c("supplierid", LONG), _c("quantitysold", INT), _c("unitprice", MONEY),
    _c("discount", MONEY), _c("totalamount", MONEY), _c("taxamount", MONEY),
), key=("salesid",))

# The supplier total is wider than the other money columns: ten digits
# overflow once a supplier's lines add up past 99,999,999.99.
FACT_SUPPLIER_PURCHASES = TableSpec("factsupplierpurchases", (
    _c("purchaseid", LONG), _c("supplierid", LONG, required=True),
    _c("totalpurchaseamount", T.DecimalType(20, 2)), _c("purchasedate", DATE, required=True),
    _c("numberofproducts", INT, required=True),
), key=("purchaseid",))

FACT_PRODUCT_SALES = TableSpec("factproductsales", (
    _c("factsalesid", LONG), _c("dateid", LONG, required=True),
    _c("productid", LONG, required=True), _c("quantitysold", INT, required=True),
    _c("totalsales", MONEY, required=True),
), key=("factsalesid",))

# Dimension columns and the source column each one is copied from.
DIMENSION_SOURCES: dict[str, tuple[str, TableSpec, dict[str, str]]] = {
    "dimcustomer": ("src_customer", DIM_CUSTOMER, {}),
    "dimsupplier": ("src_supplier", DIM_SUPPLIER, {}),
    "dimshipper": ("src_shipper", DIM_SHIPPER, {}),
    "dimemployee": ("src_employee", DIM_EMPLOYEE, {"homephone": "phone"}),
    "dimproduct": ("src_product", DIM_PRODUCT, {}),
    "dimcategory": ("src_category", DIM_CATEGORY, {}),
}

# The far-future end of an open history version.
OPEN_END = "9999-12-31 00:00:00"

EMPLOYEE_HISTORY_COLUMNS = [
    "employeehistoryid", "employeeid", "lastname", "firstname", "title", "birthdate",
    "hiredate", "address", "city", "region", "postalcode", "country", "homephone",
    "extension", "startdate", "enddate", "iscurrent",
]

SALES_DATA = TableSpec("sales_data", (
    _c("sale_id", LONG, required=True), _c("product_id", INT, required=True),
    _c("region_id", INT, required=True), _c("salesperson_id", INT, required=True),
    _c("sale_amount", T.DecimalType(18, 2), required=True), _c("sale_date", DATE, required=True),
), key=("sale_id", "sale_date"))
