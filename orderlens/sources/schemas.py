"""Declared schemas of the source tables.

Reading with a declared schema (instead of inferring it from the files)
keeps every report's types stable when a file is rewritten by another tool,
and lets Spark skip schema inference on very large folders.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(19, 4)
DISCOUNT = DecimalType(4, 3)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALES_ORDERS = _schema(
    ("order_id", LongType()),
    ("employee_id", LongType()),
    ("shipper_id", LongType()),
    ("order_date", DateType()),
    ("shipped_date", DateType()),
    ("ship_city", StringType()),
    ("ship_country", StringType()),
    ("updated_at", TimestampNTZType()),
)

ORDER_DETAILS = _schema(
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("unit_price", PRICE),
    ("quantity", IntegerType()),
    ("discount", DISCOUNT),
    ("loaded_at", TimestampNTZType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category_id", LongType()),
    ("supplier_id", LongType()),
    ("list_price", PRICE),
    ("package_desc", StringType()),
    ("discontinued", BooleanType()),
)

CATEGORIES = _schema(
    ("category_id", LongType()),
    ("category_name", StringType()),
    ("description", StringType()),
)

SUPPLIERS = _schema(
    ("supplier_id", LongType()),
    ("supplier_name", StringType()),
    ("country", StringType()),
)

EMPLOYEES = _schema(
    ("employee_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("title", StringType()),
    ("hire_date", DateType()),
)

COUNTRY_REGIONS = _schema(
    ("country", StringType()),
    ("region", StringType()),
)

SCHEMAS = {
    "sales_orders": SALES_ORDERS,
    "order_details": ORDER_DETAILS,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "suppliers": SUPPLIERS,
    "employees": EMPLOYEES,
    "country_regions": COUNTRY_REGIONS,
}

# Tables that only some reports need.
SALES_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
)

ORDER_CUSTOMERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
)

ORDER_RETURNS = _schema(
    ("return_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("unit_price", PRICE),
    ("quantity", IntegerType()),
    ("discount", DISCOUNT),
    ("returned_date", DateType()),
)

FURTHER_SCHEMAS = {
    "sales_customers": SALES_CUSTOMERS,
    "order_customers": ORDER_CUSTOMERS,
    "order_returns": ORDER_RETURNS,
}
