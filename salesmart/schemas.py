"""Declared schemas of the input tables and of the sales fact table."""

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("type_id", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

PRODUCT_TYPES = T.StructType([
    T.StructField("type_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("ingredients", T.StringType()),
])

SALES_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_time", T.StringType()),
])

SALES_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
])

ORDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

INCOMING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

INPUT_SCHEMAS = {
    "products": PRODUCTS,
    "product_types": PRODUCT_TYPES,
    "sales_orders": SALES_ORDERS,
    "sales_lines": SALES_LINES,
    "order_requests": ORDER_REQUESTS,
    "incoming_lines": INCOMING_LINES,
}

# Column widths declared for the menu tables; longer values are rejected at load.
PRODUCT_WIDTHS = {"product_id": 50, "type_id": 50, "size": 20}
PRODUCT_TYPE_WIDTHS = {"type_id": 50, "name": 100, "category": 50}

FACT_COLUMNS = [
    "order_id", "order_date", "order_time", "line_id", "quantity", "product_id",
    "type_id", "size", "price", "name", "category", "ingredients", "season",
    "working_hours", "has_ingredient", "order_year", "order_month",
]

SALES_FACT = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_time", T.StringType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("type_id", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("ingredients", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("working_hours", T.IntegerType()),
    T.StructField("has_ingredient", T.IntegerType()),
    T.StructField("order_year", T.IntegerType()),
    T.StructField("order_month", T.IntegerType()),
])
