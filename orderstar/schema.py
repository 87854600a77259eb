"""Column layouts of the extract, the staging table and the star."""

from __future__ import annotations

from pyspark.sql import types as T

# Staging columns of the order-line extract, in the extract's order, with their Spark types.
STAGING_COLUMNS: list[tuple[str, str]] = [
    ("type", "string"),
    ("days_for_shipping_real", "int"),
    ("days_for_shipment_scheduled", "int"),
    ("benefit_per_order", "double"),
    ("sales_per_customer", "double"),
    ("delivery_status", "string"),
    ("late_delivery_risk", "int"),
    ("category_id", "bigint"),
    ("category_name", "string"),
    ("customer_city", "string"),
    ("customer_country", "string"),
    ("customer_email", "string"),
    ("customer_fname", "string"),
    ("customer_id", "bigint"),
    ("customer_lname", "string"),
    ("customer_password", "string"),
    ("customer_segment", "string"),
    ("customer_state", "string"),
    ("customer_street", "string"),
    ("customer_zipcode", "int"),
    ("department_id", "bigint"),
    ("department_name", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("market", "string"),
    ("order_city", "string"),
    ("order_country", "string"),
    ("order_customer_id", "bigint"),
    ("order_date", "string"),
    ("order_id", "bigint"),
    ("order_item_cardprod_id", "bigint"),
    ("order_item_discount", "double"),
    ("order_item_discount_rate", "double"),
    ("order_item_id", "bigint"),
    ("order_item_product_price", "double"),
    ("order_item_profit_ratio", "double"),
    ("order_item_quantity", "int"),
    ("sales", "double"),
    ("order_item_total", "double"),
    ("order_profit_per_order", "double"),
    ("order_region", "string"),
    ("order_state", "string"),
    ("order_status", "string"),
    ("order_zipcode", "int"),
    ("product_card_id", "bigint"),
    ("product_category_id", "bigint"),
    ("product_description", "string"),
    ("product_image", "string"),
    ("product_name", "string"),
    ("product_price", "double"),
    ("product_status", "int"),
    ("shipping_date", "string"),
    ("shipping_mode", "string"),
]

STAGING_NAMES: list[str] = [name for name, _ in STAGING_COLUMNS]

# Display headers of the exported CSV extract and the staging column each one maps to.
HEADER_MAP: dict[str, str] = {
    "Type": "type",
    "Days for shipping (real)": "days_for_shipping_real",
    "Days for shipment (scheduled)": "days_for_shipment_scheduled",
    "Benefit per order": "benefit_per_order",
    "Sales per customer": "sales_per_customer",
    "Delivery Status": "delivery_status",
    "Late_delivery_risk": "late_delivery_risk",
    "Category Id": "category_id",
    "Category Name": "category_name",
    "Customer City": "customer_city",
    "Customer Country": "customer_country",
    "Customer Email": "customer_email",
    "Customer Fname": "customer_fname",
    "Customer Id": "customer_id",
    "Customer Lname": "customer_lname",
    "Customer Password": "customer_password",
    "Customer Segment": "customer_segment",
    "Customer State": "customer_state",
    "Customer Street": "customer_street",
    "Customer Zipcode": "customer_zipcode",
    "Department Id": "department_id",
    "Department Name": "department_name",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Market": "market",
    "Order City": "order_city",
    "Order Country": "order_country",
    "Order Customer Id": "order_customer_id",
    "order date (DateOrders)": "order_date",
    "Order Id": "order_id",
    "Order Item Cardprod Id": "order_item_cardprod_id",
    "Order Item Discount": "order_item_discount",
    "Order Item Discount Rate": "order_item_discount_rate",
    "Order Item Id": "order_item_id",
    "Order Item Product Price": "order_item_product_price",
    "Order Item Profit Ratio": "order_item_profit_ratio",
    "Order Item Quantity": "order_item_quantity",
    "Sales": "sales",
    "Order Item Total": "order_item_total",
    "Order Profit Per Order": "order_profit_per_order",
    "Order Region": "order_region",
    "Order State": "order_state",
    "Order Status": "order_status",
    "Order Zipcode": "order_zipcode",
    "Product Card Id": "product_card_id",
    "Product Category Id": "product_category_id",
    "Product Description": "product_description",
    "Product Image": "product_image",
    "Product Name": "product_name",
    "Product Price": "product_price",
    "Product Status": "product_status",
    "shipping date (DateOrders)": "shipping_date",
    "Shipping Mode": "shipping_mode",
}

# Columns that the delta files carry in front of the staging columns.
DELTA_FILE_COLUMNS: list[tuple[str, str]] = [
    ("file_name", "string"),
    ("line_no", "int"),
    ("extract_date", "date"),
    ("loaded_at", "timestamp"),
]


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def struct_type(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[dtype], True) for name, dtype in columns])


STAGING_SCHEMA = struct_type(STAGING_COLUMNS)
DELTA_SCHEMA = struct_type(DELTA_FILE_COLUMNS + STAGING_COLUMNS)

DIM_CUSTOMER_COLUMNS = [
    ("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
    ("segment", "string"), ("city", "string"), ("state", "string"),
    ("country", "string"), ("zipcode", "int"),
]
DIM_PRODUCT_COLUMNS = [
    ("product_id", "bigint"), ("product_name", "string"), ("category_id", "bigint"),
    ("product_price", "double"), ("product_status", "int"),
]
DIM_CATEGORY_COLUMNS = [
    ("category_id", "bigint"), ("category_name", "string"),
    ("department_id", "bigint"), ("department_name", "string"),
]
DIM_SHIPPING_COLUMNS = [
    ("shipping_id", "bigint"), ("shipping_mode", "string"), ("delivery_status", "string"),
    ("scheduled_days", "int"), ("actual_days", "int"),
]
DIM_REGION_COLUMNS = [("region_id", "bigint"), ("market", "string"), ("region", "string")]
DIM_DATE_COLUMNS = [
    ("full_date", "date"), ("year", "int"), ("quarter", "int"), ("month", "int"), ("day", "int"),
]
FACT_ORDERS_COLUMNS = [
    ("order_id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
    ("category_id", "bigint"), ("shipping_id", "bigint"), ("region_id", "bigint"),
    ("order_date", "date"), ("quantity", "int"), ("sales", "double"), ("discount", "double"),
    ("profit", "double"), ("profit_ratio", "double"), ("delivery_status", "string"),
    ("late_delivery_risk", "int"),
]

STAR_TABLES = [
    "stg_supply_chain", "dim_customer", "dim_product", "dim_category",
    "dim_shipping", "dim_region", "dim_date", "fact_orders",
]
