"""Declared schemas of the raw marketplace exports and descriptions of the mart columns.

Raw tables are read by column name and cast to these types, so a file whose columns come in
another order still binds correctly, and a value that does not fit its type fails the read.
Every field is nullable so that bad rows reach the data-quality checks instead of the reader.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_status", T.StringType()),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_customers": _schema(
        ("customer_id", T.StringType()),
        ("customer_unique_id", T.StringType()),
        ("customer_zip_code_prefix", T.StringType()),
        ("customer_city", T.StringType()),
        ("customer_state", T.StringType()),
    ),
    "order_items": _schema(
        ("order_id", T.StringType()),
        ("order_item_id", T.IntegerType()),
        ("product_id", T.StringType()),
        ("seller_id", T.StringType()),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", T.StringType()),
        ("payment_sequential", T.IntegerType()),
        ("payment_type", T.StringType()),
        ("payment_installments", T.IntegerType()),
        ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", T.StringType()),
        ("order_id", T.StringType()),
        ("review_score", T.IntegerType()),
        ("review_comment_title", T.StringType()),
        ("review_comment_message", T.StringType()),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "products": _schema(
        ("product_id", T.StringType()),
        ("product_category_name", T.StringType()),
        ("product_name_lenght", T.IntegerType()),
        ("product_description_lenght", T.IntegerType()),
        ("product_photos_qty", T.IntegerType()),
        ("product_weight_g", T.IntegerType()),
        ("product_length_cm", T.IntegerType()),
        ("product_height_cm", T.IntegerType()),
        ("product_width_cm", T.IntegerType()),
    ),
    "sellers": _schema(
        ("seller_id", T.StringType()),
        ("seller_zip_code_prefix", T.StringType()),
        ("seller_city", T.StringType()),
        ("seller_state", T.StringType()),
    ),
    "category_translation": _schema(
        ("product_category_name", T.StringType()),
        ("product_category_name_english", T.StringType()),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", T.StringType()),
        ("geolocation_lat", T.DoubleType()),
        ("geolocation_lng", T.DoubleType()),
        ("geolocation_city", T.StringType()),
        ("geolocation_state", T.StringType()),
    ),
}

# The exports that the warehouse loads; measured points of postal prefixes are read where they lie.
RAW_TABLES: tuple[str, ...] = tuple(name for name in RAW_SCHEMAS if name != "geolocation")

# The eight order statuses the marketplace uses; anything else is reported by the status check.
ORDER_STATUSES: tuple[str, ...] = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "approved",
    "created",
)

# What one row of each staged view and mart is.
MODEL_COMMENTS: dict[str, str] = {
    "stg_orders": "One row of the order export; a repeated export row stays repeated.",
    "stg_customers": "One customer record, issued anew for every order.",
    "stg_order_items": "One line of an order: a single unit of a product from one seller.",
    "stg_order_payments": "One payment towards an order; a repeated export row stays repeated.",
    "stg_order_reviews": "One review of an order, as written by the customer.",
    "stg_products": "One product of the catalogue.",
    "stg_sellers": "One seller on the marketplace.",
    "fct_orders": "One order with its payments, freight, review and delivery.",
    "fct_daily_revenue": "One purchase date with delivered orders.",
    "dim_customers": "One person, with all orders placed under any of their customer records.",
    "dim_products": "One product of the catalogue, with its sales and reviews.",
    "dim_sellers": "One seller, with the delivered orders they took part in.",
    "fct_order_items": "One line of an order, with its part of the order's payments.",
    "dim_cities": "One city, its spellings merged, with its people, sellers and delivered revenue.",
}

# Column descriptions attached to the staged views.
STAGED_COLUMN_COMMENTS: dict[str, dict[str, str]] = {
    "stg_orders": {
        "order_id": "Order identifier.",
        "customer_id": "Customer record issued for this order.",
        "order_status": "Stage the order has reached, case and spaces as exported.",
        "purchased_at": "Local time the order was placed.",
        "approved_at": "Local time the payment was approved.",
        "delivered_to_carrier_at": "Local time the seller handed the parcel to the carrier.",
        "delivered_to_customer_at": "Local time the customer received the order.",
        "estimated_delivery_at": "Delivery date promised at purchase, at midnight.",
    },
    "stg_customers": {
        "customer_id": "Customer record; orders point to it.",
        "customer_unique_id": "The person behind the record, the same across their orders.",
        "city": "City of the delivery address, spelled as entered.",
        "state": "State of the delivery address, two letters.",
        "zip_code_prefix": "First five digits of the postal code, leading zeros kept.",
    },
    "stg_order_items": {
        "order_id": "Order that the line belongs to.",
        "order_item_id": "Number of the line within its order, from 1.",
        "product_id": "Product sold.",
        "seller_id": "Seller who ships it.",
        "shipping_limit_at": "Latest time for the seller to hand the parcel to the carrier.",
        "price": "Price of the line, without freight.",
        "freight_value": "Freight charged for the line.",
    },
    "stg_order_payments": {
        "order_id": "Order that is paid.",
        "payment_sequential": "Number of the payment within its order, from 1.",
        "payment_type": "Means of payment, such as credit_card, boleto or voucher.",
        "installments": "Installments the customer chose to pay in.",
        "payment_value": "Amount paid.",
    },
    "stg_order_reviews": {
        "review_id": "Review identifier; several rows may share it.",
        "order_id": "Order that is reviewed.",
        "review_score": "Satisfaction from 1 (worst) to 5 (best).",
        "review_comment_title": "Title of the comment, as written.",
        "review_comment_message": "Text of the comment, as written.",
        "review_created_at": "Day the customer was asked for the review.",
        "review_answered_at": "Local time the customer sent the review.",
    },
    "stg_products": {
        "product_id": "Product identifier.",
        "category_name_pt": "Category in the source language.",
        "name_length": "Characters in the product name.",
        "description_length": "Characters in the product description.",
        "photos_qty": "Number of product photos.",
        "weight_g": "Weight in grams.",
        "length_cm": "Length in centimetres.",
        "height_cm": "Height in centimetres.",
        "width_cm": "Width in centimetres.",
    },
    "stg_sellers": {
        "seller_id": "Seller identifier.",
        "city": "City the seller ships from, spelled as entered.",
        "state": "State the seller ships from, two letters.",
        "zip_code_prefix": "First five digits of the postal code, leading zeros kept.",
    },
}

# Column descriptions attached to stored marts (StructField metadata "comment").
MART_COLUMN_COMMENTS: dict[str, dict[str, str]] = {
    "fct_orders": {
        "order_id": "Order identifier; one row per order.",
        "customer_id": "Per-order customer record the order points to.",
        "order_status": "Order status as exported, case and spaces kept.",
        "purchased_at": "Local time the order was placed.",
        "approved_at": "Local time the payment was approved.",
        "delivered_to_customer_at": "Local time the customer received the order.",
        "estimated_delivery_at": "Delivery date promised at purchase.",
        "total_amount": "Sum of the order's distinct payments; null when the order has none.",
        "total_freight": "Sum of the freight of the order's lines; null when it has none.",
        "payment_type": "Payment type used by most payment rows of the order.",
        "installments": "Installments summed over the order's payments.",
        "review_score": "Mean score of the order's reviews; null without a scored review.",
        "has_review": "True when at least one review names the order.",
        "delivery_days": "Calendar days from purchase date to delivery date; null if either is missing.",
        "is_late_delivery": "True when delivered strictly after the promised date.",
        "is_delivered": "True when the status is exactly 'delivered'.",
    },
    "fct_daily_revenue": {
        "order_date": "Purchase date of the delivered orders.",
        "total_revenue": "Sum of paid amounts of the day's delivered orders; null if none is paid.",
        "total_orders": "Delivered orders purchased that day, paid or not.",
        "avg_order_value": "Mean paid amount over the day's paid delivered orders.",
        "total_freight": "Sum of freight of the day's delivered orders.",
    },
    "dim_customers": {
        "customer_unique_id": "The person behind one or more per-order customer records.",
        "city": "Greatest city value among the person's records.",
        "state": "Greatest state value among the person's records.",
        "total_orders": "Orders placed by the person.",
        "total_spend": "Sum of the paid amounts of the person's orders.",
        "first_order_at": "Earliest purchase time.",
        "last_order_at": "Latest purchase time.",
        "avg_review_score": "Mean of the person's order review scores.",
        "customer_lifetime_days": "Days from the first to the last purchase date.",
    },
    "dim_products": {
        "product_id": "Product identifier.",
        "category_name_pt": "Category in the source language.",
        "category_name_en": "English category from the translation lookup; null without a match.",
        "name_length": "Characters in the product name.",
        "description_length": "Characters in the product description.",
        "photos_qty": "Number of product photos.",
        "weight_g": "Weight in grams.",
        "length_cm": "Length in centimetres.",
        "height_cm": "Height in centimetres.",
        "width_cm": "Width in centimetres.",
        "total_orders": "Distinct orders with a line of this product, every status.",
        "avg_review_score": "Order review score averaged over the product's lines.",
    },
    "dim_sellers": {
        "seller_id": "Seller identifier.",
        "city": "Seller city as exported.",
        "state": "Seller state as exported.",
        "total_revenue": "Order amounts summed once per delivered line of the seller (overcounts "
        "orders with several lines).",
        "total_orders": "Distinct delivered orders with a line of the seller.",
        "avg_delivery_days": "Delivery days averaged over the seller's delivered lines.",
        "on_time_delivery_rate": "Share of the seller's delivered lines whose order was not late.",
        "avg_review_score": "Order review score averaged over the seller's delivered lines.",
    },
    "fct_order_items": {
        "order_id": "Order that the line belongs to.",
        "order_item_id": "Number of the line within its order.",
        "product_id": "Product bought.",
        "seller_id": "Seller of the product.",
        "customer_unique_id": "Person who placed the order; null if the order or its customer is unknown.",
        "order_status": "Status of the order, null if it is unknown.",
        "purchased_at": "Local time the order was placed.",
        "price": "Price of the line.",
        "freight_value": "Freight charged for the line.",
        "paid_amount": "The line's part of the order's payments; adds up to them over the order.",
    },
    "dim_cities": {
        "state_key": "State in lower case without accents.",
        "city_key": "City in lower case without accents.",
        "city": "City as most records spell it.",
        "spellings": "Different spellings of the city.",
        "customers": "People with a customer record in the city.",
        "sellers": "Sellers in the city.",
        "delivered_orders": "Delivered orders of customer records in the city.",
        "delivered_revenue": "Amount paid for them; null if nothing was.",
    },
}
