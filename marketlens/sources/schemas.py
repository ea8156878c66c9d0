"""Declared schemas of the nine raw marketplace inputs, and of orders sent as deliveries.

Inputs are never type-inferred: each table is read with the schema below, so a
changed upstream type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "buyer_accounts": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "order_headers": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", T), ("order_approved_at", T),
        ("order_delivered_carrier_date", T), ("order_delivered_customer_date", T),
        ("order_estimated_delivery_date", T)),
    "order_lines": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", T), ("price", D), ("freight_value", D)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", T), ("review_answer_timestamp", T)),
    "merchants": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S)),
    "catalog_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", L),
        ("product_description_length", L), ("product_photos_qty", L),
        ("product_weight_g", L), ("product_length_cm", L), ("product_height_cm", L),
        ("product_width_cm", L)),
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "zip_geo": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S)),
}

#: The nine tables of a full extract.
TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

SCHEMAS["order_deliveries"] = _schema(
    ("delivery_id", S), ("delivery_row", L), ("order_id", S), ("customer_id", S),
    ("order_purchase_timestamp", T))
