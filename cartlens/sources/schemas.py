"""Schemas for the marketplace's raw tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDERS = _schema(
    order_id=_TEXT,
    customer_id=_TEXT,
    order_status=_TEXT,
    order_purchase_timestamp=_TIME,
    order_approved_at=_TIME,
    order_delivered_carrier_date=_TIME,
    order_delivered_customer_date=_TIME,
    order_estimated_delivery_date=_TIME,
)

STATE_LOOKUP = _schema(state=_TEXT, iso_code=_TEXT, region=_TEXT)

# The nine tables delivered as CSV exports. The misspelling "lenght" comes from the source data.
EXPORT_SCHEMAS = {
    "market_orders": ORDERS,
    "order_items": _schema(
        order_id=_TEXT,
        order_item_id=_INT,
        product_id=_TEXT,
        seller_id=_TEXT,
        shipping_limit_date=_TIME,
        price=_DOUBLE,
        freight_value=_DOUBLE,
    ),
    "order_payments": _schema(
        order_id=_TEXT,
        payment_sequential=_INT,
        payment_type=_TEXT,
        payment_installments=_INT,
        payment_value=_DOUBLE,
    ),
    "order_reviews": _schema(
        review_id=_TEXT,
        order_id=_TEXT,
        review_score=_TEXT,
        review_comment_title=_TEXT,
        review_comment_message=_TEXT,
        review_creation_date=_TIME,
        review_answer_timestamp=_TIME,
    ),
    "customers": _schema(
        customer_id=_TEXT,
        customer_unique_id=_TEXT,
        customer_zip_code_prefix=_TEXT,
        customer_city=_TEXT,
        customer_state=_TEXT,
    ),
    "products": _schema(
        product_id=_TEXT,
        product_category_name=_TEXT,
        product_name_lenght=_TEXT,
        product_description_lenght=_INT,
        product_photos_qty=_INT,
        product_weight_g=_DOUBLE,
        product_length_cm=_DOUBLE,
        product_height_cm=_DOUBLE,
        product_width_cm=_DOUBLE,
    ),
    "sellers": _schema(
        seller_id=_TEXT,
        seller_zip_code_prefix=_TEXT,
        seller_city=_TEXT,
        seller_state=_TEXT,
    ),
    "geolocation": _schema(
        geolocation_zip_code_prefix=_TEXT,
        geolocation_lat=_DOUBLE,
        geolocation_lng=_DOUBLE,
        geolocation_city=_TEXT,
        geolocation_state=_TEXT,
    ),
    "category_names": _schema(
        product_category_name=_TEXT, product_category_name_english=_TEXT
    ),
}

RAW_SCHEMAS = {
    **EXPORT_SCHEMAS,
    "state_lookup": STATE_LOOKUP,
    "order_updates": _schema(
        update_id=_LONG,
        changed_at=_TIME,
        received_at=_TIME,
        is_deleted=BooleanType(),
        **{field.name: field.dataType for field in ORDERS},
    ),
    "landing_files": _schema(
        file_id=_LONG, table_name=_TEXT, file_name=_TEXT, content=_TEXT
    ),
}
