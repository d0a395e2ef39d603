"""Geographic analysis of shipping lanes, distances and freight costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from cartlens.functions.dates import delivery_days
from cartlens.functions.geo import great_circle_km
from cartlens.functions.labels import UNKNOWN, explode_with_all_label
from cartlens.operators.cleaning import merge_by_key
from cartlens.operators.layout import KeyLayout, salted_join
from cartlens.operators.quantiles import distinct_row_medians
from cartlens.operators.regression import fit_two_predictor_ols
from cartlens.plans.entities import (
    delivered_orders,
    join_distinct_lines,
    product_categories,
    with_category,
)
from cartlens.sources.scratch import snapshot

_COORDINATE_COLUMNS = ("latitude", "longitude")


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute one centroid per zip prefix, using exact medians for robustness to outliers."""
    points = (
        geolocation.select(
            "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
        )
        .toDF("zip_code_prefix", *_COORDINATE_COLUMNS)
        .filter("zip_code_prefix IS NOT NULL")
        .filter("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    )
    medians = distinct_row_medians(points, "zip_code_prefix")
    return medians.withColumnRenamed("row_count", "point_count")


def locate(entities: DataFrame, role: str, centroids: DataFrame) -> DataFrame:
    """Return one row per customer or seller (`role`), with its state, latitude and longitude."""
    zip_code = col(f"{role}_zip_code_prefix").alias("zip_code_prefix")
    raw_addresses = entities.select(f"{role}_id", f"{role}_state", zip_code)
    addresses = merge_by_key(raw_addresses, f"{role}_id")
    return salted_join(
        addresses, centroids, "zip_code_prefix", "left", raw_addresses
    ).select(
        f"{role}_id",
        f"{role}_state",
        *[col(axis).alias(f"{role}_{axis}") for axis in _COORDINATE_COLUMNS],
    )


def with_route(lines: DataFrame, origins: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Add the seller's state and `distance_km` to order lines that have a customer location.

    Skewed seller keys are detected in `raw_items`, the source of `lines`, and salted for the join.
    """
    coordinate_cols = [
        f"{role}_{axis}"
        for role in ("seller", "customer")
        for axis in _COORDINATE_COLUMNS
    ]
    return (
        KeyLayout.measure("seller_id", raw_items, with_nulls=True)
        .join(lines, origins, "left")
        .withColumn("distance_km", great_circle_km(*coordinate_cols))
        .drop(*coordinate_cols)
        .fillna(UNKNOWN, subset=["seller_state", "customer_state"])
    )


def build_shipped_lines(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Return distinct delivered order lines with seller state, customer state and distance."""
    centroids = snapshot(zip_centroids(geolocation))
    destinations = locate(customers, "customer", centroids)
    geocoded_orders = salted_join(
        delivered_orders(orders), destinations, "customer_id", "left", orders
    )
    return with_route(
        join_distinct_lines(geocoded_orders, items),
        locate(sellers, "seller", centroids),
        items,
    )


def shipping_lanes(lines: DataFrame) -> DataFrame:
    """Aggregate volume, distance, freight and delivery time of shipped lines by state pair."""
    return lines.groupBy("seller_state", "customer_state").agg(
        count("*").alias("line_count"),
        count("distance_km").alias("located_lines"),
        avg("distance_km").alias("avg_distance_km"),
        avg("freight_value").alias("avg_freight"),
        avg(delivery_days()).alias("avg_delivery_days"),
    )


def freight_cost_model(
    lines: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    min_lines: int = 30,
) -> DataFrame:
    """Fit freight cost per category as a base fee plus per-kg and per-km rates.

    `lines` is the output of `build_shipped_lines`.
    """
    weights = merge_by_key(
        products.select("product_id", "product_weight_g"), "product_id"
    )
    product_lookup = with_category(
        weights, product_categories(products, category_names)
    )
    freight_lines = snapshot(
        lines.select("product_id", "seller_id", "distance_km", "freight_value")
    )
    samples = (
        salted_join(freight_lines, product_lookup, "product_id")
        .select(
            explode_with_all_label("category").alias("category"),
            (col("product_weight_g") / 1000).alias("weight_kg"),
            "distance_km",
            "freight_value",
        )
        .dropna()
    )
    return (
        fit_two_predictor_ols(
            samples, ["category"], "freight_value", "weight_kg", "distance_km"
        )
        .toDF("category", "line_count", "base_fee", "fee_per_kg", "fee_per_km", "rmse")
        .filter(col("line_count") >= min_lines)
    )
