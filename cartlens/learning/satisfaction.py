"""Low-review prediction and the estimated effect of late delivery on review scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from cartlens.functions import ColumnOrName
from cartlens.functions.dates import delay_days, delivery_days, purchase_date
from cartlens.functions.labels import is_low_score, fill_unknown
from cartlens.learning import DEFAULT_CUTOFF
from cartlens.learning.contents import log_scale, with_parcels
from cartlens.learning.linear import ModelSpec, LinearModel
from cartlens.operators.cleaning import union_all
from cartlens.operators.layout import KeyLayout, measure_keys
from cartlens.operators.regression import AdditiveEffects, fit_additive_effects
from cartlens.plans.entities import (
    get_dated_delivered_orders,
    order_scores,
    with_review_score,
)
from cartlens.session import map_concurrently
from cartlens.sources.scratch import snapshot

_LOW_REVIEW_SPEC = ModelSpec(
    label="low",
    is_binary=True,
    numbers=[
        "late",
        "log_days_late",
        "log_days",
        "log_lines",
        "log_price",
        "log_freight",
    ],
    ids=["seller_id", "product_category_name"],
    tracked=["review_score", "late"],
    key="order_id",
)
_DISTANCE_BAND_KM = 250
_NORMAL_QUANTILE_975 = 1.959964


def predict_low_review(
    orders: DataFrame,
    reviews: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the low-score probability and true label for reviewed orders placed since `cutoff`."""
    reviewed = with_review_score(get_dated_delivered_orders(orders), reviews)
    derived_cols = {
        "low": is_low_score("review_score").cast("int"),
        "late": (delay_days() > 0).cast("int"),
        "log_days_late": log_scale(delay_days()),
        "log_days": log_scale(delivery_days()),
    }
    features_df = snapshot(
        with_parcels(reviewed, items, products).withColumns(derived_cols)
    )
    model = LinearModel.fit(
        _LOW_REVIEW_SPEC, features_df.filter(purchase_date() < cutoff)
    )
    test_df = features_df.filter(purchase_date() >= cutoff).withColumn(
        "is_low", col("low") == 1
    )
    return model.predict(test_df, "low_probability", "is_low")


def _pair_join_key(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Hash two labels into one numeric key, which is cheaper to join on than the labels."""
    return xxhash64(fill_unknown(first), fill_unknown(second))


def _regress_residuals(residuals: DataFrame, estimate_name: str) -> DataFrame:
    """Regress the review score residuals on the lateness residuals.

    A seller's orders are not independent, so the standard error is clustered by seller.
    """
    late = col("late_residual")
    score = col("review_score_residual")
    xy = col("xy")
    xx = col("xx")
    weight = col("share")
    seller_totals = residuals.groupBy("seller_id").agg(
        F.sum(weight).alias("orders"),
        F.sum(weight * col("late")).alias("late_orders"),
        F.sum(weight * late * score).alias("xy"),
        F.sum(weight * late * late).alias("xx"),
    )
    # The estimate is null if the residual variation in lateness is only floating-point noise.
    sum_xx = when(F.sum(xx) > 1e-6, F.sum(xx))
    slope = F.sum(xy) / sum_xx
    variance_numerator = (
        F.sum(xy * xy) - 2 * slope * F.sum(xy * xx) + slope * slope * F.sum(xx * xx)
    )
    margin = _NORMAL_QUANTILE_975 * col("standard_error")
    return seller_totals.agg(
        lit(estimate_name).alias("estimate"),
        zeroifnull(F.round(F.sum("orders")).cast("long")).alias("order_count"),
        zeroifnull(F.round(F.sum("late_orders")).cast("long")).alias("late_orders"),
        (-slope).alias("points_lost"),
        (sqrt(F.abs(variance_numerator)) / sum_xx).alias("standard_error"),
    ).withColumns(
        {
            "lower_95": col("points_lost") - margin,
            "upper_95": col("points_lost") + margin,
        }
    )


def estimate_late_delivery_effect(
    purchases: DataFrame, reviews: DataFrame, iterations: int = 5
) -> DataFrame:
    """Estimate the drop in review score due to late delivery, with 95% confidence intervals.

    Seller quality is a confounder: poor sellers are both late and badly rated, so the 'unadjusted'
    difference overstates the effect. The 'adjusted' estimate is a two-way fixed effects regression
    that controls for (seller, category) and (purchase month, distance band). Both sets of effects
    are first partialled out of the score and of lateness.

    `purchases` comes from `build_purchase_features`. Each parcel is an observation, weighted so
    that every order counts once.
    """
    distance_band = floor(col("distance_km") / _DISTANCE_BAND_KM).cast("string")
    parcels = snapshot(
        purchases.select(
            "order_id",
            "seller_id",
            (delay_days() > 0).cast("int").alias("late"),
            _pair_join_key("seller_id", "product_category_name").alias("shop"),
            _pair_join_key("purchase_month", distance_band).alias("conditions"),
        ).filter("late IS NOT NULL")
    )
    order_layout = KeyLayout.measure("order_id", parcels)
    with_counts = order_layout.with_totals(parcels, parcels=count("*"))
    with_scores = order_layout.join(with_counts, order_scores(reviews))
    observations = snapshot(with_scores.withColumn("share", 1 / col("parcels")))
    layouts = measure_keys({"conditions": [observations], "shop": [observations]})

    def fit_fixed_effects(target: str) -> AdditiveEffects:
        factors = [layout.key for layout in layouts]
        return fit_additive_effects(
            observations, target, *factors, iterations, shrinkage=0, weight="share"
        )

    targets = ["late", "review_score"]
    unadjusted = adjusted = observations
    for target, fit in zip(
        targets, map_concurrently(observations.sparkSession, fit_fixed_effects, targets)
    ):
        residual = col(target) - fit.mean
        unadjusted = unadjusted.withColumn(f"{target}_residual", residual)
        for layout, effects in zip(layouts, (fit.first, fit.second)):
            effect = effects.select(
                layout.key, col("effect").alias(f"{target}_{layout.key}")
            )
            adjusted = layout.join(adjusted, effect)
            residual -= col(f"{target}_{layout.key}")
        adjusted = adjusted.withColumn(f"{target}_residual", residual)
    return union_all(
        [
            _regress_residuals(unadjusted, "unadjusted"),
            _regress_residuals(adjusted, "adjusted"),
        ]
    )
