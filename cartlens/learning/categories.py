"""Predict a product's category from its dimensions and listing attributes."""

from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    nanvl,
    pandas_udf,
    pmod,
    sequence,
    when,
)

from cartlens.functions.parsing import parse_score
from cartlens.operators.cleaning import merge_by_key
from cartlens.sources.scratch import snapshot

_NUMERIC_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "product_photos_qty",
    "product_description_lenght",
)
_FEATURE_COUNT = len(_NUMERIC_COLUMNS) + 1
_MIN_VARIANCE = 1e-3


def _log_features() -> Column:
    """Return the log-transformed product features; missing or non-positive values become null."""
    return array(*map(log, _NUMERIC_COLUMNS), log(parse_score("product_name_lenght")))


def _compute_training_moments(labeled: DataFrame, num_folds: int) -> DataFrame:
    """Compute out-of-fold feature counts, sums and sums of squares per fold and category.

    Unlabeled products form an extra fold, numbered `num_folds`, which trains on all labeled ones.
    """
    features = [col("features")[index] for index in range(_FEATURE_COUNT)]
    powers = [F.pow(feature, power) for power in range(3) for feature in features]
    sums = [coalesce(F.sum(power), lit(0.0)) for power in powers]
    other_folds = array_remove(sequence(lit(0), lit(num_folds)), col("fold"))
    return (
        labeled.groupBy("fold", "listed_category")
        .agg(F.count("*").alias("products"), array(*sums).alias("sums"))
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", "listed_category")
        .agg(
            F.sum("products").alias("products"),
            array(*[F.sum(col("sums")[index]) for index in range(len(sums))]).alias(
                "sums"
            ),
        )
    )


def _compute_pooled_stats(moments: DataFrame) -> dict[int, Row]:
    """Compute the overall feature `means` and pooled within-category `variances` per fold."""
    means, variances = [], []
    for index in range(_FEATURE_COUNT):
        count, total, sum_sq = (
            col("sums")[n * _FEATURE_COUNT + index] for n in range(3)
        )
        scatter = F.sum(sum_sq - total * total / greatest(count, lit(1)))
        dof = F.sum(greatest(count - 1, lit(0)))
        means.append(F.sum(total) / greatest(F.sum(count), lit(1)))
        variances.append(greatest(scatter / greatest(dof, lit(1)), lit(_MIN_VARIANCE)))
    agg_exprs = array(*means).alias("means"), array(*variances).alias("variances")
    return {row.fold: row for row in moments.groupBy("fold").agg(*agg_exprs).collect()}


def _fit_gaussian_nb(
    category_rows: list[Row], pooled_stats: Row
) -> dict[str, np.ndarray]:
    """Fit one Gaussian per category and feature, with variances shared across categories."""
    moments = np.array([row.sums for row in category_rows]).reshape(
        -1, 3, _FEATURE_COUNT
    )
    counts, sums, _ = moments.transpose(1, 0, 2)
    return {
        "names": np.array([row.listed_category for row in category_rows], dtype=object),
        "log_priors": np.log([row.products for row in category_rows]),
        "means": np.where(counts > 0, sums / np.maximum(counts, 1), pooled_stats.means),
        "variances": np.array(pooled_stats.variances),
    }


def _predict_best_category(moments: list[Row], pooled_stats: dict[int, Row]) -> Column:
    """Return the most likely candidate category, its log score and the log-sum-exp of all scores.

    Ties go to the name that sorts last, consistent with tie-breaking across passes.
    """
    by_fold = groupby(sorted(moments, reverse=True), lambda row: row.fold)
    models = {
        fold: _fit_gaussian_nb(list(rows), pooled_stats[fold]) for fold, rows in by_fold
    }

    @pandas_udf("weight double, name string, total double")
    def classify(fold: pd.Series, features: pd.Series) -> pd.DataFrame:
        names, (weights, totals) = np.full(len(fold), None), np.full(
            (2, len(fold)), -np.inf
        )
        for fold_id in models.keys() & set(fold):
            model = models[fold_id]
            mask = (fold == fold_id).to_numpy()
            values = np.stack(features[mask].to_numpy()).astype(float)
            observed = np.isfinite(values)
            values = np.nan_to_num(values)
            means = model["means"]
            variances = model["variances"]
            scores = (
                model["log_priors"]
                + values @ (means / variances).T
                - observed @ (means**2 / variances + np.log(variances)).T / 2
                - (values**2 / variances).sum(axis=1, keepdims=True) / 2
            ).round(6)
            max_scores = scores.max(axis=1)
            names[mask], weights[mask] = (
                model["names"][scores.argmax(axis=1)],
                max_scores,
            )
            totals[mask] = max_scores + np.log(
                np.exp(scores - max_scores[:, None]).sum(axis=1)
            )
        return pd.DataFrame({"weight": weights, "name": names, "total": totals})

    return classify("fold", "features")


def _merge_predictions(left: Column, right: Column) -> Column:
    high, low = (func(left["total"], right["total"]) for func in (greatest, least))
    log_sum_exp = nanvl(high + log1p(exp(low - high)), high)
    return greatest(left, right).withField("total", log_sum_exp)


def impute_product_category(
    products: DataFrame, num_folds: int = 10, categories_per_pass: int = 2000
) -> DataFrame:
    """Predict every product's category with Gaussian naive Bayes, ignoring missing features.

    Labeled products are hashed into folds, and each fold is scored by a model trained on the
    others. This avoids label leakage, so labeled products can be used to evaluate the model.
    Models are fitted from sufficient statistics. Tasks score about `categories_per_pass`
    categories at a time and keep the best match, which bounds memory without changing the result.
    """
    label = col("product_category_name")
    fold = when(label.isNull(), num_folds).otherwise(
        pmod(F.hash("product_id"), lit(num_folds))
    )
    product_features = snapshot(
        merge_by_key(products, "product_id").select(
            "product_id",
            label.alias("listed_category"),
            fold.alias("fold"),
            _log_features().alias("features"),
        )
    )
    labeled = product_features.where("listed_category IS NOT NULL")
    num_passes = (
        labeled.select("listed_category").distinct().count() // categories_per_pass + 1
    )
    moments = snapshot(_compute_training_moments(labeled, num_folds))
    pooled_stats = _compute_pooled_stats(moments)

    def predict_for_pass(pass_index: int) -> Column:
        in_pass = pmod(F.hash("listed_category"), lit(num_passes)) == pass_index
        return _predict_best_category(moments.where(in_pass).collect(), pooled_stats)

    predictions = product_features.withColumn("match", predict_for_pass(0))
    for pass_index in range(1, num_passes):
        candidates = predictions.withColumn("rival", predict_for_pass(pass_index))
        best_match = _merge_predictions(col("match"), col("rival"))
        predictions = snapshot(candidates.withColumn("match", best_match).drop("rival"))
    confidence = nanvl(exp(col("match.weight") - col("match.total")), lit(0.0))
    return predictions.select(
        "product_id",
        "listed_category",
        col("match.name").alias("predicted_category"),
        confidence.alias("confidence"),
    )
