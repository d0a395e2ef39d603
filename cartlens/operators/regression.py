"""Linear models fitted from aggregates, for any number of groups or factor levels."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cartlens.operators.layout import KeyLayout
from cartlens.sources.scratch import make_iteration_checkpointer, snapshot

# Two predictors are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_two_predictor_ols(
    df: DataFrame, keys: Sequence[str], target: str, feature_a: str, feature_b: str
) -> DataFrame:
    """Fit ordinary least squares on two predictors per group, in one pass over non-null rows.

    Returns `row_count`, `intercept`, `first_slope`, `second_slope` and `rmse`. The last four are
    null where the solution is not unique.
    """
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        (
            (F.min(feature_a) < F.max(feature_a))
            & (F.min(feature_b) < F.max(feature_b))
        ).alias("both_vary"),
        avg(feature_a).alias("mean_a"),
        avg(feature_b).alias("mean_b"),
        avg(target).alias("mean_y"),
        var_pop(feature_a).alias("aa"),
        var_pop(feature_b).alias("bb"),
        var_pop(target).alias("yy"),
        covar_pop(feature_a, feature_b).alias("ab"),
        covar_pop(feature_a, target).alias("ay"),
        covar_pop(feature_b, target).alias("by"),
    )
    aa, bb, yy, ab, ay, by = map(col, ("aa", "bb", "yy", "ab", "ay", "by"))
    determinant = aa * bb - ab * ab
    is_full_rank = col("both_vary") & (determinant > _COLLINEARITY_TOLERANCE * aa * bb)
    slopes = moments.select(
        "*",
        when(is_full_rank, try_divide(ay * bb - by * ab, determinant)).alias(
            "first_slope"
        ),
        when(is_full_rank, try_divide(by * aa - ay * ab, determinant)).alias(
            "second_slope"
        ),
    )
    slope_a = col("first_slope")
    slope_b = col("second_slope")
    return slopes.select(
        *keys,
        "row_count",
        (col("mean_y") - slope_a * col("mean_a") - slope_b * col("mean_b")).alias(
            "intercept"
        ),
        slope_a,
        slope_b,
        when(
            is_full_rank, sqrt(greatest(yy - slope_a * ay - slope_b * by, lit(0.0)))
        ).alias("rmse"),
    )


class AdditiveEffects(NamedTuple):
    """The global mean and, for each factor, the `observation_count` and `effect` per level."""

    mean: float
    first: DataFrame
    second: DataFrame


def fit_additive_effects(
    df: DataFrame,
    target: str,
    first_factor: str,
    second_factor: str,
    num_iterations: int = 10,
    shrinkage: float = 10,
    weight: str | None = None,
) -> AdditiveEffects:
    """Model `target` as its global mean plus one effect for each of two non-null factors.

    Each backfitting iteration fits the first factor given the second, then the second given the
    first. Every level gets `shrinkage` zero-effect pseudo-observations to regularize rare levels.
    Iterations run on one row per pair of levels, and the effects stay distributed throughout. Each
    row counts as one observation unless `weight` names a frequency weight column.
    """
    if num_iterations < 1:
        raise ValueError("At least one sweep is needed")
    row_weight = col(weight) if weight else lit(1)
    weighted_count = F.sum(when(col(target).isNull(), 0).otherwise(row_weight)).alias(
        "n"
    )
    weighted_sum = F.sum(col(target) * row_weight).alias("total")
    cells = snapshot(
        df.groupBy(first_factor, second_factor).agg(weighted_count, weighted_sum)
    )
    layouts = {
        factor: KeyLayout.measure(factor, cells)
        for factor in (first_factor, second_factor)
    }
    count, total = cells.agg(F.sum("n"), F.sum("total")).first()
    mean = total / count if count else 0.0
    residual_sum = F.sum(col("total") - col("n") * (mean + col("effect")))
    estimates = (
        F.sum("n").alias("observation_count"),
        (residual_sum / (F.sum("n") + shrinkage)).alias("effect"),
    )

    def join_effects(effects: DataFrame, factor: str) -> DataFrame:
        return layouts[factor].join(cells, effects.select(factor, "effect"))

    with_second_effects = cells.withColumn("effect", lit(0.0))
    checkpoint = make_iteration_checkpointer(df.sparkSession)
    for _ in range(num_iterations):
        first_effects = checkpoint(
            with_second_effects.groupBy(first_factor).agg(*estimates)
        )
        second_effects = (
            join_effects(first_effects, first_factor)
            .groupBy(second_factor)
            .agg(*estimates)
        )
        with_second_effects = join_effects(second_effects, second_factor)
    return AdditiveEffects(mean, first_effects, second_effects)
