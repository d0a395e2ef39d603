"""Standalone audit of the published mart.

Staging views reflect source changes, but materialized fact tables do not. A fact table can
therefore become empty, corrupt or stale without the build-time checks detecting it.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartlens.operators.checks import Check, Tables, quality_report
from cartlens.operators.layout import KeyLayout
from cartlens.plans.mart import jobs
from cartlens.plans.mart.dimensions import dim_dates
from cartlens.plans.mart.quality import MART_CHECKS
from cartlens.sources.scratch import snapshot

FACT_MODELS = ("fct_reviews", "fct_orders_reviews", "fct_state_distribution")
# Other tools that populate the state distribution may use an approximate median.
_DIFF_EXCLUDED_COLUMN = "median_delivery_days"


def diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row with `surplus`: its left minus right count. Nulls compare equal."""
    signed_rows = left.withColumn("surplus", lit(1)).unionByName(
        right.withColumn("surplus", lit(-1))
    )
    return signed_rows.groupBy(*left.columns).agg(F.sum("surplus").alias("surplus"))


def audit_review_mart(
    spark: SparkSession,
    target: str,
    period: jobs.ReportingPeriod | None = None,
    state_lookup: str | None = None,
) -> DataFrame:
    """Run quality checks on the published models and compare each fact table with a rebuild.

    `missing_rows` counts rows in the rebuild from current sources that are not stored, and
    `stale_rows` the reverse; both only warn. The rebuild uses the published state dimension unless
    `state_lookup` is given. Published data is not modified.
    """
    period = period or jobs.read_published_period(spark, target)
    models = jobs.open_mart(spark, target)
    if source := jobs.read_published_source(spark, target):
        with jobs.cached_staging_models(spark, source) as (
            staging_models,
            order_layout,
        ):
            return snapshot(
                _audit_models(
                    spark, models | staging_models, period, state_lookup, order_layout
                )
            )
    # Catalog views may have been redefined or dropped, so read them as currently defined.
    models |= jobs.materialize_views(
        spark, {name: models[name] for name in jobs.STAGING_MODELS if name in models}
    )
    return _audit_models(spark, models, period, state_lookup)


def _audit_models(
    spark: SparkSession,
    models: jobs.Models,
    period: jobs.ReportingPeriod,
    state_lookup: str | None,
    order_layout: KeyLayout | None = None,
) -> DataFrame:
    """Build a quality report from the mart checks and the fact table diffs.

    If the staging data is partitioned by order, so is the rebuilt review fact, and only the
    stored one needs a shuffle.
    """
    is_partitioned_by_order = order_layout is not None and order_layout.is_even

    @cache
    def rebuild_models() -> jobs.Models:
        rebuilt = models | {
            "dim_dates": dim_dates(spark, period.calendar_start, period.calendar_end)
        }
        if state_lookup:
            rebuilt["dim_states"] = jobs.read_states(spark, state_lookup)
        review_facts = jobs.build_review_facts_from_models(
            rebuilt, period, order_layout
        )
        rebuilt["fct_reviews"] = (
            review_facts if is_partitioned_by_order else snapshot(review_facts)
        )
        return rebuilt | jobs.build_summary_facts(rebuilt)

    @cache
    def summarize_diff(fact_name: str) -> DataFrame:
        rebuilt, stored = (
            side[fact_name].drop(_DIFF_EXCLUDED_COLUMN)
            for side in (rebuild_models(), models)
        )
        if is_partitioned_by_order and fact_name == "fct_reviews":
            stored = order_layout.gather(stored)
        return snapshot(diff_row_counts(rebuilt, stored).groupBy("surplus").count())

    def build_diff_check(fact_name: str, diff_type: str, sign: int) -> Check:
        def count_unmatched(_: Tables) -> DataFrame:
            row_count = sign * col("surplus") * col("count")
            return (
                summarize_diff(fact_name)
                .select(row_count.alias("copies"))
                .filter("copies > 0")
            )

        return Check(
            f"{fact_name}.all.{diff_type}", "warn", count_unmatched, weight="copies"
        )

    diff_signs = {"missing_rows": 1, "stale_rows": -1}
    diff_checks = [
        build_diff_check(fact_name, *spec)
        for fact_name in FACT_MODELS
        for spec in diff_signs.items()
    ]
    return quality_report(models, [*MART_CHECKS, *diff_checks])
