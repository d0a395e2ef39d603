"""Jobs that publish and validate the review mart.

The target is a directory or the catalog. Only the catalog can persist the staging views; a
directory target records their source in a metadata file, which `open_mart` uses to rebuild them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlens.operators.checks import quality_report, count_references_by_key
from cartlens.operators.cleaning import union_all
from cartlens.operators.layout import KeyLayout, measure_keys
from cartlens.operators.profiling import table_shape
from cartlens.plans.mart import dimensions, facts, staging
from cartlens.plans.mart.quality import MART_CHECKS
from cartlens.plans.mart.views import build_staging_sql
from cartlens.session import cached, map_concurrently
from cartlens.sources import files
from cartlens.sources.csv_files import load_seed
from cartlens.sources.schemas import STATE_LOOKUP
from cartlens.sources.scratch import snapshot
from cartlens.sources.tables import (
    Materialization,
    MissingTableError,
    is_catalog_location,
    layer_location,
    materialize,
    prepare_location,
    publish_view,
    read_raw_tables,
    read_raw_table,
    read_table,
    table_exists,
    table_path,
    write_table,
)

Models = dict[str, DataFrame]

# Maps each staging model to its raw table and transformation.
STAGING_MODELS = {
    "stg_orders": ("market_orders", staging.stg_orders),
    "stg_customers": ("customers", staging.stg_customers),
    "stg_reviews": ("order_reviews", staging.stg_reviews),
}
MART_SOURCES = (*(table for table, _ in STAGING_MODELS.values()), "state_lookup")

# Maps each model to its layer and materialization.
MODEL_CONFIGS: dict[str, tuple[str, Materialization]] = {
    **dict.fromkeys(STAGING_MODELS, ("staging", "view")),
    "dim_dates": ("staging", "table"),
    "dim_states": ("staging", "table"),
    "fct_reviews": ("core", "table"),
    "fct_orders_reviews": ("core", "table"),
    "fct_state_distribution": ("core", "table"),
}
# Schema for the quality report when the mart is published to the catalog.
REPORT_LAYER = "audit"
MART_LAYERS = ("staging", "core", REPORT_LAYER)


@dataclass(frozen=True)
class ReportingPeriod:
    """The date dimension's range (end exclusive) and the months covered by the fact tables."""

    calendar_start: date = dimensions.CALENDAR_START
    calendar_end: date = dimensions.CALENDAR_END
    first_month: date = facts.FIRST_MONTH
    last_month: date = facts.LAST_MONTH


def model_path(target: str, model: str) -> str:
    """Return the path or catalog name of a published model."""
    return table_path(layer_location(target, MODEL_CONFIGS[model][0]), model)


def report_path(target: str) -> str:
    """Return the path or catalog name of the mart's quality report."""
    location = (
        layer_location(target, REPORT_LAYER) if is_catalog_location(target) else target
    )
    return table_path(location, "quality_report")


def _metadata_path(target: str) -> str:
    return f"{target}/_mart.json"


def _read_metadata(spark: SparkSession, target: str) -> dict | None:
    return (
        None
        if is_catalog_location(target)
        else files.read_metadata(spark, _metadata_path(target))
    )


def build_staging_models(spark: SparkSession, source: str, *models: str) -> Models:
    """Build the named staging models from a source location, defaulting to all three."""
    models = models or tuple(STAGING_MODELS)
    raw_tables = read_raw_tables(
        spark, source, *[STAGING_MODELS[model][0] for model in models]
    )
    return {
        model: STAGING_MODELS[model][1](raw_df)
        for model, raw_df in zip(models, raw_tables)
    }


def read_states(spark: SparkSession, lookup: str) -> DataFrame:
    """Load the state dimension from a CSV file or a location containing `state_lookup`."""
    if lookup.lower().endswith(".csv"):
        return dimensions.dim_states(load_seed(spark, lookup, STATE_LOOKUP))
    return dimensions.dim_states(read_raw_table(spark, lookup, "state_lookup"))


def _stage_and_join_reviews(
    orders: DataFrame, reviews: DataFrame, by_order: KeyLayout
) -> DataFrame:
    """Stage and join orders and reviews, sharing the `order_id` shuffles between both steps."""
    return facts.fct_reviews(
        staging.stg_orders(by_order.gather(orders)),
        staging.stg_reviews(by_order.gather(reviews)),
        dimensions.dim_dates(orders.sparkSession),
        by_order=by_order,
    )


def build_review_facts(spark: SparkSession, source: str) -> DataFrame:
    """Build `fct_reviews` from a source location for the default period, without writing it."""
    tables = read_raw_tables(spark, source, "market_orders", "order_reviews")
    return _stage_and_join_reviews(
        *tables, KeyLayout.measure("order_id", *tables, with_nulls=True)
    )


def load_summary_inputs(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, KeyLayout]:
    """Load the review facts, staged customers and customer key layout used by the summaries."""
    table_names = "market_orders", "order_reviews", "customers"
    orders, reviews, customers = read_raw_tables(spark, source, *table_names)
    tables_by_key = {"order_id": [orders, reviews], "customer_id": [orders, customers]}
    by_order, by_customer = measure_keys(tables_by_key, with_nulls=True)
    review_facts = _stage_and_join_reviews(orders, reviews, by_order)
    if any(by_order.hot):
        # An order with many reviews skews `customer_id` after the join, which no raw table reveals.
        review_facts = snapshot(review_facts)
        by_customer = KeyLayout.measure(
            "customer_id", review_facts, customers, with_nulls=True
        )
    return (
        review_facts,
        staging.stg_customers(by_customer.gather(customers)),
        by_customer,
    )


def load_geography_inputs(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame, KeyLayout]:
    """Return `load_summary_inputs` plus states, in the argument order of the state-level facts."""
    review_facts, customers, by_customer = load_summary_inputs(spark, source)
    return review_facts, customers, read_states(spark, source), by_customer


def publish(
    spark: SparkSession, target: str, models: Mapping[str, DataFrame]
) -> Models:
    """Create or replace tables or temporary views concurrently and return the published models."""

    def publish_model(model: str) -> DataFrame:
        materialization = MODEL_CONFIGS[model][1]
        name = model_path(target, model) if materialization == "table" else model
        return materialize(models[model], name, materialization)

    return dict(zip(models, map_concurrently(spark, publish_model, models)))


def _publish_views(
    spark: SparkSession, source: str, target: str, period: ReportingPeriod
) -> Models:
    """Publish the staging models after verifying that their sources are readable."""
    models = build_staging_models(spark, source)
    source = (
        source if is_catalog_location(source) else files.qualify_path(spark, source)
    )
    if not is_catalog_location(target):
        bounds = {name: day.isoformat() for name, day in asdict(period).items()}
        files.write_note(
            spark, _metadata_path(target), {"source": source, "period": bounds}
        )
        return publish(spark, target, models)
    for layer in MART_LAYERS:
        prepare_location(spark, layer_location(target, layer))
    statements = build_staging_sql(source).items()
    return {
        name: publish_view(spark, model_path(target, name), sql)
        for name, sql in statements
    }


def materialize_views(spark: SparkSession, views: Models) -> Models:
    """Snapshot each view so that repeated reads by facts and checks do not rerun its shuffle."""
    return dict(zip(views, map_concurrently(spark, snapshot, views.values())))


@contextmanager
def cached_staging_models(
    spark: SparkSession, source: str
) -> Iterator[tuple[Models, KeyLayout]]:
    """Yield the staging models, materialized once for the context, and their order key layout.

    Each model is partitioned by order or customer and then cached. Unlike a snapshot, the cache
    preserves that partitioning, so joins and checks on the key avoid another shuffle. A model with
    a skewed key has no such partitioning to preserve and is snapshotted instead.
    """
    table_names = "market_orders", "order_reviews", "customers"
    orders, reviews, customers = read_raw_tables(spark, source, *table_names)
    tables_by_key = {"order_id": [orders, reviews], "customer_id": [customers]}
    by_order, by_customer = measure_keys(tables_by_key, with_nulls=True)
    inputs = {
        "stg_orders": (orders, by_order),
        "stg_customers": (customers, by_customer),
        "stg_reviews": (reviews, by_order),
    }

    def materialize_model(model: str) -> DataFrame:
        raw_df, layout = inputs[model]
        staged_df = STAGING_MODELS[model][1](layout.gather(raw_df))
        if not layout.is_even:
            return snapshot(staged_df)
        cache_stack.enter_context(cached(staged_df))
        # Populate the cache now; the planner only uses its partitioning once it is materialized.
        staged_df.count()
        return staged_df

    with ExitStack() as cache_stack:
        yield dict(
            zip(inputs, map_concurrently(spark, materialize_model, inputs))
        ), by_order


def build_review_facts_from_models(
    models: Models, period: ReportingPeriod, by_order: KeyLayout | None = None
) -> DataFrame:
    """Build `fct_reviews` from the given staging models and date dimension."""
    inputs = [models[name] for name in ("stg_orders", "stg_reviews", "dim_dates")]
    return facts.fct_reviews(*inputs, period.first_month, period.last_month, by_order)


def build_summary_facts(models: Models) -> Models:
    """Build the two fact tables that aggregate `fct_reviews`."""
    inputs = (models["fct_reviews"], models["stg_customers"])
    states = models["dim_states"]
    layout = KeyLayout.measure("customer_id", *inputs, with_nulls=True)
    return {
        "fct_orders_reviews": facts.fct_orders_reviews(*inputs, layout),
        "fct_state_distribution": facts.fct_state_distribution(*inputs, states, layout),
    }


def build_review_mart(
    spark: SparkSession,
    source: str,
    target: str,
    state_lookup: str | None = None,
    period: ReportingPeriod = ReportingPeriod(),
) -> tuple[Models, DataFrame]:
    """Publish all models in dependency order, then write the quality report.

    Returns the published models and the report. Failed checks do not roll back the build.
    """
    states = read_states(spark, state_lookup or source)
    views = _publish_views(spark, source, target, period)
    dates = dimensions.dim_dates(spark, period.calendar_start, period.calendar_end)
    models = publish(spark, target, {"dim_states": states, "dim_dates": dates})
    with cached_staging_models(spark, source) as (staging_models, by_order):
        models |= staging_models
        models |= publish(
            spark,
            target,
            {"fct_reviews": build_review_facts_from_models(models, period, by_order)},
        )
        models |= publish(spark, target, build_summary_facts(models))
        return models | views, write_table(
            quality_report(models, MART_CHECKS), report_path(target)
        )


def is_mart(spark: SparkSession, target: str) -> bool:
    """Return whether a mart was published to the target, even if some models are now missing."""
    if is_catalog_location(target):
        return any(
            table_exists(spark, model_path(target, model)) for model in MODEL_CONFIGS
        )
    return _read_metadata(spark, target) is not None


def read_published_period(spark: SparkSession, target: str) -> ReportingPeriod:
    """Read the reporting period from a mart directory's metadata, falling back to the default."""
    bounds = (_read_metadata(spark, target) or {}).get("period", {})
    return ReportingPeriod(
        **{name: date.fromisoformat(day) for name, day in bounds.items()}
    )


def read_published_source(spark: SparkSession, target: str) -> str | None:
    """Read the views' source location from a mart directory's metadata, or return None."""
    return (_read_metadata(spark, target) or {}).get("source")


def open_mart(spark: SparkSession, target: str) -> Models:
    """Load the current models of a published mart, skipping any that are missing."""
    if not is_mart(spark, target):
        raise MissingTableError(f"No mart was published to {target}")
    paths = {model: model_path(target, model) for model in MODEL_CONFIGS}
    existing_models = [
        model for model, path in paths.items() if table_exists(spark, path)
    ]
    tables = map_concurrently(
        spark, lambda model: read_table(spark, paths[model]), existing_models
    )
    metadata = _read_metadata(spark, target)
    return dict(zip(existing_models, tables)) | (
        build_staging_models(spark, metadata["source"]) if metadata else {}
    )


def check_review_mart(
    spark: SparkSession,
    source: str,
    state_lookup: str | None = None,
    period: ReportingPeriod = ReportingPeriod(),
) -> DataFrame:
    """Run all mart quality checks against a source location without publishing anything."""
    models = {"dim_states": read_states(spark, state_lookup or source)}
    models |= materialize_views(spark, build_staging_models(spark, source))
    dates = dimensions.dim_dates(spark, period.calendar_start, period.calendar_end)
    month_range = period.first_month, period.last_month
    orders = facts.get_reporting_orders(models["stg_orders"], dates, *month_range)
    # A stand-in is enough for `fct_orders_reviews`: it only has a non-empty check, which passes
    # if any order in the reporting period has a review.
    reference_counts = count_references_by_key(
        orders, "order_id", models["stg_reviews"], "order_id"
    )
    models["fct_orders_reviews"] = reference_counts.filter("has_parent")
    return quality_report(models, MART_CHECKS)


def model_inventory(models: Mapping[str, DataFrame]) -> DataFrame:
    """List each published model with its layer, materialization, and row and column counts."""

    def describe_model(model: str) -> DataFrame:
        layer, materialization = MODEL_CONFIGS[model]
        labels = {"model": model, "layer": layer, "materialization": materialization}
        columns = [lit(value).alias(name) for name, value in labels.items()]
        return table_shape(models[model]).select(*columns, "*")

    return union_all(map(describe_model, models))
