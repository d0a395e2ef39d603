"""Incremental refresh of the sales fact table and sales report from changed orders.

`changes` holds one row per changed order in its latest state, with `is_deleted` set for deletes.

Only the fact table's month partitions that contain a changed order, and the adjacent ones, are
read. An index maps orders to months, and a small auxiliary table stored with the report tracks
the weeks in which each category had sales.
"""

from __future__ import annotations

import calendar
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from cartlens.functions.dates import month_end
from cartlens.operators.cleaning import union_all
from cartlens.operators.layout import KeyLayout, salted_join
from cartlens.operators.timeseries import build_date_spine, period_bounds
from cartlens.plans.entities import filter_status
from cartlens.plans.sales.facts import order_line_facts
from cartlens.plans.sales.report import sales_analysis
from cartlens.session import map_concurrently
from cartlens.sources import files
from cartlens.sources.partitions import (
    PartitionedTable,
    collect_distinct_dates,
    build_date_filter,
)
from cartlens.sources.scratch import snapshot

_CATEGORY = "product_category_name"
_WEEK = "week_end_date"
_MONTH = "month_end_date"
_PARTITION_COLUMN = "period_end_date"


def fact_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the sales fact table at `path`, partitioned by purchase month."""
    return PartitionedTable(spark, path, _MONTH, key="order_id")


def report_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the sales report table at `path`, partitioned by period."""
    return PartitionedTable(spark, path, _PARTITION_COLUMN)


def sold_weeks(facts: DataFrame) -> DataFrame:
    """Return the distinct weeks with sales for each category and purchase month."""
    return (
        facts.filter(col(_WEEK).isNotNull()).select(_CATEGORY, _WEEK, _MONTH).distinct()
    )


def sold_weeks_table(report: PartitionedTable) -> PartitionedTable:
    """Return the table of `sold_weeks` that a stored report was computed from."""
    return PartitionedTable(report.spark, f"{report.path}/_sold_weeks/rows", _MONTH)


@dataclass(frozen=True)
class _FactUpdate:
    """The `months` affected by changed orders, and the fact rows to delete, retain and insert."""

    months: set[date | None]
    outdated: DataFrame
    untouched: DataFrame
    fresh: DataFrame

    @classmethod
    def of(
        cls,
        facts: PartitionedTable,
        changes: DataFrame,
        static_sources: Sequence[DataFrame],
    ) -> _FactUpdate:
        """Compute the fact table update for the changed orders.

        Items and payments are filtered to the changed orders first, so a small change set only
        scans these raw tables instead of shuffling them.
        """
        items, payments, *catalog_tables = static_sources
        delivered = filter_status(changes.filter("NOT is_deleted"))
        filtered_sources = map_concurrently(
            facts.spark,
            lambda df: snapshot(salted_join(df, delivered, "order_id", "left_semi")),
            [items, payments],
        )
        new_facts = snapshot(
            order_line_facts(delivered, *filtered_sources, *catalog_tables)
        )
        months = facts.locate(changes, new_facts)
        existing = facts.read().filter(build_date_filter(_MONTH, months))
        order_layout = KeyLayout.measure("order_id", existing)
        splits = (
            order_layout.join(existing, changes, how)
            for how in ("left_semi", "left_anti")
        )
        return cls(months, *splits, new_facts)

    @property
    def rows(self) -> DataFrame:
        """The contents of the affected month partitions after the update."""
        return self.untouched.unionByName(self.fresh)


def refresh_line_facts(
    facts: PartitionedTable, changes: DataFrame, static_sources: Sequence[DataFrame]
) -> None:
    """Refresh the fact table, rewriting only the month partitions with a changed order.

    `static_sources` are the raw items, payments, products and category names.
    """
    update = _FactUpdate.of(facts, changes, static_sources)
    facts.replace(update.months, update.rows)


def _affected_weeks(weeks_before: DataFrame, update: _FactUpdate) -> set[date]:
    """Return weeks with deleted or inserted lines, or that enter or leave a category's date spine."""
    retained_weeks = weeks_before.filter(~build_date_filter(_MONTH, update.months))
    weeks_after = retained_weeks.unionByName(sold_weeks(update.rows))
    spines = [
        build_date_spine(df, [_CATEGORY], _WEEK) for df in (weeks_before, weeks_after)
    ]
    spine_diff = union_all(spines).groupBy(_CATEGORY, _WEEK).count().filter("count = 1")
    affected = (df.select(_WEEK) for df in (update.outdated, update.fresh, spine_diff))
    return collect_distinct_dates(union_all(affected), _WEEK) - {None}


def _month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def restate_weeks(
    report: PartitionedTable, facts: DataFrame, weeks: Collection[date]
) -> None:
    """Recompute the given report weeks and their months from the fact table.

    Only lines in those months are aggregated. Other months contribute only each category's first
    and last week, as placeholder rows so that gap filling covers the category's full date range.
    """
    months = {_month_end(week) for week in weeks}
    # A sales week can overlap the purchase month before or after the one containing its Friday.
    adjacent_months = {month.replace(day=1) - timedelta(days=1) for month in months}
    adjacent_months |= {_month_end(month + timedelta(days=1)) for month in months}
    pruned_facts = facts.filter(build_date_filter(_MONTH, months | adjacent_months))
    weeks_table = sold_weeks_table(report)
    weeks_table.replace(months | adjacent_months, sold_weeks(pruned_facts))
    is_restated = month_end(_WEEK).isin(sorted(months))
    lines = pruned_facts.filter(is_restated)
    boundary_weeks = (
        period_bounds(weeks_table.read(), [_CATEGORY], _WEEK)
        .select(_CATEGORY, explode(array("start_week", "end_week")).alias(_WEEK))
        .filter(~is_restated)
    )
    periods = months | set(weeks)
    report_df = sales_analysis(union_all([lines, boundary_weeks]))
    report.replace(
        periods, report_df.filter(build_date_filter(_PARTITION_COLUMN, periods))
    )


def refresh_sales_report(
    report: PartitionedTable,
    facts: PartitionedTable,
    changes: DataFrame,
    static_sources: Sequence[DataFrame],
) -> None:
    """Refresh the fact table, then overwrite the report weeks and months the changes can affect.

    Refreshing the fact table discards the weeks that changed orders previously belonged to. Stale
    weeks are therefore checkpointed first, and an interrupted refresh resumes from that checkpoint.
    """
    checkpoint_path = f"{report.path}/_stale_weeks.json"

    def restate_stale_weeks() -> None:
        if stale_weeks := files.read_metadata(report.spark, checkpoint_path):
            restate_weeks(
                report, facts.read(), [date.fromisoformat(week) for week in stale_weeks]
            )
            files.write_note(report.spark, checkpoint_path, [])

    restate_stale_weeks()
    update = _FactUpdate.of(facts, changes, static_sources)
    weeks = _affected_weeks(sold_weeks_table(report).read(), update)
    files.write_note(
        report.spark, checkpoint_path, sorted(week.isoformat() for week in weeks)
    )
    facts.replace(update.months, update.rows)
    restate_stale_weeks()
