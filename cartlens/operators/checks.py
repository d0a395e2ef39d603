"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
    when,
)

from cartlens.operators.cleaning import union_all
from cartlens.operators.layout import left_anti_join

Severity = Literal["warn", "error"]
Tables = Mapping[str, DataFrame]

logger = logging.getLogger(__name__)


def is_missing(column: str) -> Column:
    """Return whether `column` is null."""
    return col(column).isNull()


def is_unaccepted(column: str, values: Sequence[Any]) -> Column:
    """Return whether `column` is not in `values`, or null if `column` is null."""
    return ~col(column).isin(list(values))


def is_out_of_order(earlier: str, later: str) -> Column:
    """Return whether `later` is strictly before `earlier`, or null if either is null."""
    return col(later) < col(earlier)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null `key_value` with its number of `occurrences`."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(col(column).alias("key_value"))
        .agg(count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is null."""
    return df.filter(is_missing(column))


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[Any]
) -> DataFrame:
    """Return rows where `column` is not in `values`. Nulls pass."""
    return df.filter(is_unaccepted(column, values))


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return child rows whose foreign key has no match in `parent`. Null foreign keys pass."""
    return check_no_orphans(child.filter(col(column).isNotNull()), column, parent, key)


def check_no_orphans(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return child rows with no match in `parent`, including those with a null foreign key."""
    return left_anti_join(child, parent.select(col(key).alias(column)), column)


def count_references_by_key(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return each non-null foreign key (`key_value`) with its `row_count` and `has_parent` flag.

    A single aggregation reduces both tables to their keys, which avoids skew from hot keys.
    """
    child_keys = child.select(
        col(column).alias("key_value"), lit(False).alias("is_parent")
    )
    is_parent = col("is_parent")
    return (
        child_keys.union(parent.select(key, lit(True)))
        .dropna()
        .groupBy("key_value")
        .agg(
            count_if(~is_parent).alias("row_count"),
            bool_or(is_parent).alias("has_parent"),
        )
        .filter("row_count > 0")
    )


def find_unmatched_keys(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return the `check_relationship` violations, aggregated to a `row_count` per `key_value`."""
    return (
        count_references_by_key(child, column, parent, key)
        .filter("NOT has_parent")
        .drop("has_parent")
    )


def check_time_order(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Return rows where `later` is strictly before `earlier`. Equal or null timestamps pass."""
    return df.filter(is_out_of_order(earlier, later))


def check_not_empty(df: DataFrame) -> DataFrame:
    """Return a single row with `total_rows` = 0 if the table is empty."""
    return df.limit(1).agg(count("*").alias("total_rows")).filter("total_rows = 0")


@dataclass(frozen=True)
class Check:
    """A named data quality rule over a set of tables, with a severity level.

    Each row of `violations` counts as one failure, unless `weight` names a failure count column.
    """

    name: str
    severity: Severity
    violations: Callable[[Tables], DataFrame]
    weight: str | None = None


@dataclass(frozen=True)
class RowCheck:
    """A named row-level rule on one `table`, whose `fails` predicate identifies violations."""

    name: str
    severity: Severity
    table: str
    fails: Callable[[], Column]

    def violations(self, tables: Tables) -> DataFrame:
        """Return the rows that fail the check."""
        return tables[self.table].filter(self.fails())


def quality_report(tables: Tables, checks: Sequence[Check | RowCheck]) -> DataFrame:
    """Return one row per check with its `failures` count and `status` ('pass' or its severity).

    Row checks on the same table share one scan, and a single aggregation counts all failures.
    A failing check does not block the others. A check that cannot run because of a missing table
    or column is reported as an 'error' with a null count.
    """
    initial_counts = []
    failure_dfs = []
    row_check_exprs = defaultdict(list)
    for check in checks:
        check_name = lit(check.name)
        initial_count = lit(0)
        try:
            violations = check.violations(tables)
            if isinstance(check, RowCheck):
                row_check_exprs[check.table].append(when(check.fails(), check_name))
            else:
                failure_dfs.append(
                    violations.select(check_name, check.weight or lit(1))
                )
        except (AnalysisException, KeyError):
            logger.exception("Check %s cannot run", check.name)
            initial_count = lit(None)
        initial_counts.append(struct(check_name, initial_count.cast("long")))
    for table, exprs in row_check_exprs.items():
        failure_dfs.append(
            tables[table].select(explode(array(*exprs)), lit(1)).dropna()
        )

    single_row_df = next(iter(tables.values())).sparkSession.range(1, numPartitions=1)
    failure_dfs.append(single_row_df.select(inline(array(*initial_counts))))
    severity_map = create_map(
        *[lit(value) for c in checks for value in (c.name, c.severity)]
    )
    severity = severity_map[col("check_name")]
    failures = F.sum("failures")
    status = when(failures == 0, "pass").when(failures > 0, severity).otherwise("error")
    return (
        union_all(df.toDF("check_name", "failures") for df in failure_dfs)
        .groupBy("check_name")
        .agg(
            severity.alias("severity"),
            failures.alias("failures"),
            status.alias("status"),
        )
    )


def get_failed_checks(report: DataFrame) -> list[str]:
    """Return the names of checks with status 'error'. Warnings alone never fail a run."""
    return sorted(row.check_name for row in report.filter("status = 'error'").collect())
