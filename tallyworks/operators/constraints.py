"""Table constraints checked by counting violations, since file-based tables cannot enforce them like a database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from tallyworks.session import task_size_conf, tuned
from tallyworks.workspace import materialize

# Keep tasks small: nearly all keys are distinct, and each task holds every key it counts in memory.
_COUNT_TASK_CONF = task_size_conf(read="8m", shuffled="8m")


@dataclass(frozen=True)
class NotNull:
    """Require non-null values. Each row with a null in ``column`` is one violation."""

    column: str
    name: ClassVar[str] = "not_null"

    def broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class MaxLength:
    """Limit string length. Each row whose value exceeds ``limit`` code points is one violation."""

    column: str
    limit: int
    name: ClassVar[str] = "max_length"

    def broken(self) -> Column:
        return length(self.column) > self.limit


@dataclass(frozen=True)
class FitsType:
    """Broken by each row whose value cannot be stored as ``data_type``, such as ``decimal(10,2)``."""

    column: str
    data_type: str
    name: ClassVar[str] = "fits_type"

    def broken(self) -> Column:
        value = col(self.column)
        return value.isNotNull() & value.try_cast(self.data_type).isNull()


@dataclass(frozen=True)
class Unique:
    """Require unique keys. Each duplicated key value is one violation; keys containing a null are ignored."""

    columns: Sequence[str]
    name: ClassVar[str] = "unique"

    @property
    def column(self) -> str:
        return ",".join(self.columns)


Rule = NotNull | MaxLength | FitsType | Unique


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a constraint."""


def _build_rule_result(rule: Rule, violations: Column) -> Column:
    return struct(
        lit(rule.column).alias("column_name"),
        lit(rule.name).alias("rule"),
        violations.alias("violations"),
    )


def check_constraints(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its violation count. All row-level rules share a single scan."""
    reports = [
        rows.dropna(subset=list(rule.columns))
        .groupBy(*rule.columns)
        .agg(count("*").alias("_copies"))
        .agg(
            array(_build_rule_result(rule, count_if(col("_copies") > 1))).alias(
                "findings"
            )
        )
        for rule in rules
        if isinstance(rule, Unique)
    ]
    row_checks = [
        _build_rule_result(rule, count_if(rule.broken()))
        for rule in rules
        if not isinstance(rule, Unique)
    ]
    if row_checks:
        reports.append(rows.agg(array(*row_checks).alias("findings")))
    if not reports:
        raise ValueError("there is no rule to check")
    return reduce(DataFrame.unionByName, reports).select(inline("findings"))


def check_tables(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Run ``check_constraints`` on several tables, labelled by ``table_name``. Evaluates eagerly, in small tasks."""
    reports = [
        check_constraints(tables[name], table_rules).select(
            lit(name).alias("table_name"), "*"
        )
        for name, table_rules in rules.items()
    ]
    report_df = reduce(DataFrame.unionByName, reports)
    with tuned(report_df.sparkSession, _COUNT_TASK_CONF):
        return materialize(report_df)


def enforce(rows: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise ``ConstraintError`` if any rule is violated."""
    with tuned(rows.sparkSession, _COUNT_TASK_CONF):
        failures = check_constraints(rows, rules).filter("violations > 0").collect()
    if failures:
        raise ConstraintError(
            "; ".join(
                f"{row.rule}({row.column_name}): {row.violations}" for row in failures
            )
        )
