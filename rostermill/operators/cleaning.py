"""Rule-based cleaning: flag missing and out-of-range values, then repair them.

Cleaning follows the fit/transform pattern. ``Cleaner.fit`` reads only the imputed columns and
returns summary statistics. ``Cleaner.apply`` is a projection with those statistics as literals,
so it needs no shuffle and also works on streaming DataFrames.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rostermill.core.parallel import map_concurrently
from rostermill.core.scratch import materialize
from rostermill.functions.dates import to_date
from rostermill.functions.numbers import (
    INT32_MAX,
    INT32_MIN,
    nan_to_null,
    is_out_of_range,
    to_number,
)
from rostermill.functions.text import normalize_title
from rostermill.operators.columns import quoted, require_columns, union_all
from rostermill.operators.imputation import NothingToImputeFrom, group_modes, mode
from rostermill.operators.joins import join_null_safe
from rostermill.operators.quantiles import (
    exact_quantiles,
    group_distribution,
    median_of_distribution,
)

ISSUE_PREFIX = "issue_"
ANY_ISSUE = "has_any_issue"


class Impute(Enum):
    """The statistic of a column's valid values used to impute missing or invalid ones."""

    MEDIAN = "median"
    MODE = "mode"


class FittedStats(NamedTuple):
    """A column's fill value and, for median imputation, the range of its valid values."""

    fill: object
    low: float | None = None
    high: float | None = None


@dataclass(frozen=True, kw_only=True)
class Rule:
    """A cleaning rule for one column. Without ``impute`` or ``fill``, it only flags issues.

    Attributes:
        low, high: the inclusive valid range; values outside it set ``issue_invalid_<column>``.
        flag_missing: whether nulls set ``issue_missing_<column>``. This checks the raw value,
            so unparseable text is repaired without being flagged.
        fill: the fallback value when there is no imputation strategy or no data to impute from.
    """

    column: str
    low: object = None
    high: object = None
    flag_missing: bool = True
    impute: Impute | None = None
    fill: object = None

    def __post_init__(self):
        if self.impute is Impute.MEDIAN and not isinstance(self, NumberRule):
            raise ValueError(
                f"Only numbers have a median, but {self.column} asks for one"
            )

    @property
    def has_range(self) -> bool:
        """Whether the rule has a lower or upper bound."""
        return self.low is not None or self.high is not None

    def parse(self, value: Column, data_type: DataType) -> Column:
        """Convert the raw value to the rule's type, returning null if it cannot be parsed."""
        return value

    def finish(self, value: Column) -> Column:
        """Convert a repaired value to its output type and format."""
        return value

    def is_invalid(self, parsed: Column) -> Column:
        """Return whether the parsed value is non-null and out of range."""
        return is_out_of_range(parsed, self.low, self.high)

    def usable(self, parsed: Column) -> Column:
        """Return the parsed value if it is in range, otherwise null."""
        return F.when(~self.is_invalid(parsed), parsed) if self.has_range else parsed

    def repair(self, parsed: Column, imputed: Column | None = None) -> Column:
        """Return the cleaned value, using the imputed statistic if the rule has one."""
        if self.impute is None and self.fill is None:
            return self.finish(parsed)
        return self.finish(
            F.coalesce(self.usable(parsed), F.lit(imputed), F.lit(self.fill))
        )


@dataclass(frozen=True, kw_only=True)
class TextRule(Rule):
    """Casts a column of any type to string; ``title_case`` also trims and title-cases it."""

    title_case: bool = False

    def parse(self, value: Column, data_type: DataType) -> Column:
        return nan_to_null(value, data_type).cast("string")

    def finish(self, value: Column) -> Column:
        return normalize_title(value) if self.title_case else value


@dataclass(frozen=True, kw_only=True)
class NumberRule(Rule):
    """Parses numbers. The valid range defaults to that of a 32-bit integer.

    Attributes:
        whole: whether to truncate the cleaned values to integers.
    """

    low: float = INT32_MIN
    high: float = INT32_MAX
    whole: bool = True

    def parse(self, value: Column, data_type: DataType) -> Column:
        return to_number(value, data_type)

    def finish(self, value: Column) -> Column:
        int_type = "int" if INT32_MIN <= self.low <= self.high <= INT32_MAX else "long"
        return value.try_cast(int_type if self.whole else "double")


@dataclass(frozen=True, kw_only=True)
class DateRule(Rule):
    """Parses dates."""

    def parse(self, value: Column, data_type: DataType) -> Column:
        return to_date(value, data_type)


def issue_columns(df: DataFrame) -> list[str]:
    """Return the names of all issue flag columns, identified by their prefix."""
    return [name for name in df.columns if name.startswith(ISSUE_PREFIX)]


def flag_any_issue(df: DataFrame) -> DataFrame:
    """Set ``has_any_issue`` from all ``issue_`` columns, including upstream ones; null is false."""
    flags = [F.col(quoted(name)).try_cast("boolean") for name in issue_columns(df)]
    no_issue = F.lit(False)
    return df.withColumn(
        ANY_ISSUE, F.coalesce(reduce(operator.or_, flags, no_issue), no_issue)
    )


class Cleaner:
    """Applies cleaning rules to a DataFrame, preserving all rows and columns."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = {rule.column: rule for rule in rules}
        if len(self.rules) < len(rules):
            raise ValueError("A column can have only one rule")

    def only(self, *columns: str) -> "Cleaner":
        """Return a cleaner for a subset of the columns, to avoid fitting the others."""
        return Cleaner([self.rules[name] for name in columns])

    def parse(self, df: DataFrame) -> DataFrame:
        """Convert each rule's column to its target type; unparseable values become null."""
        return df.withColumns(self._parsed(df))

    def keep_usable(self, df: DataFrame) -> DataFrame:
        """Parse the columns and replace out-of-range values with null."""
        valid_values = {
            name: rule.usable(F.col(name)) for name, rule in self.rules.items()
        }
        return self.parse(df).withColumns(valid_values)

    def flag(self, df: DataFrame) -> DataFrame:
        """Parse the columns and add non-null issue flags in rule order, then ``has_any_issue``."""
        parsed = self._parsed(df)
        flags, invalid_flags = {}, {}
        for name, rule in self.rules.items():
            if rule.flag_missing:
                raw_value = nan_to_null(F.col(name), df.schema[name].dataType)
                flags[f"{ISSUE_PREFIX}missing_{name}"] = raw_value.isNull()
            if rule.has_range:
                # Placeholder to preserve column order. The flag is computed after parsing.
                flags[f"{ISSUE_PREFIX}invalid_{name}"] = F.lit(False)
                invalid_flags[f"{ISSUE_PREFIX}invalid_{name}"] = rule.is_invalid(
                    F.col(name)
                )
        return flag_any_issue(df.withColumns(parsed | flags).withColumns(invalid_flags))

    def fit(self, df: DataFrame) -> dict[str, FittedStats]:
        """Compute the imputation statistics for the rules.

        Raises:
            NothingToImputeFrom: if ``df`` is not empty, but an imputed column has no valid values
                and its rule has no ``fill``.
        """
        require_columns(df, self.rules, "the cleaning rules")
        rules = [rule for rule in self.rules.values() if rule.impute]
        fitted = map_concurrently(df.sparkSession, partial(_fit, df), rules)
        return {rule.column: stats for rule, stats in zip(rules, fitted)}

    def apply(self, df: DataFrame, fitted: Mapping[str, FittedStats]) -> DataFrame:
        """Flag and repair ``df`` using statistics that may have been fitted on other data.

        Missing or invalid values end up null if there is no fitted statistic and no ``fill``.
        """
        return self._repair(
            self.flag(df), {name: F.lit(f.fill) for name, f in fitted.items()}
        )

    def clean(self, df: DataFrame) -> DataFrame:
        """Fit on ``df``, then flag and repair it."""
        return self.apply(df, self.fit(df))

    def fit_groups(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Compute and materialize per-group imputation statistics as ``fill_<column>``."""
        rules = [rule for rule in self.rules.values() if rule.impute]
        fill_aggs = [
            F.max(f"fill_{rule.column}").alias(f"fill_{rule.column}") for rule in rules
        ]
        rule_stats = union_all(_fit_groups(df, rule, group_cols) for rule in rules)
        return materialize(rule_stats.groupBy(*group_cols).agg(*fill_aggs))

    def apply_groups(
        self, df: DataFrame, fitted: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Flag and repair ``df`` per group; nulls remain if there is no statistic or ``fill``."""
        fill_cols = {
            name: f"fill_{name}" for name, rule in self.rules.items() if rule.impute
        }
        flagged = join_null_safe(self.flag(df), fitted, group_cols)
        repaired = self._repair(
            flagged, {name: F.col(fill) for name, fill in fill_cols.items()}
        )
        return repaired.drop(*fill_cols.values())

    def _parsed(self, df: DataFrame) -> dict[str, Column]:
        require_columns(df, self.rules, "the cleaning rules")
        return {
            name: rule.parse(F.col(name), df.schema[name].dataType)
            for name, rule in self.rules.items()
        }

    def _repair(self, flagged: DataFrame, imputed: Mapping[str, Column]) -> DataFrame:
        return flagged.withColumns(
            {
                name: rule.repair(F.col(name), imputed.get(name))
                for name, rule in self.rules.items()
            }
        )


def _fit(df: DataFrame, rule: Rule) -> FittedStats:
    valid_df = Cleaner([rule]).keep_usable(df)
    if rule.impute is Impute.MEDIAN:
        fitted = FittedStats(
            *exact_quantiles(valid_df, [rule.column], [0.5, 0, 1])[rule.column]
        )
    else:
        fitted = FittedStats(mode(valid_df, rule.column))
    if fitted.fill is None and rule.fill is None and not df.isEmpty():
        raise NothingToImputeFrom(rule.column)
    return fitted


def _fit_groups(df: DataFrame, rule: Rule, group_cols: Sequence[str]) -> DataFrame:
    valid_df = Cleaner([rule]).keep_usable(df)
    fill_col = f"fill_{rule.column}"
    if rule.impute is Impute.MODE:
        return group_modes(valid_df, rule.column, group_cols, fill_col)
    domain_size = rule.high - rule.low + 1 if rule.whole else math.inf
    distribution = group_distribution(
        valid_df, rule.column, group_cols, domain_size, whole_units=rule.whole
    )
    return distribution.groupBy(*group_cols).agg(
        rule.finish(median_of_distribution()).alias(fill_col)
    )
