"""Named data quality rules that drive validation, quarantine and quality reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, expr, lit, when


@dataclass(frozen=True)
class Rule:
    """A rule with one SQL condition per checked column. Conditions that evaluate to null fail."""

    name: str
    reason: str
    conditions: Mapping[str, str]

    @property
    def sql(self) -> str:
        """All conditions combined into one SQL predicate."""
        return " AND ".join(f"({condition})" for condition in self.conditions.values())

    def holds(self) -> Column:
        """Return a non-null boolean column indicating whether the row is valid."""
        return _is_true(self.sql)

    def failed_columns(self) -> Column:
        """Return an array of the column names that fail validation for the row."""
        failures = [when(~_is_true(sql), name) for name, sql in self.conditions.items()]
        return array_compact(array(*failures))

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the valid rows."""
        return df.filter(self.sql)

    def rejects(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that `keep` filters out, with a `reject_reason` column."""
        return df.filter(~self.holds()).withColumn("reject_reason", lit(self.reason))

    def waive(self, column: str) -> "Rule":
        """Return a copy of the rule without the condition on `column`."""
        remaining = {
            name: sql for name, sql in self.conditions.items() if name != column
        }
        return replace(self, conditions=remaining)


def not_null(*columns: str) -> dict[str, str]:
    """Build a not-null condition for each column."""
    return {name: f"{name} IS NOT NULL" for name in columns}


def one_of(column: str, allowed_values: Sequence[str]) -> dict[str, str]:
    """Build a condition that restricts `column` to the allowed values."""
    return {column: f"{column} IN ({', '.join(map(repr, allowed_values))})"}


def exempt_when(exemption: str, conditions: Mapping[str, str]) -> dict[str, str]:
    """Wrap the conditions so that rows matching the `exemption` predicate always pass."""
    return {name: f"{exemption} OR ({sql})" for name, sql in conditions.items()}


def _is_true(sql: str) -> Column:
    return expr(f"({sql}) IS TRUE")
