"""Validation rules, defined once and used both to filter rows and to report rejection reasons."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A SQL condition that valid rows must satisfy; a null result counts as a failure."""

    reason: str
    condition: str


def require_present(column: str, reason: str | None = None) -> tuple[Rule, ...]:
    """Return a rule requiring ``column`` to be non-null."""
    return (Rule(reason or f"null_{column}", f"`{column}` IS NOT NULL"),)


def require_positive(column: str) -> tuple[Rule, ...]:
    """Return rules requiring ``column`` to be non-null and greater than zero."""
    return (*require_present(column), Rule(f"non_positive_{column}", f"`{column}` > 0"))


def is_valid(rules: Sequence[Rule]) -> Column:
    """Return whether a row satisfies every rule."""
    return F.expr(" AND ".join(f"({rule.condition})" for rule in rules))


def get_rejected_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the invalid rows, with the first failed rule's reason in ``reject_reason``."""
    reasons = (
        F.when(F.expr(f"({rule.condition}) IS NOT TRUE"), rule.reason) for rule in rules
    )
    annotated = df.withColumn("reject_reason", F.coalesce(*reasons))
    return annotated.where(F.isnotnull("reject_reason"))
