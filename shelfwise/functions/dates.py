"""Week labels. Weeks run Monday to Sunday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONDAY = "monday"
PRIOR_SUNDAY = "prior_sunday"


def week_monday(day: Column) -> Column:
    """Monday on or before ``day`` (null stays null)."""
    return F.trunc(day, "week")


def week_prior_sunday(day: Column) -> Column:
    """Sunday just before the Monday-to-Sunday week holding ``day``."""
    return F.date_sub(F.trunc(day, "week"), 1)


def week_label(day: Column, label: str = MONDAY) -> Column:
    if label == MONDAY:
        return week_monday(day)
    if label == PRIOR_SUNDAY:
        return week_prior_sunday(day)
    raise ValueError(f"unknown week label {label!r}")


def mondays_between(first: Column, last: Column) -> Column:
    """Number of Mondays from Monday ``first`` to Monday ``last`` inclusive."""
    return (F.datediff(last, first) / 7).cast("bigint") + 1
