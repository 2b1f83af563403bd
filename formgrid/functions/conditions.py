"""Row-level checks and helpers for labelling the checks that a row matches."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any column is null. The negation is pushed down to the scan as not-null filters."""
    return reduce(or_, (F.isnull(name) for name in columns))


def null_checks(columns: Iterable[str]) -> dict[str, Column]:
    """Build a null check for each column, keyed by column name."""
    return {name: F.isnull(name) for name in columns}


def first_matching_label(checks: Mapping[str, Column]) -> Column:
    """Return the label of the first matching check, or null if none match."""
    return F.coalesce(*(F.when(check, label) for label, check in checks.items()))


def all_matching_labels(checks: Mapping[str, Column]) -> Column:
    """Return the labels of all matching checks, in order."""
    return F.array_compact(
        F.array(*(F.when(check, label) for label, check in checks.items()))
    )
