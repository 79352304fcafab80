"""Helpers for combining boolean column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array, in input order."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels))
