"""Change detection between two versions of the same member."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def values_differ(old: Column, new: Column, null_safe: bool = True) -> Column:
    """True when two values differ.

    Null-safe (the default) treats NULL as equal to NULL and different from
    any value.  ``null_safe=False`` keeps the plain ``!=`` of SQL, which is
    only true when both sides are non-NULL and unequal, so a change to or
    from NULL goes unnoticed.
    """
    if null_safe:
        return ~old.eqNullSafe(new)
    return F.coalesce(old != new, F.lit(False))


def changed(old_prefix: str, new_prefix: str, cols: Sequence[str], null_safe: bool = True) -> Column:
    """True when any tracked column differs between ``old_prefix.c`` and ``new_prefix.c``."""
    tests = [values_differ(F.col(f"{old_prefix}.{c}"), F.col(f"{new_prefix}.{c}"), null_safe) for c in cols]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def changed_columns(old_prefix: str, new_prefix: str, cols: Sequence[str]) -> Column:
    """The names of the tracked columns that differ (null-safe), in the given order."""
    flagged = [
        F.when(values_differ(F.col(f"{old_prefix}.{c}"), F.col(f"{new_prefix}.{c}")), F.lit(c))
        for c in cols
    ]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())
