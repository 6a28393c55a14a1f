"""Aggregate expressions shared by the funnel, bronze and health jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(condition: Column) -> Column:
    """Rows for which ``condition`` is true (false and null are not counted).

    Written as ``count(CASE WHEN ... THEN 1 END)`` rather than ``count_if``:
    the latter is rewritten with a generated common-subexpression alias whose
    name differs between two copies of the same plan, which stops Spark from
    reusing an identical exchange when one aggregate feeds two branches.
    """
    return F.count(F.when(condition, F.lit(1)))
