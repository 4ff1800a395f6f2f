"""Helpers that prevent the optimizer from duplicating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated only once per row in ``withColumn`` or ``select``.

    Predicate pushdown inlines the expressions that a filter depends on. Spark never inlines
    generator output, so a single-row ``explode`` acts as an optimization barrier.
    """
    return F.explode(F.array(expr))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``expr``, evaluating ``expr`` once even if ``func`` uses it in a loop."""
    return F.transform(F.array(expr), lambda x: func(x))[0]
