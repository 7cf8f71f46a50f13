"""Row predicates that support pushdown, and an optimization barrier to prevent it."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns), lit(True))


def has_event_type(*event_types: str) -> Column:
    """Check whether `event_type` exactly matches one of the given types."""
    return col("event_type").isin(*event_types)


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, however often it is used downstream.

    Spark inlines a column's expression into every filter on that column, which repeats expensive
    work such as parsing. Generator output is not inlined.
    """
    return explode(array(expr))
