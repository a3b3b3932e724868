"""Let bindings for intermediate values in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
