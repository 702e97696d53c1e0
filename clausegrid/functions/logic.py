"""Boolean and CASE WHEN helpers that treat null conditions as false."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clausegrid.functions.text import ColumnOrName


def holds(condition: ColumnOrName) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def first_matching_condition(
    *, otherwise: str | None = None, **conditions: Column
) -> Column:
    """Return the name of the first true condition in argument order, or `otherwise` if none is true."""
    case_expr = F
    for name, condition in conditions.items():
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)
