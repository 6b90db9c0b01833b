"""Integer aggregations over SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_WORD_BASE = 1 << 32


def overflow_safe_sum(expr: str) -> Column:
    """Sum bigints independently of row order. Return null if there are no values or the final total overflows.

    The high and low 32-bit halves are summed separately, which is much faster than summing decimals.
    """
    high = f"sum(({expr}) DIV {_HALF_WORD_BASE})"
    low = f"sum(({expr}) % {_HALF_WORD_BASE})"
    return F.expr(
        f"IF({high} = 0, {low}, try_cast(CAST({high} AS decimal(20,0)) * {_HALF_WORD_BASE} + {low} AS bigint))"
    )
