"""Statement pricing formulas in exact decimal arithmetic. Arguments are column names.

The result is null for null operands or on overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONEY_TYPE = "decimal(15,2)"
# The widest type that can be subtracted from 1 and multiplied by 100 without Spark reducing its scale.
_RATIO_TYPE = "decimal(33,21)"


def price_per_kwh(fee_col: str, kwh_col: str) -> Column:
    """Divide the fee by the contracted kWh, rounding half away from zero to the cent. Return null for zero kWh."""
    return F.try_divide(fee_col, kwh_col).try_cast(_MONEY_TYPE)


def discount_on_tariff(fee_col: str, kwh_col: str, tariff_col: str) -> Column:
    """Compute a plan's percentage discount relative to buying its kWh at the tariff, to two decimal places.

    Uses the exact price rather than the price rounded to cents. The discount is 0 if the plan costs more than
    the tariff or if the tariff is zero.
    """
    price_ratio = f"try_cast(least(try_divide({fee_col}, {kwh_col} * {tariff_col}), 1) AS {_RATIO_TYPE})"
    return F.expr(f"""
        CASE WHEN {tariff_col} = 0 THEN 0.00
             WHEN {tariff_col} IS NOT NULL AND {fee_col} IS NOT NULL AND {kwh_col} <> 0
             THEN try_cast((1 - {price_ratio}) * 100 AS {_MONEY_TYPE})
        END""")


def quota_variance(quota_col: str, received_col: str) -> Column:
    """Compute energy received minus the quota. If none was received, return 0 rather than a shortfall."""
    return F.expr(
        f"IF({received_col} <= 0, 0, try_subtract({received_col}, {quota_col}))"
    )
