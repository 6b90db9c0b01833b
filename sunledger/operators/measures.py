"""Statement measures derived from each row's plan terms, tariff and energy."""

from pyspark.sql import DataFrame

from sunledger.columns import APPLIED_DISCOUNT, FEE, KWH, RECEIVED_KWH, TARIFF, VARIANCE
from sunledger.functions.pricing import (
    discount_on_tariff,
    price_per_kwh,
    quota_variance,
)


def with_unit_price(df: DataFrame) -> DataFrame:
    """Add `valor_kwh`, the fee per contracted kWh."""
    return df.withColumn("valor_kwh", price_per_kwh(FEE, KWH))


def with_applied_discount(df: DataFrame) -> DataFrame:
    """Add the effective discount of the plan terms relative to the tariff."""
    return df.withColumn(APPLIED_DISCOUNT, discount_on_tariff(FEE, KWH, TARIFF))


def with_contract_variance(df: DataFrame, quota_col: str = KWH) -> DataFrame:
    """Add the energy received in excess of `quota_col`, which defaults to the contracted kWh."""
    return df.withColumn(VARIANCE, quota_variance(quota_col, RECEIVED_KWH))


def with_override_variance(df: DataFrame) -> DataFrame:
    """Add the variance against the subscriber's quota from `attach_quota`. Overrides do not affect prices."""
    return with_contract_variance(df, "quota_kwh")
