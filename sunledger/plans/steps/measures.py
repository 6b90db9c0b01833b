"""Statement measures as standalone jobs."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.columns import (
    FEE,
    KWH,
    PLAN_ID,
    READING_INSTALLATION,
    RECEIVED_KWH,
    VARIANCE,
)
from sunledger.operators import measures
from sunledger.operators.cleaning import key_installations, normalize_readings
from sunledger.operators.enrich import attach_plan, attach_quota, join_readings
from sunledger.sources.tables import Source, load_table, load_tables


def unit_price(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the price per kWh for each current plan."""
    return measures.with_unit_price(load_table(spark, "plans", source)).select(
        PLAN_ID, KWH, FEE, "valor_kwh"
    )


def received_energy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the credited energy (off-peak plus peak) for each reading, or null if it is unparseable."""
    return normalize_readings(load_table(spark, "readings", source)).select(
        READING_INSTALLATION, "mes_ano", RECEIVED_KWH
    )


def contract_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the variance between each subscriber's readings and their current plan's contracted kWh."""
    tables = load_tables(spark, source, "beneficiaries", "readings", "plans")
    subscribers = attach_plan(key_installations(tables.beneficiaries), tables.plans)
    variance_df = measures.with_contract_variance(
        join_readings(subscribers, normalize_readings(tables.readings))
    )
    return variance_df.select("id_beneficiario", "mes_ano", KWH, RECEIVED_KWH, VARIANCE)


def variance_with_overrides(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each reading's variance from the subscriber's quota: the override if set, otherwise the plan's kWh."""
    tables = load_tables(
        spark, source, "beneficiaries", "readings", "plans", "quota_overrides"
    )
    subscriber_plans = attach_plan(
        key_installations(tables.beneficiaries), tables.plans
    )
    subscribers = attach_quota(subscriber_plans, tables.quota_overrides)
    variance_df = measures.with_override_variance(
        join_readings(subscribers, normalize_readings(tables.readings))
    )
    return variance_df.select(
        "id_beneficiario", "mes_ano", KWH, "quota_kwh", RECEIVED_KWH, VARIANCE
    )
