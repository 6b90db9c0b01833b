"""Aggregate energy by calendar month for installations, subscribers, generating units and plants.

Readings are aggregated first, which reduces a collective installation to one row per month. The row count per
installation, subscriber or unit is then bounded by the number of months, so windows over those keys are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.columns import (
    FEE,
    KWH,
    READING_INSTALLATION,
    RECEIVED_KWH,
    GENERATING_UNIT,
)
from sunledger.functions.periods import month_start
from sunledger.functions.pricing import quota_variance
from sunledger.functions.texts import whole_kwh
from sunledger.functions.totals import overflow_safe_sum
from sunledger.operators.cleaning import key_installations, normalize_readings
from sunledger.operators.enrich import (
    attach_partner,
    attach_plan,
    attach_plants,
    join_summaries,
)
from sunledger.operators.history import resolve_plan_terms
from sunledger.operators.skew import salted_join, aggregate_skewed
from sunledger.operators.statement import join_plan_history
from sunledger.sources.tables import Tables

INSTALLATION_MONTH_KEY = ["instalacao", "month_start"]
PLANT_MONTH_KEY = ["id_tbl_usina", "month_start"]
VARIANCE_TABLES = ("beneficiaries", "readings", "plans", "plan_history")


def with_installation_month(readings: DataFrame) -> DataFrame:
    """Add `instalacao` and `month_start` to readings or corrections."""
    return readings.withColumns(
        {
            "instalacao": F.col(READING_INSTALLATION),
            "month_start": month_start("mes_ano"),
        }
    )


def normalize_valid_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a null installation or month and normalize the rest."""
    valid_readings = readings.where(
        f"{READING_INSTALLATION} IS NOT NULL AND mes_ano IS NOT NULL"
    )
    return normalize_readings(with_installation_month(valid_readings))


def installation_month_energy(readings: DataFrame) -> DataFrame:
    """Count the parseable readings and sum their off-peak, peak and total kWh per installation and month.

    A sum that overflows 64 bits is null.
    """
    # Skip unparseable readings inside the aggregates, since filtering first would parse every string twice.
    return aggregate_skewed(
        normalize_valid_readings(readings),
        INSTALLATION_MONTH_KEY,
        F.expr(f"count({RECEIVED_KWH}) AS reading_count"),
        overflow_safe_sum(f"IF({RECEIVED_KWH} IS NULL, NULL, fora_ponta_int)").alias(
            "off_peak_kwh"
        ),
        overflow_safe_sum(f"IF({RECEIVED_KWH} IS NULL, NULL, ponta_int)").alias(
            "peak_kwh"
        ),
        overflow_safe_sum(RECEIVED_KWH).alias("total_kwh"),
    ).where("reading_count > 0")


def monthly_totals(readings: DataFrame) -> DataFrame:
    """Return only `total_kwh` per installation and month. Like unparseable values, 64-bit overflows are dropped."""
    totals = aggregate_skewed(
        normalize_valid_readings(readings),
        INSTALLATION_MONTH_KEY,
        overflow_safe_sum(RECEIVED_KWH).alias("total_kwh"),
    )
    return totals.where("total_kwh IS NOT NULL")


def build_contracts(tables: Tables) -> DataFrame:
    """Return one row per subscriber with a current plan, including their installation and the plan's history."""
    return attach_plan(
        key_installations(tables.beneficiaries), join_plan_history(tables)
    )


def subscriber_months(
    contracts: DataFrame, monthly_energy: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compare the energy received with that month's plan terms, returning one row per subscriber and month.

    `contracts` comes from `build_contracts` and `monthly_energy` from `monthly_totals`. `extra_cols` lists additional
    subscriber columns to pass through, which is cheaper than joining them back afterwards.
    """
    monthly_df = resolve_plan_terms(
        join_summaries(contracts, monthly_energy), "month_start"
    )
    return monthly_df.withColumn(
        "variance_kwh", quota_variance(KWH, "total_kwh")
    ).selectExpr(
        "id_beneficiario",
        "month_start",
        "total_kwh AS received_kwh",
        f"{KWH} AS contracted_kwh",
        f"{FEE} AS fee",
        "variance_kwh",
        *extra_cols,
    )


def subscriber_month_variance(tables: Tables) -> DataFrame:
    """Compute `subscriber_months` for all subscribers and readings."""
    return subscriber_months(build_contracts(tables), monthly_totals(tables.readings))


def partner_months(tables: Tables) -> DataFrame:
    """Compute `subscriber_months` for subscribers of existing partners, adding `id_parceiros` and the year `ano`."""
    partner_contracts = attach_partner(build_contracts(tables), tables.partners)
    return subscriber_months(
        partner_contracts,
        monthly_totals(tables.readings),
        "id_parceiros",
        "year(month_start) AS ano",
    )


def unit_month_generation(generation: DataFrame) -> DataFrame:
    """Compute `generated_kwh` per generating unit and month, ignoring incomplete or unparseable rows."""
    return (
        generation.where(
            f"{GENERATING_UNIT} IS NOT NULL AND mes_ano IS NOT NULL AND fora_ponta_kwh IS NOT NULL"
        )
        .groupBy(GENERATING_UNIT, month_start("mes_ano").alias("month_start"))
        .agg(F.sum(whole_kwh("fora_ponta_kwh")).alias("generated_kwh"))
        .where("generated_kwh IS NOT NULL")
    )


def plant_month_generation(plants: DataFrame, generation: DataFrame) -> DataFrame:
    """Join each plant to its unit's monthly `generated_kwh`. Plants that share a unit each get the full amount."""
    return salted_join(plants, unit_month_generation(generation), GENERATING_UNIT)


def plant_installations(tables: Tables) -> DataFrame:
    """Return the distinct installations of each plant's subscribers."""
    subscriber_plants = attach_plants(
        key_installations(tables.beneficiaries), tables.plant_links, tables.plants
    )
    return subscriber_plants.select("id_tbl_usina", "instalacao").distinct()


def plant_month_balance(
    plants: DataFrame,
    installations: DataFrame,
    generation: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Compute `generated_kwh` (null if unknown), `credited_kwh` and the credited installation count per plant and month.

    The `installations` argument comes from `plant_installations`.
    """
    generated_df = plant_month_generation(plants, generation).select(
        *PLANT_MONTH_KEY, "generated_kwh"
    )
    credited_df = join_summaries(installations, monthly_totals(readings)).select(
        *PLANT_MONTH_KEY, "total_kwh"
    )
    return (
        generated_df.unionByName(credited_df, allowMissingColumns=True)
        .groupBy(*PLANT_MONTH_KEY)
        .agg(
            F.expr("sum(generated_kwh) AS generated_kwh"),
            F.expr("coalesce(sum(total_kwh), 0) AS credited_kwh"),
            F.expr("count(total_kwh) AS installations"),
        )
    )
