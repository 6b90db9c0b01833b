"""Statement joins as standalone jobs, for diagnosing dropped rows and join fan-out."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.columns import KWH_TEXT_COLUMNS, PLAN_ID, TARIFF, PLAN_TERMS
from sunledger.operators import enrich
from sunledger.operators.cleaning import key_installations
from sunledger.operators.history import resolve_plan_terms
from sunledger.operators.monthly import VARIANCE_TABLES, build_contracts
from sunledger.sources.tables import Source, load_tables


def match_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Join raw readings to subscribers on installation, returning one row per reading and subscriber."""
    tables = load_tables(spark, source, "beneficiaries", "readings")
    joined_df = enrich.join_readings(
        key_installations(tables.beneficiaries), tables.readings
    )
    return joined_df.select(
        "id_beneficiario",
        "instalacao",
        "cpf_cnpj_beneficiario",
        "mes_ano",
        *KWH_TEXT_COLUMNS
    )


def attach_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Join subscribers to their current plan terms, dropping those without a plan."""
    tables = load_tables(spark, source, "beneficiaries", "plans")
    return enrich.attach_plan(tables.beneficiaries, tables.plans).select(
        "id_beneficiario", PLAN_ID, *PLAN_TERMS
    )


def attach_month_history(spark: SparkSession, source: Source) -> DataFrame:
    """Add each month's plan terms to subscriber readings and flag whether that month has a plan history record."""
    tables = load_tables(spark, source, *VARIANCE_TABLES)
    joined_df = resolve_plan_terms(
        enrich.join_readings(build_contracts(tables), tables.readings)
    )
    return joined_df.select(
        "id_beneficiario", "mes_ano", PLAN_ID, "has_history", *PLAN_TERMS
    )


def attach_plants(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join subscribers to plants through the link table, preserving duplicate links."""
    tables = load_tables(spark, source, "beneficiaries", "plant_links", "plants")
    joined_df = enrich.attach_plants(
        tables.beneficiaries, tables.plant_links, tables.plants
    )
    return joined_df.select(
        "id_beneficiario", "id_tbl_usina", "nome_usina", "id_concessionaria"
    )


def attach_partner(spark: SparkSession, source: Source) -> DataFrame:
    """Add the partner name to each subscriber, dropping those without a matching partner."""
    tables = load_tables(spark, source, "beneficiaries", "partners")
    joined_df = enrich.attach_partner(tables.beneficiaries, tables.partners)
    return joined_df.select("id_beneficiario", "id_parceiros", "parceiro")


def attach_tariff(spark: SparkSession, source: Source) -> DataFrame:
    """Join subscriber readings to the semester tariff of each linked plant's utility."""
    tables = load_tables(
        spark, source, "beneficiaries", "readings", "plant_links", "plants", "tariffs"
    )
    subscriber_plants = enrich.attach_plants(
        key_installations(tables.beneficiaries), tables.plant_links, tables.plants
    )
    joined_df = enrich.attach_tariff(
        enrich.join_readings(subscriber_plants, tables.readings), tables.tariffs
    )
    return joined_df.select(
        "id_beneficiario", "id_tbl_usina", "id_concessionaria", "mes_ano", TARIFF
    )
