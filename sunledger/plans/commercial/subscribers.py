"""Subscriber directory, savings and retention reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.columns import KWH
from sunledger.functions.periods import month_number, semester_no
from sunledger.functions.texts import PERSON_TAX_ID_DIGITS, tax_id
from sunledger.operators.cleaning import key_installations
from sunledger.operators.enrich import (
    attach_partner,
    attach_plan,
    attach_quota,
    linked_plants,
    semester_prices,
)
from sunledger.operators.monthly import (
    VARIANCE_TABLES,
    build_contracts,
    monthly_totals,
    subscriber_month_variance,
    subscriber_months,
)
from sunledger.operators.skew import lookup_join
from sunledger.sources.tables import Source, load_tables
from sunledger.sources.workspace import stage


def subscriber_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per subscriber with installation, partner, quota and plants, even if any are missing."""
    table_names = (
        "beneficiaries",
        "plans",
        "partners",
        "plant_links",
        "plants",
        "quota_overrides",
    )
    tables = load_tables(spark, source, *table_names)
    plants_by_subscriber = (
        linked_plants(tables.plant_links, tables.plants)
        .groupBy("id_beneficiario")
        .agg(
            F.expr("sort_array(collect_set(id_tbl_usina)) AS plant_ids"),
            F.expr("sort_array(collect_set(id_concessionaria)) AS utility_ids"),
        )
    )
    subscribers = attach_plan(
        key_installations(tables.beneficiaries), tables.plans, "left"
    )
    subscribers = attach_partner(
        attach_quota(subscribers, tables.quota_overrides), tables.partners, "left"
    )
    return subscribers.join(plants_by_subscriber, "id_beneficiario", "left").selectExpr(
        "id_beneficiario",
        "instalacao",
        "parceiro",
        f"{KWH} AS plan_kwh",
        "quota_kwh",
        "coalesce(plant_ids, array()) AS plant_ids",
        "coalesce(utility_ids, array()) AS utility_ids",
    )


def subscriber_savings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute annual savings per subscriber: energy valued at their lowest utility tariff, minus fees."""
    tables = load_tables(
        spark, source, *VARIANCE_TABLES, "plant_links", "plants", "tariffs"
    )
    semester_keys = ["id_beneficiario", "ano", "semester_no"]
    links = linked_plants(tables.plant_links, tables.plants)
    min_prices = (
        lookup_join(links, semester_prices(tables.tariffs), "id_concessionaria")
        .groupBy(*semester_keys)
        .agg(F.expr("min(price) AS price"))
    )
    billed_totals = (
        subscriber_month_variance(tables)
        .where("fee IS NOT NULL")
        .withColumns(
            {"ano": F.year("month_start"), "semester_no": semester_no("month_start")}
        )
        .groupBy(*semester_keys)
        .agg(
            F.expr("count(*) AS months"),
            F.expr("sum(received_kwh) AS kwh"),
            F.expr("sum(fee) AS fees"),
        )
    )
    return (
        billed_totals.join(min_prices, semester_keys)
        .groupBy("id_beneficiario", "ano")
        .agg(
            F.expr("int(sum(months)) AS priced_months"),
            F.expr("sum(kwh) AS received_kwh"),
            F.expr("CAST(sum(kwh * price) AS decimal(28,4)) AS tariff_cost"),
            F.expr("CAST(sum(fees) AS decimal(28,2)) AS fees"),
        )
        .withColumn("savings", F.expr("CAST(tariff_cost - fees AS decimal(28,4))"))
    )


def holder_annual_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate energy and fees per tax ID and year across all of the holder's subscriptions."""
    tables = load_tables(spark, source, *VARIANCE_TABLES)
    contracts = (
        build_contracts(tables)
        .withColumn("tax_id", tax_id("cpf_cnpj_beneficiario"))
        .where("tax_id IS NOT NULL")
    )
    return (
        subscriber_months(contracts, monthly_totals(tables.readings), "tax_id")
        .groupBy("tax_id", F.year("month_start").alias("ano"))
        .agg(
            F.expr(
                f"IF(length(tax_id) = {PERSON_TAX_ID_DIGITS}, 'person', 'company') AS holder_type"
            ),
            F.expr("count(DISTINCT id_beneficiario) AS subscribers"),
            F.expr("count(*) AS subscriber_months"),
            F.expr("sum(received_kwh) AS received_kwh"),
            F.expr("coalesce(sum(contracted_kwh), 0) AS contracted_kwh"),
            F.expr("coalesce(sum(variance_kwh), 0) AS variance_kwh"),
            F.expr("CAST(coalesce(sum(fee), 0) AS decimal(28,2)) AS fees"),
        )
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention per monthly cohort of new subscribers, counting those who receive energy as active."""
    tables = load_tables(spark, source, "beneficiaries", "readings")
    # Subscribers sharing an installation have the same activity, so weight each installation by its subscriber count.
    subscriber_counts = (
        key_installations(tables.beneficiaries)
        .groupBy("instalacao")
        .agg(F.expr("count(*) AS holders"))
    )
    cohorts = stage(
        monthly_totals(tables.readings)
        .where("total_kwh > 0")
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("instalacao"))
        )
        .join(subscriber_counts, "instalacao")
        .groupBy("cohort_month", "month_start")
        .agg(F.expr("sum(holders) AS active"))
        .groupBy("cohort_month")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month_start, active))) AS active"
            ),
            F.expr("max(month_start) AS last_active"),
        )
    )
    last_active_month = cohorts.agg(F.max(month_number("last_active"))).first()[0] or 0
    month_offsets = F.explode(
        F.sequence(F.lit(0), last_active_month - month_number("cohort_month"))
    )
    return cohorts.withColumn("months_since", month_offsets).selectExpr(
        "cohort_month",
        "months_since",
        "active[cohort_month] AS cohort_size",
        "coalesce(active[add_months(cohort_month, months_since)], 0) AS active_subscribers",
        "active_subscribers / cohort_size AS retention",
    )
