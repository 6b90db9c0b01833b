"""Allocation of subscriber fees to plants as revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators.enrich import linked_plants
from sunledger.operators.monthly import (
    PLANT_MONTH_KEY,
    VARIANCE_TABLES,
    plant_month_generation,
    subscriber_month_variance,
)
from sunledger.operators.skew import salted_join, with_group_aggregates
from sunledger.sources.published import store
from sunledger.sources.tables import Source, Tables, load_tables
from sunledger.sources.workspace import resolve_job_folder, temporary_stages

_FEE_KEY = ("id_beneficiario", "month_start")


def settle_plant_revenue(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute monthly revenue per plant by allocating each fee across the subscriber's plants, exact to the cent.

    Fees are prorated by each plant's generation that month, or split equally if there was none. Allocations are
    truncated toward zero, and the remainder goes to the plant with the highest generation, with ties broken by
    lowest ID. Fees of subscribers without plants are recorded with a null plant ID. The allocations are written
    to `<output>/ledger`.
    """
    tables = load_tables(
        spark, source, *VARIANCE_TABLES, "plant_links", "plants", "generation"
    )
    with temporary_stages():
        ledger = store(
            _allocate_fees(_build_fee_weights(tables)),
            f"{resolve_job_folder(spark, output, 'settle_plant_revenue')}/ledger",
        )
    return ledger.groupBy(*PLANT_MONTH_KEY).agg(
        F.expr("count(*) AS subscribers"),
        F.expr("CAST(sum(part) AS decimal(28,2)) AS revenue"),
        F.expr("CAST(sum(IF(shared, part, 0)) AS decimal(28,2)) AS shared_revenue"),
    )


def _build_fee_weights(tables: Tables) -> DataFrame:
    """Return one row per non-null fee and linked plant, with the fee in `cents` and the plant's `weight`."""
    fees = (
        subscriber_month_variance(tables)
        .where("fee IS NOT NULL")
        .selectExpr(*_FEE_KEY, "bigint(fee * 100) AS cents")
    )
    links = (
        linked_plants(tables.plant_links, tables.plants)
        .select("id_beneficiario", "id_tbl_usina")
        .distinct()
    )
    unlinked = tables.beneficiaries.join(
        links.select("id_beneficiario").distinct(), "id_beneficiario", "left_anti"
    )
    subscriber_plants = links.unionByName(
        unlinked.select("id_beneficiario"), allowMissingColumns=True
    )
    generation = plant_month_generation(tables.plants, tables.generation).select(
        *PLANT_MONTH_KEY, "generated_kwh"
    )
    plant_fees = salted_join(
        salted_join(subscriber_plants, fees, "id_beneficiario"),
        generation,
        PLANT_MONTH_KEY,
        "left",
    )
    return plant_fees.selectExpr(
        *_FEE_KEY, "id_tbl_usina", "cents", "greatest(generated_kwh, 0) AS weight"
    )


def _allocate_fees(fee_weights: DataFrame) -> DataFrame:
    weights_with_totals = with_group_aggregates(
        fee_weights,
        *_FEE_KEY,
        plants=F.expr("count(*)"),
        weights=F.expr("sum(CAST(weight AS decimal(20,0)))"),
        heaviest=F.expr("min_by(id_tbl_usina, struct(-weight, id_tbl_usina))"),
    )
    share_expr = "IF(weights = 0, cents DIV plants, CAST(cents AS decimal(16,0)) * weight DIV weights)"
    truncated_shares = with_group_aggregates(
        weights_with_totals.withColumn("cut", F.expr(share_expr)),
        *_FEE_KEY,
        divided=F.sum("cut"),
    )
    allocation_expr = "CAST((cut + IF(id_tbl_usina <=> heaviest, cents - divided, 0)) * 0.01 AS decimal(15,2))"
    return truncated_shares.selectExpr(
        *_FEE_KEY, "id_tbl_usina", f"{allocation_expr} AS part", "plants > 1 AS shared"
    )
