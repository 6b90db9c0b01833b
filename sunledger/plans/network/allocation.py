"""Allocation of subscriber quotas across plants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators.capacity import (
    CAPACITY_TABLES,
    QUOTA_TABLES,
    plant_capacity,
    quota_links,
)
from sunledger.operators.ordering import OrderedGroups, agg_following, agg_cumulative
from sunledger.operators.packing import pack
from sunledger.operators.skew import salted_join, with_group_aggregates
from sunledger.plans import defaults
from sunledger.sources.tables import Source, load_tables
from sunledger.sources.workspace import keeps_only_result, release_staged, stage

# 100 percent in steps of 0.0001.
_SHARE_UNITS = 1_000_000


def allocation_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each subscriber's percentage of a plant's generation, summing to exactly 100 per plant.

    Shares are proportional to quotas, each split equally among the subscriber's plants and rounded up to whole Wh.
    Shares are rounded to four decimals using the largest remainder method, with ties broken by lowest id.
    """
    links = quota_links(load_tables(spark, source, *QUOTA_TABLES))
    split_quotas = with_group_aggregates(
        links, "id_beneficiario", plants=F.count("*")
    ).selectExpr(
        "id_tbl_usina",
        "id_beneficiario",
        "quota_kwh",
        "(1000L * quota_kwh + plants - 1) DIV plants AS claim_wh",
    )
    truncated_shares = with_group_aggregates(
        split_quotas, "id_tbl_usina", plant_wh=F.sum("claim_wh")
    ).selectExpr(
        "*",
        f"claim_wh * {_SHARE_UNITS} DIV plant_wh AS units",
        f"plant_wh - claim_wh * {_SHARE_UNITS} % plant_wh AS short_of_next_unit",
    )
    ranked = OrderedGroups.of(
        truncated_shares, ["id_tbl_usina"], ["short_of_next_unit", "id_beneficiario"]
    ).running(
        raised_so_far=agg_cumulative("sum", "units + 1"),
        cut_after=agg_following("sum", "units"),
    )
    percent_sql = f"CAST((units + int(raised_so_far + cut_after <= {_SHARE_UNITS})) * 0.0001 AS decimal(7,4))"
    return ranked.rows.selectExpr(
        "id_tbl_usina",
        "id_beneficiario",
        "quota_kwh",
        f"{percent_sql} AS share_percent",
    )


def balance_shared_quotas(
    spark: SparkSession,
    source: Source,
    *,
    year: int = defaults.CLOSED_YEAR,
    iterations: int = 10,
) -> DataFrame:
    """Split the quotas of multi-plant subscribers to balance the load across plants.

    Each iteration divides every allocation by its plant's load and rescales a subscriber's allocations to sum to
    their quota. This is equivalent to splitting each quota by per-plant weights, so only the weights are kept
    between iterations. Single-plant subscribers contribute a fixed load.
    """
    tables = load_tables(spark, source, *CAPACITY_TABLES)
    links = salted_join(
        quota_links(tables),
        plant_capacity(tables, year).where("capacity_kwh > 0"),
        "id_tbl_usina",
    )
    links = stage(with_group_aggregates(links, "id_beneficiario", plants=F.count("*")))
    plants = links.groupBy("id_tbl_usina", "capacity_kwh").agg(
        F.expr("sum(IF(plants = 1, quota_kwh, 0)) AS fixed_kwh"), F.expr("1D AS weight")
    )
    shared_links = links.where("plants > 1").select(
        "id_beneficiario", "id_tbl_usina", "quota_kwh"
    )
    for _ in range(iterations):
        previous_plants = plants
        plants = _update_weights(shared_links, plants)
        release_staged(previous_plants)

    fixed_allocations = links.where("plants = 1").withColumn(
        "allocated_kwh", F.expr("double(quota_kwh)")
    )
    allocations = fixed_allocations.unionByName(
        _split_by_weight(shared_links, plants), allowMissingColumns=True
    )
    return with_group_aggregates(
        allocations, "id_tbl_usina", plant_kwh=F.sum("allocated_kwh")
    ).selectExpr(
        "id_beneficiario",
        "id_tbl_usina",
        "allocated_kwh",
        "plant_kwh / capacity_kwh AS plant_load",
    )


@keeps_only_result
def _update_weights(shared: DataFrame, plants: DataFrame) -> DataFrame:
    return (
        _split_by_weight(shared, plants)
        .groupBy("id_tbl_usina", "capacity_kwh", "fixed_kwh")
        .agg(
            F.expr(
                "max(weight) * capacity_kwh / (fixed_kwh + sum(allocated_kwh)) AS weight"
            )
        )
    )


def _split_by_weight(links: DataFrame, plants: DataFrame) -> DataFrame:
    weighted = with_group_aggregates(
        salted_join(links, plants, "id_tbl_usina"),
        "id_beneficiario",
        weights=F.sum("weight"),
    )
    return weighted.withColumn(
        "allocated_kwh", F.expr("quota_kwh * (weight / weights)")
    )


def reassign_subscribers(
    spark: SparkSession, source: Source, *, year: int = defaults.CLOSED_YEAR
) -> DataFrame:
    """Propose reassignments from oversubscribed plants to plants of the same utility with spare capacity.

    `home_plant` is the subscriber's lowest linked plant id. Each plant retains its smallest quotas to minimize
    reassignments. The rest are bin-packed into the spare capacity, and `new_plant` is null if a quota does not fit.
    """
    tables = load_tables(spark, source, *CAPACITY_TABLES)
    capacities = (
        tables.plants.withColumnRenamed(
            "tbl_concessionaria_id_concessionaria", "utility"
        )
        .where("utility IS NOT NULL")
        .join(plant_capacity(tables, year), "id_tbl_usina")
        .selectExpr(
            "id_tbl_usina AS home_plant", "utility", "floor(capacity_kwh) AS room"
        )
    )
    assignments = (
        quota_links(tables)
        .where("id_concessionaria IS NOT NULL")
        .groupBy("id_beneficiario", "quota_kwh")
        .agg(
            F.expr("min(id_tbl_usina) AS home_plant"),
            F.expr("min_by(id_concessionaria, id_tbl_usina) AS utility"),
        )
    )
    with_capacity = salted_join(
        assignments, capacities.drop("utility"), "home_plant", "left"
    )
    plant_groups = OrderedGroups.of(
        with_capacity, ["home_plant"], ["quota_kwh", "id_beneficiario"]
    )
    cumulative_quotas = plant_groups.running(
        claimed=agg_cumulative("sum", "quota_kwh")
    ).rows
    subscribers = stage(
        cumulative_quotas.withColumn("stays", F.expr("claimed <= coalesce(room, 0)"))
    )

    usage = (
        subscribers.where("stays")
        .groupBy("home_plant")
        .agg(F.expr("sum(quota_kwh) AS kept"))
    )
    spare_capacity = capacities.join(usage, "home_plant", "left").selectExpr(
        "utility", "home_plant", "room - nvl(kept, 0) AS free"
    )
    to_reassign = subscribers.where("NOT stays").select(
        "utility", "id_beneficiario", "quota_kwh"
    )
    reassignments = pack(to_reassign, spare_capacity.where("free > 0")).toDF(
        "id_beneficiario", "moved_to"
    )
    return subscribers.join(reassignments, "id_beneficiario", "left").selectExpr(
        "id_beneficiario",
        "quota_kwh",
        "home_plant",
        "IF(stays, home_plant, moved_to) AS new_plant",
    )
