"""Plant generation capacity and contracted subscriber demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.enrich import attach_plan, attach_plants, attach_quota
from sunledger.operators.monthly import plant_month_generation
from sunledger.operators.scope import filter_year
from sunledger.operators.skew import with_group_aggregates
from sunledger.sources.tables import Tables

QUOTA_TABLES = ("beneficiaries", "plans", "plant_links", "plants", "quota_overrides")
CAPACITY_TABLES = (*QUOTA_TABLES, "generation")


def plant_capacity(tables: Tables, year: int) -> DataFrame:
    """Compute `capacity_kwh`, the mean monthly generation, for each plant that reported generation in `year`."""
    monthly_generation = plant_month_generation(
        tables.plants, filter_year(tables.generation, year)
    )
    return monthly_generation.groupBy("id_tbl_usina").agg(
        F.expr("sum(generated_kwh) / count(*) AS capacity_kwh")
    )


def quota_links(tables: Tables) -> DataFrame:
    """Return the distinct links between existing plants and subscribers with a positive `quota_kwh`."""
    with_quota = attach_quota(
        attach_plan(tables.beneficiaries, tables.plans, "left"), tables.quota_overrides
    )
    with_plants = attach_plants(
        with_quota.where("quota_kwh > 0"), tables.plant_links, tables.plants
    )
    return with_plants.select(
        "id_beneficiario", "quota_kwh", "id_tbl_usina", "id_concessionaria"
    ).distinct()


def plant_demand(tables: Tables) -> DataFrame:
    """Compute `subscribers` and `contracted_kwh` per subscribed plant, splitting each quota evenly over its plants."""
    return (
        with_group_aggregates(
            quota_links(tables), "id_beneficiario", plants=F.count("*")
        )
        .groupBy("id_tbl_usina")
        .agg(
            F.expr("count(*) AS subscribers"),
            F.expr("sum(quota_kwh / plants) AS contracted_kwh"),
        )
    )
