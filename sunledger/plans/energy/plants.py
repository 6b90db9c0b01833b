"""Plant generation compared with credited energy, contracts, peers and historical output."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.columns import GENERATING_UNIT
from sunledger.functions.periods import month_number
from sunledger.operators.capacity import CAPACITY_TABLES, plant_capacity, plant_demand
from sunledger.operators.monthly import (
    PLANT_MONTH_KEY,
    plant_installations,
    plant_month_balance,
    plant_month_generation,
    unit_month_generation,
)
from sunledger.operators.ordering import exact_median
from sunledger.operators.skew import salted_join
from sunledger.plans import defaults
from sunledger.sources.tables import Source, load_table, load_tables
from sunledger.sources.workspace import stage


def plant_energy_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each plant's monthly generation with the energy credited to its subscribers."""
    tables = load_tables(
        spark,
        source,
        "beneficiaries",
        "readings",
        "plant_links",
        "plants",
        "generation",
    )
    balance = plant_month_balance(
        tables.plants, plant_installations(tables), tables.generation, tables.readings
    )
    return balance.withColumn("surplus_kwh", F.expr("generated_kwh - credited_kwh"))


def plant_subscription_load(
    spark: SparkSession, source: Source, *, year: int = defaults.CLOSED_YEAR
) -> DataFrame:
    """Compare contracted energy with mean generation per plant, splitting each quota equally among its plants."""
    tables = load_tables(spark, source, *CAPACITY_TABLES)
    return (
        tables.plants.select("id_tbl_usina")
        .join(plant_demand(tables), "id_tbl_usina", "left")
        .fillna(0, ["subscribers", "contracted_kwh"])
        .join(plant_capacity(tables, year), "id_tbl_usina", "left")
        .withColumn(
            "load_ratio",
            F.expr("IF(capacity_kwh > 0, contracted_kwh / capacity_kwh, NULL)"),
        )
    )


def generation_peer_yield(
    spark: SparkSession, source: Source, *, min_peers: int = 3
) -> DataFrame:
    """Compare each plant's monthly generation with its own median and with other plants of the same utility.

    Bad weather lowers the yield of all peers, whereas an outage affects only one plant.
    """
    tables = load_tables(spark, source, "plants", "generation")
    plants = tables.plants.withColumnRenamed(
        "tbl_concessionaria_id_concessionaria", "utility"
    )
    yields = stage(
        plant_month_generation(plants.where("utility IS NOT NULL"), tables.generation)
        .withColumn(
            "usual_kwh",
            F.median("generated_kwh").over(Window.partitionBy("id_tbl_usina")),
        )
        .where("usual_kwh > 0")
        .selectExpr(
            *PLANT_MONTH_KEY,
            "utility",
            "generated_kwh",
            "generated_kwh / usual_kwh AS own_yield",
        )
    )
    peer_keys = ["utility", "month_start"]
    return salted_join(
        yields, exact_median(yields, peer_keys, "own_yield"), peer_keys
    ).selectExpr(
        *PLANT_MONTH_KEY,
        "generated_kwh",
        "own_yield",
        "n AS peer_count",
        "median AS peer_yield",
        f"IF(n >= {min_peers:d} AND median > 0, own_yield / median, NULL) AS relative_yield",
    )


def generation_degradation(
    spark: SparkSession, source: Source, *, min_months: int = 24
) -> DataFrame:
    """Estimate each generating unit's seasonally adjusted annual output factor; 0.98 means a 2% loss per year.

    Fits a least-squares trend to log generation with one intercept per calendar month. The slope is
    sum(Sxy) / sum(Sxx) over the twelve calendar months, where x is time and y is log generation.
    """
    return (
        unit_month_generation(load_table(spark, "generation", source))
        .where("generated_kwh > 0")
        .withColumns({"t": month_number("month_start"), "y": F.ln("generated_kwh")})
        .groupBy(GENERATING_UNIT, F.month("month_start"))
        .agg(
            F.expr("count(*) AS months"),
            F.expr("regr_sxy(y, t) AS sxy"),
            F.expr("regr_sxx(y, t) AS sxx"),
        )
        .groupBy(GENERATING_UNIT)
        .agg(
            F.expr("count(*) AS months_of_year"),
            F.expr("int(sum(months)) AS month_count"),
            F.expr("exp(12 * try_divide(sum(sxy), sum(sxx))) AS yearly_factor"),
        )
        .where(f"months_of_year = 12 AND month_count >= {min_months:d}")
        .drop("months_of_year")
    )
