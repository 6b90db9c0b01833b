"""Sampling for manual statement audits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.operators.monthly import VARIANCE_TABLES, partner_months
from sunledger.operators.skew import stage_if_needed
from sunledger.sources.tables import Source, load_tables


def audit_sample(
    spark: SparkSession, source: Source, *, sample_size: int = 20, seed: int = 42
) -> DataFrame:
    """Return a reproducible sample of subscriber-months, stratified by partner and year, with sampling weights.

    Rows are ranked by a seeded hash of their key, and the first `sample_size` in each stratum are selected. Spark
    applies the rank limit in each task before the shuffle, so no single task ranks all of a large partner's rows.
    """
    population = partner_months(
        load_tables(spark, source, *VARIANCE_TABLES, "partners")
    )
    population = stage_if_needed(population.drop("contracted_kwh", "fee"))
    stratum_keys = ["id_parceiros", "ano"]
    rank_window = Window.partitionBy(*stratum_keys).orderBy(
        "ticket", "id_beneficiario", "month_start"
    )
    return (
        population.withColumn(
            "ticket", F.xxhash64(F.lit(seed), "id_beneficiario", "month_start")
        )
        .withColumn("draw_no", F.row_number().over(rank_window))
        .where(F.col("draw_no") <= sample_size)
        .join(
            population.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_size")),
            stratum_keys,
        )
        .selectExpr(
            *stratum_keys,
            "draw_no",
            "id_beneficiario",
            "month_start",
            "received_kwh",
            "variance_kwh",
            "stratum_size",
            f"stratum_size / least(stratum_size, {sample_size:d}) AS weight",
        )
    )
