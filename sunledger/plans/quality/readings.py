"""Data quality checks for readings: duplicates, gaps, malformed strings and outliers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.columns import KWH_TEXT_COLUMNS, RECEIVED_KWH
from sunledger.functions.periods import month_number
from sunledger.functions.texts import dropped_wh, classify_kwh_format, whole_kwh
from sunledger.operators.monthly import (
    INSTALLATION_MONTH_KEY,
    installation_month_energy,
    monthly_totals,
    normalize_valid_readings,
)
from sunledger.sources.tables import Source, load_table, load_tables


def repeated_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Find installation-months with duplicate readings and flag those whose values conflict."""
    distinct_readings = (
        normalize_valid_readings(load_table(spark, "readings", source))
        .groupBy(*INSTALLATION_MONTH_KEY, "mes_ano", *KWH_TEXT_COLUMNS, RECEIVED_KWH)
        .agg(F.expr("count(*) AS copies"))
    )
    return (
        distinct_readings.groupBy(*INSTALLATION_MONTH_KEY)
        .agg(
            F.expr("sum(copies) AS reading_count"),
            F.expr("count(*) AS distinct_rows"),
            F.expr(f"min({RECEIVED_KWH}) AS min_kwh"),
            F.expr(f"max({RECEIVED_KWH}) AS max_kwh"),
        )
        .where("reading_count > 1")
        .withColumn("conflicting", F.expr("coalesce(min_kwh < max_kwh, false)"))
    )


def reading_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find ranges of months with no parseable reading between each installation's first and last month."""
    monthly_energy = installation_month_energy(load_table(spark, "readings", source))
    window = Window.partitionBy("instalacao").orderBy("month_start")
    return (
        monthly_energy.withColumn("next_known", F.lead("month_start").over(window))
        .withColumn(
            "missing_months",
            month_number("next_known") - month_number("month_start") - 1,
        )
        .where("missing_months > 0")
        .selectExpr(
            "instalacao",
            "add_months(month_start, 1) AS gap_start",
            "add_months(next_known, -1) AS gap_end",
            "missing_months",
        )
    )


def reading_outliers(
    spark: SparkSession, source: Source, *, min_months: int = 12, deviations: float = 6
) -> DataFrame:
    """Find monthly totals more than `deviations` median absolute deviations from their installation's median."""
    window = Window.partitionBy("instalacao")
    abs_deviation = F.expr("abs(total_kwh - median_kwh)")
    return (
        monthly_totals(load_table(spark, "readings", source))
        .withColumns(
            {
                "months": F.count("*").over(window),
                "median_kwh": F.median("total_kwh").over(window),
            }
        )
        .where(F.col("months") >= min_months)
        .withColumn("deviation_kwh", F.median(abs_deviation).over(window))
        .where(
            (F.col("deviation_kwh") > 0)
            & (abs_deviation > deviations * F.col("deviation_kwh"))
        )
        .selectExpr(
            *INSTALLATION_MONTH_KEY,
            "total_kwh",
            "median_kwh",
            "deviation_kwh",
            "(total_kwh - median_kwh) / deviation_kwh AS score",
        )
    )


def kwh_text_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count unparseable and ambiguous kWh strings, and sum the energy lost by truncating decimals."""
    tables = load_tables(spark, source, "readings", "generation")
    column_dfs = [
        tables.readings.selectExpr(
            "'readings.fora_ponta_kwh' AS source_column", "fora_ponta_kwh AS text"
        ),
        tables.readings.selectExpr("'readings.ponta_kwh'", "ponta_kwh"),
        tables.generation.selectExpr("'generation.fora_ponta_kwh'", "fora_ponta_kwh"),
    ]
    return (
        reduce(DataFrame.union, column_dfs)
        .withColumn("whole", whole_kwh("text"))
        .withColumns(
            {
                "shape": classify_kwh_format("text", "whole"),
                "dropped_wh": dropped_wh("text"),
            }
        )
        .groupBy("source_column", "shape")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("sum(whole) AS whole_kwh"),
            F.expr(
                "CAST(0.001 * sum(dropped_wh) FILTER (WHERE shape = 'ok') AS decimal(28,3)) AS dropped_kwh"
            ),
        )
    )
