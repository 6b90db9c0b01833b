"""Approximate aggregations using bounded-size sketches. Every row is scanned; only the sketches are merged."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.columns import READING_INSTALLATION, RECEIVED_KWH
from sunledger.functions.periods import month_label, month_start
from sunledger.operators.cleaning import (
    key_installations,
    label_periods,
    normalize_readings,
)
from sunledger.operators.enrich import attach_partner, join_readings
from sunledger.sources.published import store
from sunledger.sources.tables import Source, load_table, load_tables
from sunledger.sources.workspace import resolve_job_folder

# 2^14 registers: a standard error of 0.8% in at most 16 kB.
_HLL_PRECISION = 14
# A rank error under 0.04% in about 200 kB.
_KLL_SIZE = 8192
# The error bound of a frequent-items sketch is this factor * row count / number of tracked items.
_FREQUENT_ITEMS_ERROR = 3.5
_TASKS_PER_MERGE = 256
_MERGE_GROUP = f"spark_partition_id() DIV {_TASKS_PER_MERGE}"


def approx_active_installations(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate each partner's distinct credited installations per month, per year and overall.

    Writes one HyperLogLog sketch per partner and month to `<output>/sketches` and derives all estimates from
    those sketches.
    """
    tables = load_tables(spark, source, "beneficiaries", "readings", "partners")
    beneficiaries = attach_partner(
        key_installations(tables.beneficiaries), tables.partners
    )
    credited_readings = normalize_readings(tables.readings).where(
        f"mes_ano IS NOT NULL AND {RECEIVED_KWH} > 0"
    )
    sketches = (
        join_readings(
            beneficiaries.select("instalacao", "id_parceiros").distinct(),
            credited_readings,
        ).groupBy("id_parceiros", month_start("mes_ano").alias("month_start"))
        # Hash first: the sketch ignores empty strings, which are valid installation keys here.
        .agg(F.hll_sketch_agg(F.xxhash64("instalacao"), _HLL_PRECISION).alias("sketch"))
    )
    folder = resolve_job_folder(spark, output, "approx_active_installations")
    return installations_per_period(store(sketches, f"{folder}/sketches"))


def installations_per_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into estimates per period. Pre-filter them to limit `all` to any range of months."""
    periods = F.array(
        month_label("month_start"), F.date_format("month_start", "yyyy"), F.lit("all")
    )
    return (
        sketches.withColumn("period_label", F.explode(periods))
        .groupBy("id_parceiros", "period_label")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("installations"))
    )


def approx_energy_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 of energy per reading, per semester and overall, with KLL sketches.

    Uses a two-level tree aggregation, so no single task has to merge a sketch from every other task.
    """
    readings = load_table(spark, "readings", source).where("mes_ano IS NOT NULL")
    return (
        label_periods(normalize_readings(readings))
        .withColumn("merge_group", F.expr(_MERGE_GROUP))
        .where(f"{RECEIVED_KWH} IS NOT NULL")
        .groupBy("semestre", "merge_group")
        .agg(
            F.expr(f"kll_sketch_agg_bigint({RECEIVED_KWH}, {_KLL_SIZE}) AS sketch"),
            F.expr(f"min({RECEIVED_KWH}) AS min_kwh"),
            F.expr(f"max({RECEIVED_KWH}) AS max_kwh"),
        )
        .withColumn("semestre", F.expr("explode(array(semestre, 'all'))"))
        .groupBy("semestre")
        .agg(
            F.expr(f"kll_merge_agg_bigint(sketch, {_KLL_SIZE}) AS sketch"),
            F.expr("min(min_kwh) AS min_kwh"),
            F.expr("max(max_kwh) AS max_kwh"),
        )
        .withColumn(
            "quantiles",
            F.expr("kll_sketch_get_quantile_bigint(sketch, array(0.5D, 0.9D, 0.99D))"),
        )
        .selectExpr(
            "semestre",
            "kll_sketch_get_n_bigint(sketch) AS reading_count",
            "min_kwh",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
            "max_kwh",
        )
    )


def approx_heavy_installations(
    spark: SparkSession, source: Source, *, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: installations with a large share of a year's readings or corrections.

    Frequent-items sketches are merged in two levels. Counts are never underestimated, so no installation that
    reaches `min_share` is missed. They are overestimated by at most `min_share / 4` of the group's row count.
    """
    tables = vars(load_tables(spark, source, "readings", "reading_changes"))
    readings, changes = (
        df.selectExpr(
            f"'{name}' AS source_table",
            "year(mes_ano) AS ano",
            f"{READING_INSTALLATION} AS instalacao",
        )
        for name, df in tables.items()
    )
    group_cols = ["source_table", "ano"]
    max_items = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4))
    return (
        readings.union(changes)
        .where("ano IS NOT NULL AND instalacao IS NOT NULL")
        .withColumn("merge_group", F.expr(_MERGE_GROUP))
        .groupBy(*group_cols, "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(instalacao, {max_items}) AS sketch"),
            F.expr("count(*) AS group_rows"),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
            F.expr("sum(group_rows) AS group_rows"),
        )
        .selectExpr(
            *group_cols,
            f"inline(approx_top_k_estimate(sketch, {max_items}))",
            "group_rows",
        )
        .withColumnsRenamed({"item": "instalacao", "count": "estimated_rows"})
        .where(F.expr("estimated_rows / group_rows") >= min_share)
    )
