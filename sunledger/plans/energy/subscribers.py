"""Received versus contracted energy per subscriber: monthly variance, credit balances and shortfalls."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.columns import VARIANCE
from sunledger.functions.periods import month_number
from sunledger.operators import monthly
from sunledger.operators.statement import STATEMENT_TABLES, statement
from sunledger.plans import defaults
from sunledger.sources.tables import Source, load_tables


def subscriber_month_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare received and contracted energy per subscriber and month, without fan-out by plant or tariff."""
    return monthly.subscriber_month_variance(
        load_tables(spark, source, *monthly.VARIANCE_TABLES)
    )


def subscriber_year_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot to one row per subscriber and year, with twelve monthly kWh columns and each semester's variance."""
    return (
        subscriber_month_variance(spark, source)
        .selectExpr("*", "year(month_start) AS ano", "month(month_start) AS month")
        .groupBy("id_beneficiario", "ano")
        .agg(
            *(
                F.expr(
                    f"max(received_kwh) FILTER (WHERE month = {month}) AS kwh_{month:02d}"
                )
                for month in range(1, 13)
            ),
            F.expr(
                "sum(variance_kwh) FILTER (WHERE month <= 6) AS variance_semester_1"
            ),
            F.expr("sum(variance_kwh) FILTER (WHERE month > 6) AS variance_semester_2"),
        )
    )


def credit_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each subscriber's running balance of surplus credit and any shortfall it does not cover.

    A balance floored at zero equals the cumulative sum minus its running minimum, so it can be computed with
    window functions instead of month-by-month recursion.
    """
    subscriber_window = Window.partitionBy("id_beneficiario").orderBy("month_start")
    preceding_min = F.min("cumulative_kwh").over(
        subscriber_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        subscriber_month_variance(spark, source)
        .selectExpr(
            "id_beneficiario",
            "month_start",
            "coalesce(variance_kwh, 0) AS variance_kwh",
        )
        .withColumn(
            "cumulative_kwh",
            F.sum("variance_kwh").over(
                subscriber_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            "available", F.col("cumulative_kwh") - F.least(preceding_min, F.lit(0))
        )
        .selectExpr(
            "*",
            "greatest(available, 0) AS balance_kwh",
            "greatest(-available, 0) AS uncovered_kwh",
        )
        .drop("available")
    )


def credit_ageing(
    spark: SparkSession,
    source: Source,
    *,
    valid_months: int = 60,
    closing_month: date = defaults.CLOSING_MONTH,
) -> DataFrame:
    """Return each subscriber's remaining credit at the end of `closing_month`, by earned month and expiry month.

    Credit expires at the start of its expiry month and cannot offset shortfalls from then on. Expiry and
    shortfalls both consume credit in FIFO order, so one accumulator per subscriber tracks the total consumed.
    """
    subscriber_window = Window.partitionBy("id_beneficiario").orderBy(
        month_number("month_start")
    )
    expired_kwh = F.sum("earned_kwh").over(
        subscriber_window.rangeBetween(Window.unboundedPreceding, -valid_months)
    )
    consumed_expr = "aggregate(months, 0L, (gone, m) -> least(greatest(gone, m.lapsed) + m.shortfall, m.earned_so_far))"
    return (
        subscriber_month_variance(spark, source)
        .where(F.col("month_start") <= closing_month)
        .selectExpr(
            "*",
            "greatest(variance_kwh, 0) AS earned_kwh",
            "greatest(-variance_kwh, 0) AS shortfall",
        )
        .withColumns(
            {
                "earned_so_far": F.sum("earned_kwh").over(subscriber_window),
                "lapsed": expired_kwh,
            }
        )
        .groupBy("id_beneficiario")
        .agg(
            F.expr(
                "sort_array(collect_list((month_start, earned_kwh, earned_so_far, lapsed, shortfall))) AS months"
            )
        )
        .withColumn("gone", F.expr(consumed_expr))
        .selectExpr("id_beneficiario", "gone", "inline(months)")
        .selectExpr(
            "id_beneficiario",
            "month_start AS earned_month",
            f"add_months(month_start, {valid_months:d}) AS expiry_month",
            "earned_kwh",
            "least(earned_kwh, earned_so_far - gone) AS remaining_kwh",
        )
        .where((F.col("remaining_kwh") > 0) & (F.col("expiry_month") > closing_month))
    )


def shortfall_streaks(
    spark: SparkSession, source: Source, *, min_months: int = 3
) -> DataFrame:
    """Find runs of consecutive months in which a subscriber received less energy than contracted."""
    subscriber_window = Window.partitionBy("id_beneficiario").orderBy("month_start")
    return (
        subscriber_month_variance(spark, source)
        .where("variance_kwh < 0")
        .withColumn(
            "streak",
            month_number("month_start") - F.row_number().over(subscriber_window),
        )
        .groupBy("id_beneficiario", "streak")
        .agg(
            F.expr("min(month_start) AS first_month"),
            F.expr("max(month_start) AS last_month"),
            F.expr("int(count(*)) AS month_count"),
            F.expr("-sum(variance_kwh) AS shortfall_kwh"),
        )
        .where(F.col("month_count") >= min_months)
        .drop("streak")
    )


def top_shortfalls(spark: SparkSession, source: Source, *, top_n: int = 5) -> DataFrame:
    """Return the `top_n` subscribers with the largest shortfalls per plant and semester.

    Spark applies the rank limit in each task before the shuffle, so no single task ranks all of a large plant's rows.
    """
    rank_window = Window.partitionBy("id_tbl_usina", "semestre").orderBy(
        F.desc("shortfall_kwh"), "id_beneficiario"
    )
    return (
        statement(load_tables(spark, source, *STATEMENT_TABLES))
        .where(f"{VARIANCE} < 0")
        .groupBy("id_tbl_usina", "semestre", "id_beneficiario", "instalacao")
        .agg(
            F.expr(f"-sum({VARIANCE}) AS shortfall_kwh"),
            F.expr("bit_count(bit_or(shiftleft(1, month(mes_ano)))) AS short_months"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            "id_tbl_usina",
            "semestre",
            "place",
            "id_beneficiario",
            "instalacao",
            "shortfall_kwh",
            "short_months",
        )
    )
