"""Energy delivery, discount and revenue reports by partner."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.columns import (
    APPLIED_DISCOUNT,
    NOMINAL_DISCOUNT,
    RECEIVED_KWH,
    TARIFF,
    VARIANCE,
)
from sunledger.functions.periods import month_number
from sunledger.operators.monthly import VARIANCE_TABLES, partner_months
from sunledger.operators.ordering import values_at_positions
from sunledger.operators.statement import STATEMENT_TABLES, statement
from sunledger.plans import defaults
from sunledger.sources.tables import Source, load_tables


def partner_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up statement totals by partner and semester, with year and partner subtotals and a grand total."""
    # Rollups and distinct counts both expand their input, so pre-aggregate to one row per plant link and semester.
    link_totals = (
        statement(load_tables(spark, source, *STATEMENT_TABLES))
        .groupBy("id_parceiros", "ano", "semestre", "id_beneficiario", "id_tbl_usina")
        .agg(
            F.expr("count(*) AS statement_rows"),
            F.expr(f"sum({RECEIVED_KWH}) AS total_kwh"),
            F.expr(f"sum(greatest({VARIANCE}, 0)) AS surplus_kwh"),
            F.expr(f"-sum(least({VARIANCE}, 0)) AS shortfall_kwh"),
        )
    )
    totals = link_totals.rollup("id_parceiros", "ano", "semestre").agg(
        F.expr("sum(statement_rows) AS statement_rows"),
        F.expr("count(DISTINCT id_beneficiario) AS subscribers"),
        F.expr("count(DISTINCT id_tbl_usina) AS plants"),
        F.expr("sum(total_kwh) AS total_kwh"),
        F.expr("sum(surplus_kwh) AS surplus_kwh"),
        F.expr("sum(shortfall_kwh) AS shortfall_kwh"),
    )
    grain_expr = """
        CASE WHEN id_parceiros IS NULL THEN 'total'
             WHEN ano IS NULL THEN 'partner'
             WHEN semestre IS NULL THEN 'year'
             ELSE 'semester'
        END AS grain"""
    return totals.selectExpr(grain_expr, "*")


def discount_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare nominal and applied discounts per partner and semester."""
    # Skip null gaps inside the aggregates, because a filter would evaluate each discount twice.
    subscriber_gaps = (
        statement(load_tables(spark, source, *STATEMENT_TABLES))
        .where(f"{TARIFF} > 0 AND {NOMINAL_DISCOUNT} IS NOT NULL")
        .withColumn("gap", F.expr(f"{NOMINAL_DISCOUNT} - {APPLIED_DISCOUNT}"))
        .groupBy("id_parceiros", "semestre", "id_beneficiario")
        .agg(
            F.expr("count(gap) AS compared"),
            F.expr("count_if(gap > 0) AS below"),
            F.expr(
                f"sum({NOMINAL_DISCOUNT}) FILTER (WHERE gap IS NOT NULL) AS nominal"
            ),
            F.expr(f"sum({APPLIED_DISCOUNT}) AS applied"),
            F.expr("max(gap) AS worst_gap"),
        )
    )
    return (
        subscriber_gaps.where("compared > 0")
        .groupBy("id_parceiros", "semestre")
        .agg(
            F.expr("sum(compared) AS statement_rows"),
            F.expr("sum(below) AS rows_below"),
            F.expr("count_if(below > 0) AS subscribers_below"),
            F.expr("double(sum(nominal)) / sum(compared) AS mean_nominal"),
            F.expr("double(sum(applied)) / sum(compared) AS mean_applied"),
            F.expr("max(worst_gap) AS worst_gap"),
        )
    )


def delivery_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact p10, p50 and p90 of the received-to-contracted energy ratio per partner and year."""
    months = partner_months(load_tables(spark, source, *VARIANCE_TABLES, "partners"))
    ratios = months.where("contracted_kwh > 0").withColumn(
        "ratio", F.expr("received_kwh / contracted_kwh")
    )
    positions = {
        "p10": "(n + 9) DIV 10",
        "p50": "(n + 1) DIV 2",
        "p90": "(9 * n + 9) DIV 10",
    }
    return values_at_positions(
        ratios, ["id_parceiros", "ano"], "ratio", **positions
    ).withColumnRenamed("n", "subscriber_months")


def revenue_bridge(
    spark: SparkSession, source: Source, *, closing_month: date = defaults.CLOSING_MONTH
) -> DataFrame:
    """Break down each partner's monthly revenue change into new, reactivation, expansion, contraction and churn.

    A subscriber is billed in any month with a parseable reading and a non-null fee. Opening fees plus the five
    movements equal closing fees, which are the next month's opening fees. The bridge ends at `closing_month`,
    since a missing reading after that may just be late-arriving data.
    """
    subscriber_window = Window.partitionBy("id_beneficiario").orderBy("month_number")
    window_exprs = {
        "previous_fee": F.max("fee").over(subscriber_window.rangeBetween(-1, -1)),
        "next_fee": F.max("fee").over(subscriber_window.rangeBetween(1, 1)),
        "is_first": F.row_number().over(subscriber_window) == 1,
    }
    # Emit one transition per billed month, plus a churn row if the following month is not billed.
    fee_transitions = (
        partner_months(load_tables(spark, source, *VARIANCE_TABLES, "partners"))
        .where("fee IS NOT NULL")
        .withColumn("month_number", month_number("month_start"))
        .withColumns(window_exprs)
        .withColumn(
            "lapse",
            F.expr("explode(IF(next_fee IS NULL, array(false, true), array(false)))"),
        )
        .selectExpr(
            "id_parceiros",
            "add_months(month_start, int(lapse)) AS month_start",
            "is_first",
            "IF(lapse, fee, previous_fee) AS old",
            "IF(lapse, NULL, fee) AS new",
        )
    )
    amount_exprs = {
        "opening_fees": "old",
        "new_fees": "IF(is_first, new, 0)",
        "returning_fees": "IF(old IS NULL AND NOT is_first, new, 0)",
        "raised_fees": "greatest(new - old, 0)",
        "lowered_fees": "least(new - old, 0)",
        "lapsed_fees": "IF(new IS NULL, -old, 0)",
        "closing_fees": "new",
    }
    aggs = (
        F.expr(f"CAST(coalesce(sum({expr}), 0) AS decimal(28,2)) AS {name}")
        for name, expr in amount_exprs.items()
    )
    return (
        fee_transitions.where(F.col("month_start") <= closing_month)
        .groupBy("id_parceiros", "month_start")
        .agg(*aggs)
    )
