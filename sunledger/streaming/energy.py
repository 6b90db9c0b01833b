"""Streaming jobs that compute plant balances and shortfall alerts from readings and generation.

Each micro-batch is aggregated by the batch operators, which pre-aggregate collective installations before any
join, and the results are added to running totals.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.columns import READING_INSTALLATION
from sunledger.functions.periods import month_number
from sunledger.operators.monthly import (
    INSTALLATION_MONTH_KEY,
    PLANT_MONTH_KEY,
    build_contracts,
    monthly_totals,
    plant_installations,
    plant_month_balance,
    subscriber_months,
)
from sunledger.operators.scope import prune_by_keys
from sunledger.operators.sizes import repartition_if_large
from sunledger.sources.tables import Source, load_tables
from sunledger.sources.workspace import resolve_job_folder, stage
from sunledger.streaming.runner import REPLAY_FEED, Feed, Sink, run_streams
from sunledger.streaming.tables import DELETED_COLUMN, UpsertTable, RunningTotalsTable


def stream_plant_balance(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Maintain each plant's monthly generation and credits in `<output>/balance`, and flag over-credited months.

    The two streams are unioned rather than joined, so neither has to wait for the other's data for a month.
    """
    tables = load_tables(spark, source, "beneficiaries", "plant_links", "plants")
    folder = resolve_job_folder(spark, output, "stream_plant_balance")
    table = RunningTotalsTable(spark, f"{folder}/balance", PLANT_MONTH_KEY)
    installations = stage(plant_installations(tables))

    def update_balance(batch_df: DataFrame, batch_id: int) -> None:
        affected_df = prune_by_keys(
            installations, "instalacao", batch_df.select(READING_INSTALLATION)
        )
        # Readings have a null generating unit and generation rows a null installation, so each side ignores the other.
        table.add(
            plant_month_balance(tables.plants, affected_df, batch_df, batch_df).drop(
                "installations"
            ),
            batch_id,
        )

    generation, readings = (
        feed.open(spark, name, source, folder) for name in ("generation", "readings")
    )
    combined_df = generation.unionByName(readings, allowMissingColumns=True)
    run_streams(folder, Sink("balance", combined_df, update_balance), every=feed.every)
    return table.read().withColumn(
        "over_credited", F.expr("credited_kwh > generated_kwh")
    )


def stream_shortfall_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    feed: Feed = REPLAY_FEED,
    min_months: int = 3,
) -> DataFrame:
    """Maintain `<output>/alerts` for subscribers below their contracted energy in each of their last `min_months` months.

    Only subscribers affected by a micro-batch are re-evaluated. A late reading may create, update or delete
    an alert.
    """
    tables = load_tables(spark, source, "beneficiaries", "plans", "plan_history")
    folder = resolve_job_folder(spark, output, "stream_shortfall_alerts")
    energy = RunningTotalsTable(spark, f"{folder}/energy", INSTALLATION_MONTH_KEY)
    alerts = UpsertTable(spark, f"{folder}/alerts", ["id_beneficiario"])
    contracts = stage(build_contracts(tables))

    def update_alerts(readings: DataFrame, batch_id: int) -> None:
        energy.add(monthly_totals(readings), batch_id)
        batch_keys = readings.selectExpr(
            f"{READING_INSTALLATION} AS instalacao"
        ).distinct()
        streaks = _compute_shortfall_streaks(
            subscriber_months(
                prune_by_keys(contracts, "instalacao", batch_keys),
                energy.read(batch_keys),
            )
        )
        alerts.upsert(
            streaks.withColumn(DELETED_COLUMN, F.col("month_count") < min_months),
            batch_id,
        )

    run_streams(
        folder,
        Sink("alerts", feed.open(spark, "readings", source, folder), update_alerts),
        every=feed.every,
    )
    return alerts.read()


def _compute_shortfall_streaks(monthly_df: DataFrame) -> DataFrame:
    """Summarize each subscriber's consecutive shortfall months ending at their latest month. A streak may be empty."""
    latest_first = Window.partitionBy("id_beneficiario").orderBy(F.desc("month_start"))
    months_spanned = (
        F.max(month_number("month_start")).over(latest_first)
        - month_number("month_start")
        + 1
    )
    return (
        repartition_if_large(monthly_df, "id_beneficiario")
        .withColumn(
            "in_streak",
            F.count_if(F.expr("variance_kwh < 0")).over(latest_first) == months_spanned,
        )
        .groupBy("id_beneficiario")
        .agg(
            F.expr("min(month_start) FILTER (WHERE in_streak) AS first_month"),
            F.expr("max(month_start) AS last_month"),
            F.expr("int(count_if(in_streak)) AS month_count"),
            F.expr("-sum(variance_kwh) FILTER (WHERE in_streak) AS shortfall_kwh"),
        )
    )
