"""Merge the utility's corrections into the stored readings."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.columns import READING_COLUMNS, RECEIVED_KWH
from sunledger.functions.periods import month_start
from sunledger.operators.cleaning import normalize_readings
from sunledger.operators.corrections import (
    apply_changes,
    validate_changes,
    standing_changes,
)
from sunledger.operators.monthly import INSTALLATION_MONTH_KEY, monthly_totals
from sunledger.sources.published import PublishedTable, TableWithQuarantine
from sunledger.sources.tables import Source, load_tables
from sunledger.sources.workspace import resolve_job_folder


@dataclass(frozen=True)
class ChangeSet:
    """The months affected by new changes, and the latest effective changes for those months."""

    months: list[date]
    standing: DataFrame


@contextmanager
def taking_in(changes: DataFrame, folder: str) -> Iterator[ChangeSet]:
    """Yield a `ChangeSet` for unprocessed `changes`, and commit them to `<folder>/changes` once the caller applies it.

    New changes are resolved against the change log, so a late-arriving change cannot overwrite a newer one.
    Applying the effective changes is idempotent, so the job can safely restart after a failure at any point.
    Invalid changes go to the change log's quarantine.
    """
    change_log = TableWithQuarantine(changes.sparkSession, f"{folder}/changes")
    new_changes = changes.distinct()
    if change_log.exists:
        new_changes = new_changes.join(change_log.read(), "change_id", "left_anti")
    draft = change_log.draft(
        validate_changes(new_changes).withColumn("ano", F.year("mes_ano"))
    )

    valid_changes = change_log.read(change_log.accepted_part(draft))
    # Safe to collect: the result has only one row per calendar month.
    months = [
        month
        for (month,) in valid_changes.select(month_start("mes_ano"))
        .distinct()
        .collect()
    ]
    if change_log.exists:
        valid_changes = valid_changes.union(
            change_log.read(
                change_log.version.partitions("ano", {month.year for month in months})
            )
        )
    yield ChangeSet(
        months,
        standing_changes(valid_changes.where(month_start("mes_ano").isin(months))),
    )
    change_log.publish(draft, change_log.version.folders)


def repartition_by_month(df: DataFrame) -> DataFrame:
    """Add `month_start` and rebalance on it, so that each month is written as a few evenly sized files."""
    return df.withColumn("month_start", month_start("mes_ano")).hint(
        "rebalance", "month_start"
    )


def merge_reading_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge corrections into `<output>/readings`, upserting and deleting by installation and month.

    The table is initialized from the source readings. A merge atomically rewrites only the month partitions
    affected by new changes, so readers never see a partial update.
    """
    tables = load_tables(spark, source, "readings", "reading_changes")
    folder = resolve_job_folder(spark, output, "merge_reading_changes")
    table = PublishedTable(spark, f"{folder}/readings", ["month_start"])
    if not table.exists:
        table.replace(
            repartition_by_month(
                tables.readings.selectExpr("*", "bigint(NULL) AS change_id")
            )
        )
    with taking_in(tables.reading_changes, folder) as change_set:
        if change_set.months:
            partitions = table.version.partitions("month_start", change_set.months)
            table.replace_partitions(
                partitions,
                repartition_by_month(
                    apply_changes(table.read(partitions), change_set.standing)
                ),
            )
    return table.read().select(*READING_COLUMNS, "change_id")


def restatement_deltas(spark: SparkSession, source: Source) -> DataFrame:
    """Return the energy delta for each installation-month changed by corrections."""
    tables = load_tables(spark, source, "readings", "reading_changes")
    # The effective change fully determines its installation-month, and all other months are unchanged.
    after = normalize_readings(standing_changes(tables.reading_changes)).selectExpr(
        *INSTALLATION_MONTH_KEY,
        f"IF(change_type = 'upsert', {RECEIVED_KWH}, NULL) AS kwh_after",
    )
    before = monthly_totals(tables.readings).withColumnRenamed(
        "total_kwh", "kwh_before"
    )
    kind_sql = "CASE WHEN kwh_before IS NULL THEN 'added' WHEN kwh_after IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        after.join(before.hint("merge"), INSTALLATION_MONTH_KEY, "left")
        .where("kwh_before IS DISTINCT FROM kwh_after")
        .selectExpr(
            *INSTALLATION_MONTH_KEY,
            "kwh_before",
            "kwh_after",
            "coalesce(kwh_after, 0) - coalesce(kwh_before, 0) AS delta_kwh",
            f"{kind_sql} AS kind",
        )
    )
