"""Statement table maintenance: incremental refresh from corrections and backfill by semester."""

import math
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.columns import RECEIVED_KWH, STATEMENT_COLUMNS, VARIANCE
from sunledger.functions.periods import month_start, semester_label, semester_no
from sunledger.operators.corrections import (
    apply_changes,
    filter_unchanged,
    upserted_readings,
)
from sunledger.operators.enrich import semester_tariffs
from sunledger.operators.sizes import fits_one_task
from sunledger.operators.skew import lookup_join
from sunledger.operators.statement import (
    STATEMENT_TABLES,
    select_storage_columns,
    price_readings,
    build_subscriptions,
)
from sunledger.plans import defaults
from sunledger.plans.intake.corrections import repartition_by_month, taking_in
from sunledger.session import run_concurrently
from sunledger.sources.published import TableWithQuarantine, TableVersion
from sunledger.sources.tables import Source, Tables, load_tables
from sunledger.sources.workspace import resolve_job_folder, stage, temporary_stages

# Maximum number of changed installation-months per broadcast.
_MAX_BROADCAST_CHANGES = 500_000


def refresh_statement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoffs: Sequence[date | None] = (date(defaults.CLOSED_YEAR + 1, 1, 1), None),
) -> DataFrame:
    """Incrementally apply corrections to the statement, overwriting only the affected month partitions.

    Each cutoff triggers one run that ingests the changes issued before it; `None` ingests all changes. By default
    the statement is published as of the year-end close and then brought up to date. The first run does a full
    load. Later runs price only the corrected readings and never rescan the others.

    Statement rows are several times wider than readings, so for large tables they are written by the task that
    priced or read them, avoiding a shuffle.
    """
    tables = load_tables(spark, source, *STATEMENT_TABLES, "reading_changes")
    folder = resolve_job_folder(spark, output, "refresh_statement")
    table = TableWithQuarantine(spark, f"{folder}/statement", "month_start", "zstd")
    subscriptions = stage(build_subscriptions(tables))
    for cutoff in cutoffs:
        changes = tables.reading_changes
        if cutoff is not None:
            changes = changes.where(f"changed_at < TIMESTAMP_NTZ'{cutoff.isoformat()}'")
        with taking_in(changes, folder) as change_batch, temporary_stages():
            if not table.exists:
                statement_df = _price_for_storage(
                    apply_changes(tables.readings, stage(change_batch.standing)),
                    subscriptions,
                    tables,
                )
                table.replace(
                    repartition_by_month(statement_df)
                    if fits_one_task(tables.readings)
                    else _with_month_start(statement_df)
                )
            elif change_batch.months:
                effective_changes = stage(change_batch.standing)
                affected_partitions = table.version.partitions(
                    "month_start", change_batch.months
                )
                corrected_df = _price_for_storage(
                    upserted_readings(effective_changes), subscriptions, tables
                )
                table.replace_partitions(
                    affected_partitions,
                    repartition_by_month(corrected_df),
                    *_iter_unchanged_rows(table, effective_changes),
                )
    return table.accepted().selectExpr(*STATEMENT_COLUMNS)


def backfill_statement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_limits: Sequence[int | None] = (2, None),
    semesters_at_once: int = 4,
) -> DataFrame:
    """Backfill the statement by semester, oldest first, and return control totals from the stored table.

    Each limit triggers one run that stops after that many non-empty semesters; `None` processes all remaining ones.
    The default is a two-semester pilot followed by the rest. Each run resumes from the progress ledger, which is
    committed atomically with each semester's rows. Readings are scanned once and staged by pending semester.
    """
    tables = load_tables(spark, source, *STATEMENT_TABLES)
    table = TableWithQuarantine(
        spark,
        f"{resolve_job_folder(spark, output, 'backfill_statement')}/statement",
        "semestre",
    )
    with temporary_stages():
        subscriptions = stage(build_subscriptions(tables))
        pending_readings = _stage_pending_readings(tables, table)
        # Safe to collect: one row per semester.
        semesters = sorted(
            pending_readings.select("semester_start", semester_label("semester_start"))
            .distinct()
            .collect()
        )
        readings_by_semester = {
            label: pending_readings.where(F.col("semester_start") == start)
            for start, label in semesters
        }
        for limit in run_limits:
            _backfill(
                table,
                tables,
                subscriptions,
                readings_by_semester,
                math.inf if limit is None else limit,
                semesters_at_once,
            )
        if not table.exists:
            table.replace(
                _price_for_storage(pending_readings.limit(0), subscriptions, tables),
                ledger={},
            )
    return _compute_control_totals(table)


def _price_for_storage(
    readings: DataFrame, subscriptions: DataFrame, tables: Tables
) -> DataFrame:
    return select_storage_columns(
        price_readings(readings, subscriptions, tables.tariffs)
    )


def _with_month_start(df: DataFrame) -> DataFrame:
    return df.withColumn("month_start", month_start("mes_ano"))


def _iter_unchanged_rows(
    table: TableWithQuarantine, effective_changes: DataFrame
) -> Iterator[DataFrame]:
    """Yield the unchanged rows of the affected partitions, in batches of months.

    Rows are filtered during the scan. A month is shuffled only if its changes alone exceed the broadcast limit.
    """
    for months, change_count in _batch_changed_months(effective_changes):
        existing_df = table.read(table.version.partitions("month_start", months))
        batch_changes = effective_changes.where(F.col("month_start").isin(months))
        if change_count <= _MAX_BROADCAST_CHANGES:
            yield _with_month_start(
                select_storage_columns(
                    filter_unchanged(batch_changes, existing_df, few=True)
                )
            )
        else:
            yield repartition_by_month(
                select_storage_columns(filter_unchanged(batch_changes, existing_df))
            )


def _batch_changed_months(
    effective_changes: DataFrame,
) -> Iterator[tuple[list[date], int]]:
    """Yield `(months, change count)` batches, keeping each within the broadcast limit where possible."""
    months, total = [], 0
    # Safe to collect: one row per month.
    for month, count in sorted(
        effective_changes.groupBy("month_start").count().collect()
    ):
        if months and total + count > _MAX_BROADCAST_CHANGES:
            yield months, total
            months, total = [], 0
        months.append(month)
        total += count
    if months:
        yield months, total


def _stage_pending_readings(tables: Tables, table: TableWithQuarantine) -> DataFrame:
    """Stage readings for semesters that have a tariff and are not in the ledger, partitioned by `semester_start`."""
    semester_start = F.make_date("ano", 6 * F.col("semester_no") - 5, F.lit(1))
    tariff_semesters = (
        semester_tariffs(tables.tariffs).select("ano", "semester_no").distinct()
    )
    readings = tables.readings.where(
        ~semester_label("mes_ano").isin(list(table.version.note.get("ledger", {})))
    )
    keyed_readings = readings.withColumns(
        {"ano": F.year("mes_ano"), "semester_no": semester_no("mes_ano")}
    )
    pending_readings = lookup_join(
        keyed_readings, tariff_semesters, tariff_semesters.columns
    ).select(*readings.columns, semester_start.alias("semester_start"))
    return stage(pending_readings, partition_by="semester_start")


def _backfill(
    table: TableWithQuarantine,
    tables: Tables,
    subscriptions: DataFrame,
    readings_by_semester: dict[str, DataFrame],
    limit: float,
    max_concurrency: int,
) -> None:
    def write_draft(label: str) -> TableVersion:
        with temporary_stages():
            return table.draft(
                _price_for_storage(readings_by_semester[label], subscriptions, tables)
            )

    ledger = table.version.note.get("ledger", {})
    run_number = max(ledger.values(), default=0) + 1
    while batch := [label for label in readings_by_semester if label not in ledger][
        : min(max_concurrency, limit)
    ]:
        for label, draft_version in zip(
            batch,
            run_concurrently(subscriptions.sparkSession, write_draft, batch),
            strict=True,
        ):
            ledger = ledger | {label: run_number}
            table.publish(draft_version, table.version.folders, ledger=ledger)
            if table.accepted_part(draft_version).folders:
                limit -= 1


def _compute_control_totals(table: TableWithQuarantine) -> DataFrame:
    ledger = table.version.note["ledger"]
    run_map_entries = ", ".join(
        f"'{label}', {run_number}" for label, run_number in ledger.items()
    )
    return (
        table.accepted()
        .groupBy("semestre")
        .agg(
            F.expr("count(*) AS statement_rows"),
            F.expr("count(DISTINCT id_beneficiario) AS subscribers"),
            F.expr(f"sum({RECEIVED_KWH}) AS total_kwh"),
            F.expr(f"coalesce(sum({VARIANCE}), 0) AS variance_kwh"),
            F.expr(
                f"CAST(map({run_map_entries}) AS map<string, int>)[semestre] AS written_by_run"
            ),
        )
    )
