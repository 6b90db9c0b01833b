"""Streaming jobs that build statements and reports incrementally."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.columns import KWH_TEXT_COLUMNS, READING_INSTALLATION, GENERATING_UNIT
from sunledger.operators.reports import (
    REPORT_TABLES,
    request_documents,
    with_report_totals,
)
from sunledger.operators.scope import build_bucket_lookup, prune_by_keys
from sunledger.operators.statement import (
    SUBSCRIPTION_TABLES,
    select_storage_columns,
    price_readings,
    build_subscriptions,
)
from sunledger.sources.documents import REQUEST_HEADER, DocumentTable
from sunledger.sources.published import TableWithQuarantine
from sunledger.sources.tables import Source, Tables, load_tables
from sunledger.sources.workspace import resolve_job_folder, stage
from sunledger.streaming.runner import REPLAY_FEED, Feed, Sink, run_streams


def stream_statement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Append statement rows for incoming readings to `<output>/statement`, no matter how late they arrive.

    Subscriptions are built once at job startup. The streaming query is stateless.
    """
    tables = load_tables(spark, source, *SUBSCRIPTION_TABLES, "plan_history")
    folder = resolve_job_folder(spark, output, "stream_statement")
    table = TableWithQuarantine(spark, f"{folder}/statement")
    subscriptions = stage(build_subscriptions(tables))

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        affected_df = prune_by_keys(
            subscriptions, "instalacao", readings.select(READING_INSTALLATION)
        )
        table.append_batch(
            select_storage_columns(
                price_readings(readings, affected_df, tables.tariffs)
            ),
            batch_id,
        )

    run_streams(
        folder,
        Sink("statement", feed.open(spark, "readings", source, folder), write_batch),
        every=feed.every,
    )
    return table.accepted().drop(*KWH_TEXT_COLUMNS)


def stream_report_requests(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Write exactly one plant report to `<output>/reports` for each incoming request.

    Readings and generation are bucketed once at job startup, and each micro-batch reads only the buckets it needs.
    """
    tables = load_tables(spark, source, *REPORT_TABLES)
    folder = resolve_job_folder(spark, output, "stream_report_requests")
    table = DocumentTable(spark, f"{folder}/reports", REQUEST_HEADER)
    subscriptions = stage(build_subscriptions(tables))
    lookup_readings = build_bucket_lookup(tables.readings, READING_INSTALLATION)
    lookup_generation = build_bucket_lookup(tables.generation, GENERATING_UNIT)

    def write_batch(requests: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            batch_tables = Tables(
                readings=lookup_readings(
                    requests.selectExpr("explode(installations) AS instalacao")
                ),
                generation=lookup_generation(requests.select(GENERATING_UNIT)),
                tariffs=tables.tariffs,
            )
            table.append_batch(
                request_documents(requests, subscriptions, batch_tables), batch_id
            )

    requests = feed.open(spark, "report_requests", source, folder)
    run_streams(folder, Sink("reports", requests, write_batch), every=feed.every)
    return with_report_totals(table.documents())
