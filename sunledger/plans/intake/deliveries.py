"""File ingestion for delivered readings and archived reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.columns import (
    DETAIL_SECTION,
    GENERATION_SECTION,
    QUARANTINE_REASON,
    READING_INSTALLATION,
    READING_COLUMNS,
    RECEIVED_KWH,
)
from sunledger.operators.cleaning import normalize_readings
from sunledger.operators.reports import parse_reports
from sunledger.session import run_concurrently
from sunledger.sources.deliveries import read_delivery_stream
from sunledger.sources.documents import REQUEST_HEADER, deserialize_documents
from sunledger.sources.published import PublishedTable, TableWithQuarantine, store
from sunledger.sources.workspace import resolve_job_folder, stage, temporary_stages
from sunledger.streaming.runner import Sink, run_streams

_QUARANTINE_REASON_SQL = f"""
    CASE WHEN malformed_record IS NOT NULL THEN 'malformed'
         WHEN coalesce({READING_INSTALLATION}, '') = '' THEN 'no_installation'
         WHEN mes_ano IS NULL THEN 'no_month'
         WHEN {RECEIVED_KWH} IS NULL THEN 'unreadable'
    END"""


def ingest_reading_files(
    spark: SparkSession,
    deliveries: str,
    output: str | None = None,
    *,
    line_end: str | None = None,
) -> DataFrame:
    """Append valid records from newly delivered files to `<output>/readings`, and quarantine invalid ones.

    Returns every record loaded so far with its status. Each file is loaded exactly once, even across restarts.
    A file with unexpected header columns fails the job until the file is fixed.
    """
    folder = resolve_job_folder(spark, output, "ingest_reading_files")
    table = TableWithQuarantine(spark, f"{folder}/readings")
    records = (
        normalize_readings(read_delivery_stream(spark, deliveries, line_end))
        .withColumn(QUARANTINE_REASON, F.expr(_QUARANTINE_REASON_SQL))
        .selectExpr(
            *READING_COLUMNS,
            f"IF({QUARANTINE_REASON} IS NULL, {RECEIVED_KWH}, NULL) AS {RECEIVED_KWH}",
            "year(mes_ano) AS ano",
            "malformed_record",
            QUARANTINE_REASON,
        )
    )
    run_streams(folder, Sink("readings", records, table.append_batch))
    return table.read().selectExpr(
        *READING_COLUMNS,
        f"coalesce({QUARANTINE_REASON}, 'accepted') AS status",
        RECEIVED_KWH,
    )


def read_report_documents(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Parse an archive of requested reports into typed rows, and return the statement detail rows.

    `archive` is a published folder of reports, or a plain folder of files in the same line format. The job writes
    the tables `details`, `generation` and `quarantine`. A malformed document yields no detail or generation rows.
    """
    archive_table = PublishedTable(spark, archive)
    lines = (
        archive_table.read()
        if archive_table.exists
        else spark.read.text(str(archive), recursiveFileLookup=True)
    )
    folder = resolve_job_folder(spark, output, "read_report_documents")
    with temporary_stages():
        reports = stage(
            parse_reports(
                deserialize_documents(lines, REQUEST_HEADER).select(
                    "request_id", "report_json"
                )
            )
        )
        outputs = {
            "details": reports.selectExpr("request_id", f"inline({DETAIL_SECTION})"),
            "generation": reports.selectExpr(
                "request_id", f"inline({GENERATION_SECTION})"
            ),
            "quarantine": reports.where("broken_text IS NOT NULL").select(
                "request_id", "broken_text"
            ),
        }
        details, _, _ = run_concurrently(
            spark, lambda name: store(outputs[name], f"{folder}/{name}"), outputs
        )
    return details
