"""Plant reports as JSON documents: for one scope, for every stored request, and for every plant."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.columns import DETAIL_FIELDS, DETAIL_SECTION, GENERATION_SECTION
from sunledger.operators import reports
from sunledger.operators.documents import json_document
from sunledger.operators.reports import REPORT_TABLES, REPORT_TOTALS, with_report_totals
from sunledger.operators.scope import Scope, apply_scope
from sunledger.operators.statement import build_flagged_statement, build_subscriptions
from sunledger.plans import defaults
from sunledger.plans.statements.portfolio import publish_statement
from sunledger.sources.documents import PLANT_HEADER, REQUEST_HEADER, DocumentTable
from sunledger.sources.published import PublishedTable
from sunledger.sources.tables import Source, load_table, load_tables
from sunledger.sources.workspace import resolve_job_folder, temporary_stages


def generation_series(
    spark: SparkSession, source: Source, *, generating_unit: str | None = None
) -> DataFrame:
    """Return the report's generation section, optionally filtered to one generating unit."""
    return reports.generation_series(
        load_table(spark, "generation", source), generating_unit
    )


def plant_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    plant_name: str | None = defaults.PLANT_NAME,
    installations: Collection[str] | None = defaults.INSTALLATIONS,
    min_year: int | None = defaults.MIN_YEAR,
    generating_unit: str = defaults.GENERATING_UNIT,
) -> DataFrame:
    """Write one JSON document with a plant's generation and the statement for the given installations.

    The document is written to `<output>/report`, and its statement rows, along with the quarantined rows, to
    `<output>/statement`. The document is a single value; use `export_plant_reports` to write whole plants in parts.
    """
    tables = load_tables(spark, source, *REPORT_TABLES)
    folder = resolve_job_folder(spark, output, "plant_report")
    statement = build_flagged_statement(
        apply_scope(tables, Scope(plant_name, installations, min_year))
    )
    details = publish_statement(statement, folder, list(DETAIL_FIELDS))
    generation = reports.generation_series(tables.generation, generating_unit)

    report = PublishedTable(spark, f"{folder}/report", file_format="text")
    report.replace(
        json_document({DETAIL_SECTION: details, GENERATION_SECTION: generation})
    )
    return with_report_totals(report.read())


def requested_reports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the report for every stored request, each with its own plant, installations, year and unit.

    Each request produces one document in `<output>/reports` and one row in the result.
    """
    tables = load_tables(spark, source, *REPORT_TABLES, "report_requests")
    table = DocumentTable(
        spark,
        f"{resolve_job_folder(spark, output, 'requested_reports')}/reports",
        REQUEST_HEADER,
    )
    with temporary_stages():
        table.replace(
            reports.request_documents(
                tables.report_requests, build_subscriptions(tables), tables
            )
        )
    return with_report_totals(table.documents().select("request_id", "report_json"))


def export_plant_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    part_size: int = 10_000,
    compression: str | None = "gzip",
) -> DataFrame:
    """Publish every plant's full report, splitting large ones into parts, and return a manifest built from the files.

    The documents are written to `<output>/reports` and the manifest to `<output>/manifest`. Neither is published
    until every document has been written and read back. Every record repeats its JSON keys, so uncompressed
    output (`compression=None`) is dozens of times larger than the source tables.
    """
    tables = load_tables(spark, source, *REPORT_TABLES)
    folder = resolve_job_folder(spark, output, "export_plant_reports")
    documents = DocumentTable(spark, f"{folder}/reports", PLANT_HEADER, compression)
    with temporary_stages():
        documents_draft = documents.draft_gathered(
            reports.plant_documents(tables, part_size)
        )

    parts = with_report_totals(documents.documents(documents_draft))
    totals = parts.groupBy("id_tbl_usina").agg(
        *(F.sum(name).alias(name) for name in REPORT_TOTALS)
    )
    manifest = PublishedTable(spark, f"{folder}/manifest")
    manifest_draft = manifest.draft(
        tables.plants.select("id_tbl_usina", "nome_usina").join(totals, "id_tbl_usina")
    )
    documents.publish(documents_draft)
    manifest.publish(manifest_draft)
    return manifest.read()
