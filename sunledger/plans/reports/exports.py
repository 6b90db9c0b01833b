"""Export the full statement as JSON Lines or paginated records, avoiding large documents."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.columns import CURRENT_DETAIL_COLUMNS, RECEIVED_KWH, VARIANCE
from sunledger.operators.documents import json_records, nest_pages
from sunledger.operators.statement import STATEMENT_TABLES, statement
from sunledger.plans.statements.portfolio import current_plan_statement
from sunledger.sources.published import PublishedTable
from sunledger.sources.tables import Source, load_tables
from sunledger.sources.workspace import resolve_job_folder


def statement_json_lines(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    compression: str | None = "gzip",
) -> DataFrame:
    """Export the current-plan statement to `<output>/lines` as JSON Lines, partitioned by year.

    The stored statement is also partitioned by year, so each partition is exported directly from its files.
    `compression=None` writes plain text, which is dozens of times larger than the source tables.
    """
    folder = resolve_job_folder(spark, output, "statement_json_lines")
    records = json_records(
        current_plan_statement(spark, source, folder), CURRENT_DETAIL_COLUMNS
    )
    lines = records.select("record_json", "ano")
    # Safe to collect: one row per year. The year is never null, since such rows match no tariff.
    lines_by_year = {
        year: lines.where(f"ano = {year:d}")
        for (year,) in sorted(lines.select("ano").distinct().collect())
    }
    PublishedTable(
        spark, f"{folder}/lines", ["ano"], "text", compression
    ).replace_split(lines.schema, lines_by_year)
    field_count_expr = " + ".join(
        f"int({name} IS NOT NULL)" for name in CURRENT_DETAIL_COLUMNS
    )
    return records.selectExpr(
        "id_beneficiario",
        "id_tbl_usina",
        "mes_ano",
        "record_json",
        f"{field_count_expr} AS field_count",
    )


def nest_statement_pages(
    spark: SparkSession, source: Source, *, page_size: int = 500
) -> DataFrame:
    """Split the statement into ordered pages per plant and year, so large plants can be served in chunks."""
    statement_df = statement(load_tables(spark, source, *STATEMENT_TABLES))
    records = statement_df.selectExpr(
        "id_tbl_usina",
        "ano",
        "mes_ano",
        "id_beneficiario",
        "instalacao",
        RECEIVED_KWH,
        VARIANCE,
    )
    pages = nest_pages(records, "records", ["id_tbl_usina", "ano"], page_size)
    return pages.selectExpr(
        "id_tbl_usina", "ano", "page_no", "size(records) AS record_count", "records"
    )
