"""Build and parse plant reports: JSON documents with a statement section and a generation section."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.columns import (
    DETAIL_FIELDS,
    DETAIL_SECTION,
    GENERATION_FIELDS,
    GENERATION_SECTION,
    READING_INSTALLATION,
    RECEIVED_KWH,
    GENERATING_UNIT,
)
from sunledger.functions.periods import month_label
from sunledger.operators.documents import JSON_OPTIONS, json_document
from sunledger.operators.scope import prune_by_keys
from sunledger.operators.skew import salted_join
from sunledger.operators.statement import (
    STATEMENT_TABLES,
    accepted,
    price_readings,
    statement,
)
from sunledger.sources.documents import with_bucket
from sunledger.sources.schemas import to_ddl
from sunledger.sources.tables import Tables
from sunledger.sources.workspace import stage

REPORT_TABLES = (*STATEMENT_TABLES, "generation")
REPORT_TOTALS = ("detail_records", "generation_records", "total_kwh")


def generation_series(generation: DataFrame, unit: str | None = None) -> DataFrame:
    """Build the generation section for one unit or all units: raw kWh strings with their month and year."""
    df = (
        generation if unit is None else generation.where(F.col(GENERATING_UNIT) == unit)
    )
    return df.select(
        GENERATING_UNIT,
        month_label("mes_ano").alias("mes_ano"),
        F.year("mes_ano").alias("ano"),
        F.col("fora_ponta_kwh").alias("total_kwh_gerado"),
    )


def plant_documents(tables: Tables, part_size: int) -> DataFrame:
    """Build each plant's full report in parts of roughly `part_size` records, clustered by storage `bucket`."""
    units = tables.plants.select("id_tbl_usina", GENERATING_UNIT)
    sections = {
        DETAIL_SECTION: statement(tables).selectExpr("id_tbl_usina", *DETAIL_FIELDS),
        GENERATION_SECTION: salted_join(
            generation_series(tables.generation), units, GENERATING_UNIT, both=True
        ),
    }
    bucketed_sections = {
        name: with_bucket(df, "id_tbl_usina") for name, df in sections.items()
    }
    return json_document(
        bucketed_sections,
        ["bucket", "id_tbl_usina"],
        with_bucket(units, "id_tbl_usina"),
        part_size,
    )


def request_documents(
    requests: DataFrame, subscriptions: DataFrame, tables: Tables
) -> DataFrame:
    """Build one complete report per request, given the portfolio's `build_subscriptions` output.

    Requests are joined to subscriptions first, so only the requested readings are priced.
    """
    key_cols = ["request_id", "requested_at"]
    requested_installations = requests.selectExpr(
        *key_cols,
        "nome_usina",
        "min_year",
        "explode(array_distinct(installations)) AS instalacao",
    )
    matched_subscriptions = stage(
        salted_join(
            requested_installations,
            subscriptions,
            ["nome_usina", "instalacao"],
            both=True,
        )
    )
    readings = prune_by_keys(
        tables.readings,
        READING_INSTALLATION,
        matched_subscriptions.select("instalacao"),
    )
    details = accepted(price_readings(readings, matched_subscriptions, tables.tariffs))
    units = requests.select(*key_cols, GENERATING_UNIT)
    sections = {
        DETAIL_SECTION: details.where("ano >= min_year").selectExpr(
            *key_cols, *DETAIL_FIELDS
        ),
        GENERATION_SECTION: salted_join(
            generation_series(tables.generation), units, GENERATING_UNIT, both=True
        ),
    }
    return json_document(sections, key_cols, requests)


def with_report_totals(documents: DataFrame) -> DataFrame:
    """Add the record counts and total kWh of each `report_json`, parsing only the required fields."""
    schema = f"{DETAIL_SECTION} array<struct<{RECEIVED_KWH} bigint>>, {GENERATION_SECTION} array<struct<ano int>>"
    return documents.withColumn(
        "report", F.from_json("report_json", schema, {"mode": "FAILFAST"})
    ).selectExpr(
        *documents.columns,
        f"coalesce(array_size(report.{DETAIL_SECTION}), 0L) AS detail_records",
        f"coalesce(array_size(report.{GENERATION_SECTION}), 0L) AS generation_records",
        f"coalesce(reduce(report.{DETAIL_SECTION}.{RECEIVED_KWH}, 0L, (total, kwh) -> total + kwh), 0) AS total_kwh",
    )


def parse_reports(documents: DataFrame) -> DataFrame:
    """Replace `report_json` with its two typed sections, or with `broken_text` if it is not exactly one valid report."""
    report_schema = (
        f"{DETAIL_SECTION} array<struct<{to_ddl(DETAIL_FIELDS)}>>, "
        f"{GENERATION_SECTION} array<struct<{to_ddl(GENERATION_FIELDS)}>>"
    )
    # Spark stops parsing after the first JSON value. It only reaches the `complete` sentinel if there is exactly one.
    wrapped_json = F.concat(
        F.lit('{"report":'), "report_json", F.lit(',"complete":true}')
    )
    options = {
        **JSON_OPTIONS,
        "columnNameOfCorruptRecord": "fault",
        "allowSingleQuotes": "false",
    }
    parsed = F.from_json(
        wrapped_json,
        f"report struct<{report_schema}>, complete boolean, fault string",
        options,
    )
    is_valid_sql = (
        "parsed.complete AND parsed.fault IS NULL AND parsed.report IS NOT NULL"
    )
    return documents.withColumn("parsed", parsed).selectExpr(
        *(column for column in documents.columns if column != "report_json"),
        f"IF({is_valid_sql}, parsed.report.{DETAIL_SECTION}, NULL) AS {DETAIL_SECTION}",
        f"IF({is_valid_sql}, parsed.report.{GENERATION_SECTION}, NULL) AS {GENERATION_SECTION}",
        f"IF({is_valid_sql}, NULL, report_json) AS broken_text",
    )
