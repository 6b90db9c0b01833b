"""Jobs that format monthly energy as nested records and JSON for downstream applications."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.columns import GENERATING_UNIT
from sunledger.operators import documents
from sunledger.operators.enrich import semester_prices
from sunledger.operators.monthly import monthly_totals, plant_month_generation
from sunledger.operators.reports import generation_series
from sunledger.operators.skew import lookup_join
from sunledger.sources.tables import Source, load_table, load_tables


def json_records(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each row of the generation section as a JSON object."""
    series = generation_series(load_table(spark, "generation", source))
    return documents.json_records(series).select(GENERATING_UNIT, "record_json")


def nest_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per installation, with its monthly energy in a chronologically sorted array."""
    return documents.nest_rows(
        monthly_totals(load_table(spark, "readings", source)), "months", ["instalacao"]
    )


def json_document(spark: SparkSession, source: Source) -> DataFrame:
    """Build one JSON document per plant with its monthly generation and utility prices, or `{}` if it has neither."""
    tables = load_tables(spark, source, "plants", "generation", "tariffs")
    monthly_generation = plant_month_generation(tables.plants, tables.generation)
    plant_utilities = tables.plants.selectExpr(
        "id_tbl_usina", "tbl_concessionaria_id_concessionaria AS id_concessionaria"
    )
    sections = {
        "months": monthly_generation.select(
            "id_tbl_usina", "month_start", "generated_kwh"
        ),
        "prices": lookup_join(
            plant_utilities, semester_prices(tables.tariffs), "id_concessionaria"
        ),
    }
    return documents.json_document(sections, ["id_tbl_usina"], tables.plants)
