"""Report scope filters as standalone jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from sunledger.columns import READING_INSTALLATION
from sunledger.operators import scope
from sunledger.plans import defaults
from sunledger.sources.tables import Source, load_table


def filter_installations(
    spark: SparkSession, source: Source, *, installations: Collection[str] | None = None
) -> DataFrame:
    """Filter readings to the given installations, defaulting to those listed in any report request."""
    readings = load_table(spark, "readings", source)
    if installations is not None:
        return scope.filter_installations(readings, installations, READING_INSTALLATION)
    requested_installations = load_table(spark, "report_requests", source).selectExpr(
        "explode(installations)"
    )
    return scope.filter_installations(
        readings, requested_installations, READING_INSTALLATION
    )


def filter_from_year(
    spark: SparkSession, source: Source, *, min_year: int = defaults.MIN_YEAR
) -> DataFrame:
    """Filter readings to `min_year` and later."""
    return scope.filter_from_year(load_table(spark, "readings", source), min_year)


def filter_plant(
    spark: SparkSession, source: Source, *, plant_name: str | None = None
) -> DataFrame:
    """Filter plants by name, defaulting to those named in any report request."""
    plants = load_table(spark, "plants", source)
    if plant_name is not None:
        return scope.filter_plant(plants, plant_name)
    return scope.filter_plant(
        plants, load_table(spark, "report_requests", source).select("nome_usina")
    )


def filter_installation_number(
    spark: SparkSession,
    source: Source,
    *,
    installation_number: int = defaults.INSTALLATION_NUMBER
) -> DataFrame:
    """Filter readings by installation number, ignoring any padding in the stored string."""
    return scope.filter_installation_number(
        load_table(spark, "readings", source), installation_number
    )
