"""Validation and cleaning jobs for individual tables."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.columns import READING_INSTALLATION, RECEIVED_KWH
from sunledger.operators import cleaning, history
from sunledger.sources.tables import Source, load_table


def checked_table(
    spark: SparkSession, source: Source, *, name: str = "readings"
) -> DataFrame:
    """Load a source table with its declared schema."""
    return load_table(spark, name, source)


def key_installations(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each subscriber's installation key from the composite tax id and installation field."""
    subscribers = cleaning.key_installations(load_table(spark, "beneficiaries", source))
    return subscribers.select("id_beneficiario", "cpf_numero_instalacao", "instalacao")


def normalize_readings(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Add period labels and integer kWh to each reading. With `strict`, fail on an unparseable value and report it."""
    df = cleaning.label_periods(
        cleaning.normalize_readings(
            load_table(spark, "readings", source), strict=strict
        )
    )
    return df.select(
        READING_INSTALLATION,
        "mes_ano",
        "ano",
        "semestre",
        "fora_ponta_int",
        "ponta_int",
        RECEIVED_KWH,
    )


def label_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Label each reading with its reporting year and semester."""
    df = cleaning.label_periods(load_table(spark, "readings", source))
    return df.select(READING_INSTALLATION, "mes_ano", "ano", "semestre")


def latest_plan_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest history record for each plan and calendar month."""
    return history.latest_plan_per_month(load_table(spark, "plan_history", source))
