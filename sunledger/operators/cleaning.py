"""Parse raw source strings into keys, numbers and period labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.columns import READING_COLUMNS, RECEIVED_KWH
from sunledger.functions.periods import semester_label
from sunledger.functions.texts import installation_of, whole_kwh


def key_installations(beneficiaries: DataFrame) -> DataFrame:
    """Add `instalacao`, the installation extracted from each subscriber's composite key."""
    return beneficiaries.withColumn(
        "instalacao", installation_of("cpf_numero_instalacao")
    )


def with_received_energy(readings: DataFrame) -> DataFrame:
    """Add the sum of each reading's integer off-peak and peak kWh; null if either is null or the sum overflows."""
    return readings.withColumn(RECEIVED_KWH, F.try_add("fora_ponta_int", "ponta_int"))


def normalize_readings(readings: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse both kWh strings into the integer columns `fora_ponta_int` and `ponta_int`, and add their total.

    An unparseable reading gets a null total. With `strict`, the job instead fails with an error identifying it.
    """
    kwh_columns = {
        "fora_ponta_int": whole_kwh("fora_ponta_kwh"),
        "ponta_int": whole_kwh("ponta_kwh"),
    }
    normalized = with_received_energy(readings.withColumns(kwh_columns))
    if not strict:
        return normalized
    error_message = F.concat(
        F.lit("unreadable kWh text in reading "), F.to_json(F.struct(*READING_COLUMNS))
    )
    # Assert in a filter because a column could be pruned by a later projection.
    return normalized.where(
        F.assert_true(F.isnotnull(RECEIVED_KWH), error_message).isNull()
    )


def label_periods(df: DataFrame, date_column: str = "mes_ano") -> DataFrame:
    """Add the year (`ano`) and semester label (`semestre`) derived from `date_column`."""
    return df.withColumns(
        {"ano": F.year(date_column), "semestre": semester_label(date_column)}
    )
