"""Join subscribers to their readings, plans, plants, partners and tariffs.

Joins are inner unless a left join is requested, and duplicate join keys fan out. The partner and tariff tables do
not grow with the portfolio, so they are broadcast after a size check. All other tables grow and can have
hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.columns import KWH, PLAN_ID, READING_INSTALLATION, TARIFF
from sunledger.functions.periods import semester_no
from sunledger.operators.sizes import estimate_partition_count
from sunledger.operators.skew import lookup_join, salted_join

TARIFF_PERIOD = ["id_concessionaria", "ano", "semester_no"]


def join_readings(subscribers: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each reading to every subscriber whose `instalacao` exactly matches the reading's installation."""
    keyed_readings = readings.withColumnRenamed(READING_INSTALLATION, "instalacao")
    # Hint a sort-merge join: Spark overestimates the joined subscribers so much that it would broadcast the readings.
    return salted_join(
        keyed_readings,
        subscribers.hint("merge"),
        "instalacao",
        both=True,
        tasks=estimate_partition_count(keyed_readings, subscribers),
    )


def join_summaries(subscribers: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join subscribers to aggregated readings, which have at most one row per `instalacao` and month."""
    return salted_join(
        subscribers,
        summaries.hint("merge"),
        "instalacao",
        tasks=estimate_partition_count(subscribers, summaries),
    )


def attach_plan(
    subscribers: DataFrame, plans: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the columns of each subscriber's current plan."""
    return salted_join(subscribers, plans, PLAN_ID, how)


def attach_quota(subscribers: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add `quota_kwh`: the subscriber's override, falling back to the plan's kWh."""
    joined_df = subscribers.join(overrides, "id_beneficiario", "left")
    return joined_df.withColumn("quota_kwh", F.coalesce("kwh_override", KWH))


def attach_partner(
    subscribers: DataFrame, partners: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ID (`id_parceiros`) and name (`parceiro`) of each subscriber's partner."""
    partner_lookup = partners.selectExpr(
        "id_parceiros AS tbl_parceiro_id_parceiros", "id_parceiros", "nome AS parceiro"
    )
    return lookup_join(subscribers, partner_lookup, "tbl_parceiro_id_parceiros", how)


def linked_plants(plant_links: DataFrame, plants: DataFrame) -> DataFrame:
    """Return `id_beneficiario` and the plant's ID, name and utility for each link to an existing plant."""
    links = plant_links.selectExpr(
        "tbl_beneficiario_id_beneficiario AS id_beneficiario",
        "tbl_usina_id_tbl_usina AS id_tbl_usina",
    )
    plant_details = plants.selectExpr(
        "id_tbl_usina",
        "nome_usina",
        "tbl_concessionaria_id_concessionaria AS id_concessionaria",
    )
    return salted_join(links, plant_details, "id_tbl_usina")


def attach_plants(
    subscribers: DataFrame, plant_links: DataFrame, plants: DataFrame
) -> DataFrame:
    """Return one row per subscriber and plant link, with the plant's ID, name and utility."""
    linked_subscriber_ids = plant_links.selectExpr(
        "tbl_beneficiario_id_beneficiario AS id_beneficiario"
    )
    return salted_join(
        linked_plants(plant_links, plants),
        subscribers,
        "id_beneficiario",
        like=linked_subscriber_ids,
    )


def semester_tariffs(tariffs: DataFrame) -> DataFrame:
    """Return the tariffs with a utility, a year and a valid semester, using the statement's column names."""
    valid_tariffs = tariffs.where(
        "id_concessionaria IS NOT NULL AND ano IS NOT NULL AND semestre IN (1, 2)"
    )
    return valid_tariffs.selectExpr(
        "id_concessionaria",
        "ano",
        "semestre AS semester_no",
        f"valor_medio_kwh AS {TARIFF}",
    )


def semester_prices(tariffs: DataFrame) -> DataFrame:
    """Return the lowest positive tariff per utility and semester as `price`."""
    positive_tariffs = semester_tariffs(tariffs).where(f"{TARIFF} > 0")
    return positive_tariffs.groupBy(*TARIFF_PERIOD).agg(F.min(TARIFF).alias("price"))


def attach_tariff(df: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add the tariff of the plant's utility for the semester containing `mes_ano`."""
    period_df = df.withColumns(
        {"ano": F.year("mes_ano"), "semester_no": semester_no("mes_ano")}
    )
    return lookup_join(period_df, semester_tariffs(tariffs), TARIFF_PERIOD)
