"""Filter tables to a report's scope. Passing `None` disables a filter."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.columns import PLAN_ID, READING_INSTALLATION
from sunledger.functions.texts import parse_integer
from sunledger.operators.cleaning import key_installations
from sunledger.operators.sizes import fits_one_task, input_bytes
from sunledger.operators.skew import salted_join
from sunledger.sources.tables import Tables
from sunledger.sources.workspace import stage

# Keys are broadcast as 8-byte hashes.
MAX_PRUNING_KEYS = 1_000_000
BUCKET = "bucket"
BUCKETS = 32

# Maps each table name to its join key and the matching subscriber column.
_SUBSCRIBER_JOIN_KEYS = {
    "readings": (READING_INSTALLATION, "instalacao"),
    "plant_links": ("tbl_beneficiario_id_beneficiario", "id_beneficiario"),
    "quota_overrides": ("id_beneficiario", "id_beneficiario"),
    "plans": (PLAN_ID, PLAN_ID),
    "plan_history": (PLAN_ID, PLAN_ID),
}


@dataclass(frozen=True)
class Scope:
    """Filter criteria for a statement. Strings must match exactly, including case, spaces and leading zeros."""

    plant_name: str | None = None
    installations: Collection[str] | None = None
    min_year: int | None = None
    installation_number: int | None = None


def filter_installations(
    df: DataFrame,
    installations: Collection[str] | DataFrame | None,
    column: str = "instalacao",
) -> DataFrame:
    """Keep the rows whose installation is in the given collection or single-column DataFrame."""
    if installations is None:
        return df
    if isinstance(installations, DataFrame):
        return salted_join(
            df, installations.toDF(column).distinct(), column, "left_semi"
        ).select(*df.columns)
    return df.where(
        F.col(column).isin(
            [installations] if isinstance(installations, str) else list(installations)
        )
    )


def filter_from_year(readings: DataFrame, min_year: int | None) -> DataFrame:
    """Keep the readings from `min_year` onwards, comparing the date directly to allow predicate pushdown."""
    return (
        readings
        if min_year is None
        else readings.where(f"mes_ano >= make_date({min_year:d}, 1, 1)")
    )


def filter_year(readings: DataFrame, year: int) -> DataFrame:
    """Keep the readings or generation rows for one year, using a date range to allow predicate pushdown."""
    return readings.where(
        f"mes_ano BETWEEN make_date({year:d}, 1, 1) AND make_date({year:d}, 12, 31)"
    )


def filter_plant(plants: DataFrame, name: str | DataFrame | None) -> DataFrame:
    """Keep every plant with the given name, or with any name in a single-column DataFrame."""
    if name is None:
        return plants
    if isinstance(name, DataFrame):
        names_df = name.toDF("nome_usina").distinct()
        return salted_join(plants, names_df, "nome_usina", "left_semi").select(
            *plants.columns
        )
    return plants.where(F.col("nome_usina") == name)


def filter_installation_number(readings: DataFrame, number: int | None) -> DataFrame:
    """Keep the readings whose installation equals `number`, ignoring zero or space padding."""
    if number is None:
        return readings
    # The substring predicate is pushed down to the scan, so nearly all rows skip the regex match.
    contains_number = F.col(READING_INSTALLATION).contains(str(abs(number)))
    return readings.where(
        contains_number & (parse_integer(READING_INSTALLATION) == number)
    )


def prune_by_keys(df: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Prune rows that cannot match a small set of join keys, using a broadcast semi join at the scan.

    `keys_df` must have one column. If there are too many keys to broadcast, `df` is returned unchanged. This is
    only an optimization: the downstream join still determines which rows match.
    """
    if input_bytes(df) <= input_bytes(keys_df) or keys_df.count() > MAX_PRUNING_KEYS:
        return df
    key_hashes = keys_df.select(F.xxhash64(*keys_df.columns).alias("_key"))
    return df.join(
        F.broadcast(key_hashes), F.xxhash64(column) == F.col("_key"), "left_semi"
    )


def bucket_of(key: str) -> Column:
    """Hash the `key` column into one of a fixed number of buckets, which determines the row's partition directory."""
    return F.pmod(F.hash(key), F.lit(BUCKETS))


def get_buckets_for_keys(keys_df: DataFrame) -> list[int]:
    """Return the distinct buckets of the keys in a single-column DataFrame."""
    return [
        bucket
        for (bucket,) in keys_df.select(bucket_of(*keys_df.columns))
        .distinct()
        .collect()
    ]


def build_bucket_lookup(df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Prepare a table for repeated lookups. The returned function maps keys to a superset of the matching rows."""
    if fits_one_task(df):
        return lambda keys_df: df
    bucketed_df = stage(df.withColumn(BUCKET, bucket_of(key)), partition_by=BUCKET)
    return lambda keys_df: bucketed_df.where(
        F.col(BUCKET).isin(get_buckets_for_keys(keys_df))
    ).drop(BUCKET)


def apply_scope(tables: Tables, scope: Scope) -> Tables:
    """Filter a statement's input tables to the given scope.

    Plant and installation filters are also propagated to the related tables, so a report on a few
    subscribers in a large portfolio shuffles only their readings, links, plans and history.
    """
    readings = filter_installations(
        tables.readings, scope.installations, READING_INSTALLATION
    )
    scoped_tables = vars(tables) | {
        "readings": filter_installation_number(
            filter_from_year(readings, scope.min_year), scope.installation_number
        ),
        "plants": filter_plant(tables.plants, scope.plant_name),
    }
    subscribers = filter_installations(
        key_installations(tables.beneficiaries), scope.installations
    )
    if (
        scope.plant_name is not None or scope.installations is not None
    ) and not fits_one_task(tables.readings):
        if scope.installations is None:
            links = prune_by_keys(
                tables.plant_links,
                "tbl_usina_id_tbl_usina",
                scoped_tables["plants"].select("id_tbl_usina"),
            )
            subscribers = prune_by_keys(
                subscribers,
                "id_beneficiario",
                stage(links.select("tbl_beneficiario_id_beneficiario")),
            )
        subscribers = stage(subscribers)
        for name in scoped_tables.keys() & _SUBSCRIBER_JOIN_KEYS:
            join_key, subscriber_key = _SUBSCRIBER_JOIN_KEYS[name]
            scoped_tables[name] = prune_by_keys(
                scoped_tables[name], join_key, subscribers.select(subscriber_key)
            )
    return Tables(**scoped_tables | {"beneficiaries": subscribers.drop("instalacao")})
