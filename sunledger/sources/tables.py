"""Load source tables and conform them to their declared schemas."""

from collections.abc import Mapping
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from sunledger.session import run_concurrently
from sunledger.sources.schemas import conform_to_schema

# A folder containing `<table>.parquet`, or a mapping from table name to a DataFrame or catalog table name.
Source = str | Mapping[str, DataFrame | str]


class Tables(SimpleNamespace):
    """Validated source tables, exposed as attributes: `tables.readings`, `tables.plans` and so on."""


def load_table(spark: SparkSession, name: str, source: Source) -> DataFrame:
    """Load a source table with its declared schema. Raises `SchemaMismatch` if it does not conform."""
    if not isinstance(source, Mapping):
        return conform_to_schema(spark.read.parquet(f"{source}/{name}.parquet"), name)
    table = source[name]
    return conform_to_schema(
        spark.table(table) if isinstance(table, str) else table, name
    )


def load_tables(spark: SparkSession, source: Source, *names: str) -> Tables:
    """Load a job's source tables concurrently, validating their schemas before any processing starts."""
    names = tuple(dict.fromkeys(names))
    dfs = run_concurrently(spark, lambda name: load_table(spark, name, source), names)
    return Tables(**dict(zip(names, dfs, strict=True)))
