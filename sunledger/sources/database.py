"""Read source tables from a relational database, over JDBC or from a SQLite file."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from sunledger.columns import PLAN_ID
from sunledger.sources.schemas import SCHEMAS
from sunledger.sources.spelling import COLUMN_NAMES, ColumnNames, map_source_columns
from sunledger.sources.sqlite import SQLiteDatabase

# Database timestamps have no time zone and must be read without one.
_JDBC_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
_DATE_PARTITIONED_TABLES = ("readings", "generation")
_ID_PARTITION_COLUMNS = {
    "beneficiaries": "id_beneficiario",
    "plans": PLAN_ID,
    "plan_history": PLAN_ID,
    "plant_links": "tbl_beneficiario_id_beneficiario",
    "plants": "id_tbl_usina",
}


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection settings. The URL and properties may contain credentials, so both are excluded from `repr`."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    identifier_quote: str = '"'

    def read(self, spark: SparkSession, table: str, **partition_options) -> DataFrame:
        """Read a table or aliased subquery, passing `partition_options` to `spark.read.jdbc`."""
        return spark.read.jdbc(
            self.url,
            table,
            **partition_options,
            properties={**_JDBC_OPTIONS, **self.properties},
        )


def read_partitioned_table(
    spark: SparkSession,
    database: DatabaseConfig | SQLiteDatabase,
    table: str,
    name: str,
    num_partitions: int,
    column_names: Mapping[str, ColumnNames] = COLUMN_NAMES,
) -> DataFrame:
    """Read a database table as the source table `name`, using about `num_partitions` connections for growing tables.

    Tables with an id are range-partitioned on it. Readings and generation have no id, so the database counts their
    rows per day (a small result, one row per date) and those counts are used to build evenly sized partitions.
    SQLite tables are always range-partitioned on rowid.
    """
    if isinstance(database, SQLiteDatabase):
        columns = (
            column_names.get(name, {}).get(schema_column, schema_column)
            for schema_column in SCHEMAS[name]
        )
        return map_source_columns(
            database.read(spark, table, filter(None, columns), num_partitions),
            name,
            column_names,
        )

    unpartitioned_df = database.read(spark, table)
    map_source_columns(unpartitioned_df, name, column_names)

    def quote_source_column(schema_column: str) -> str:
        mapped_column = column_names.get(name, {}).get(schema_column) or schema_column
        source_column = next(
            column
            for column in unpartitioned_df.columns
            if column.lower() == mapped_column.lower()
        )
        return f"{database.identifier_quote}{source_column}{database.identifier_quote}"

    partition_options = {}
    if name in _DATE_PARTITIONED_TABLES:
        date_column = quote_source_column("mes_ano")
        daily_counts = database.read(
            spark,
            f"(SELECT {date_column}, COUNT(*) AS row_count FROM {table} GROUP BY {date_column}) per_day",
        )
        partition_options = {
            "predicates": build_partition_predicates(
                dict(daily_counts.collect()),
                num_partitions,
                date_column,
                quote_source_column("fora_ponta_kwh"),
            )
        }
    elif name in _ID_PARTITION_COLUMNS:
        id_column = quote_source_column(_ID_PARTITION_COLUMNS[name])
        min_id, max_id = database.read(
            spark,
            f"(SELECT MIN({id_column}) AS low, MAX({id_column}) AS high FROM {table}) ids",
        ).first()
        if min_id is not None:
            # The first and last partitions are open-ended, and the first also includes null ids.
            partition_options = {
                "column": id_column,
                "lowerBound": min_id,
                "upperBound": max_id,
                "numPartitions": num_partitions,
            }
    return map_source_columns(
        database.read(spark, table, **partition_options), name, column_names
    )


def count_rows(
    spark: SparkSession, database: DatabaseConfig | SQLiteDatabase, table: str
) -> int:
    """Return a table's row count, pushing the aggregation down to the database."""
    if isinstance(database, SQLiteDatabase):
        return database.count(spark, table)
    return int(
        database.read(
            spark, f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
        ).first()[0]
    )


def build_partition_predicates(
    rows_per_day: Mapping[date | None, int],
    num_partitions: int,
    date_column: str,
    kwh_column: str,
) -> list[str]:
    """Build SQL predicates that are mutually exclusive and exhaustive, even if the row counts are inaccurate.

    Dates are split into ranges with similar row counts. A range that is oversized because of a skewed date is split
    further by the last character of the kWh string, a check that is portable across databases.
    """
    target_size = sum(rows_per_day.values()) / num_partitions
    boundaries, sizes = [], [0]
    for day in sorted(day for day in rows_per_day if day is not None):
        if sizes[-1] and sizes[-1] + rows_per_day[day] / 2 > target_size:
            boundaries.append(f"{{d '{day.isoformat()}'}}")
            sizes.append(0)
        sizes[-1] += rows_per_day[day]
    range_sizes = {f"{date_column} IS NULL": rows_per_day.get(None, 0)}
    for (start, end), size in zip(
        pairwise([None, *boundaries, None]), sizes, strict=True
    ):
        lower_predicate = (
            f"{date_column} >= {start}" if start else f"{date_column} IS NOT NULL"
        )
        range_sizes[
            f"{lower_predicate} AND {date_column} < {end}" if end else lower_predicate
        ] = size

    suffix_predicates = [f"{kwh_column} LIKE '%{digit}'" for digit in range(10)]
    suffix_predicates.append(
        f"({kwh_column} IS NULL OR NOT ({' OR '.join(suffix_predicates)}))"
    )
    predicates = []
    for date_predicate, size in range_sizes.items():
        predicates += (
            [
                f"{date_predicate} AND {suffix_predicate}"
                for suffix_predicate in suffix_predicates
            ]
            if size > 2 * target_size
            else [date_predicate]
        )
    return predicates
