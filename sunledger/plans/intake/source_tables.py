"""Ingest validated copies of the source tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators.reports import REPORT_TABLES
from sunledger.plans.statements.portfolio import monthly_statement
from sunledger.session import run_concurrently
from sunledger.sources.database import (
    DatabaseConfig,
    count_rows,
    read_partitioned_table,
)
from sunledger.sources.published import PublishedTable, TableVersion, store
from sunledger.sources.spelling import COLUMN_NAMES, TABLE_NAMES, ColumnNames
from sunledger.sources.sqlite import SQLiteDatabase
from sunledger.sources.tables import Source, load_tables
from sunledger.sources.workspace import resolve_job_folder


class RowCountMismatch(RuntimeError):
    """Raised when a copied table's row count differs from that of its source."""


def load_source_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    names: Sequence[str] = REPORT_TABLES,
) -> DataFrame:
    """Write a validated copy of each source table, and return row and null counts for each copied column.

    All tables are validated before any is written.
    """
    tables = vars(load_tables(spark, source, *names))
    folder = resolve_job_folder(spark, output, "load_source_tables")
    counts = run_concurrently(
        spark,
        lambda name: _count_nulls(store(tables[name], f"{folder}/{name}"), name),
        tables,
    )
    return reduce(DataFrame.union, counts)


def _count_nulls(table: DataFrame, table_name: str) -> DataFrame:
    non_null_counts_sql = ", ".join(
        f"'{column.lower()}', count({column})" for column in table.columns
    )
    return (
        table.selectExpr(
            "count(*) AS row_count", f"map({non_null_counts_sql}) AS per_column"
        )
        .selectExpr("row_count", "explode(per_column) AS (column_name, filled)")
        .selectExpr(
            f"'{table_name}' AS table_name",
            "column_name",
            "row_count",
            "row_count - filled AS null_count",
        )
    )


def extract_database_readings(
    spark: SparkSession,
    database: DatabaseConfig | SQLiteDatabase | str,
    output: str | None = None,
    *,
    table: str,
    slices: int = 8,
) -> DataFrame:
    """Copy a database's readings table to `<output>/readings` using parallel connections.

    `database` is a `DatabaseConfig`, a `SQLiteDatabase` or a JDBC URL. The copy is published only if its row count
    matches the source's row count after extraction.
    """
    database = DatabaseConfig(database) if isinstance(database, str) else database
    target = PublishedTable(
        spark,
        f"{resolve_job_folder(spark, output, 'extract_database_readings')}/readings",
    )
    readings = read_partitioned_table(spark, database, table, "readings", slices)
    target.publish(_write_validated_draft(target, readings, database, table))
    return target.read()


def migrate_source_database(
    spark: SparkSession,
    database: DatabaseConfig | SQLiteDatabase | str,
    output: str | None = None,
    *,
    table_names: Mapping[str, str] = TABLE_NAMES,
    column_names: Mapping[str, ColumnNames] = COLUMN_NAMES,
    slices: int = 8,
) -> DataFrame:
    """Copy the nine billing database tables to `<output>`, and build the monthly statement from the copies.

    `table_names` and `column_names` give the names used in the database. Every table is validated before any is
    written, and none is published until all row counts match the source. A rerun overwrites the copies.
    """
    database = DatabaseConfig(database) if isinstance(database, str) else database
    folder = resolve_job_folder(spark, output, "migrate_source_database")
    source_names = {**TABLE_NAMES, **table_names}
    dfs = {
        name: read_partitioned_table(
            spark, database, source_names[name], name, slices, column_names
        )
        for name in source_names
    }
    targets = {name: PublishedTable(spark, f"{folder}/{name}") for name in dfs}
    # Copy tables sequentially to stay within the requested number of database connections.
    drafts = {
        name: _write_validated_draft(
            targets[name], dfs[name], database, source_names[name]
        )
        for name in dfs
    }
    for name, draft in drafts.items():
        targets[name].publish(draft)
    return monthly_statement(
        spark, {name: table.read() for name, table in targets.items()}, folder
    )


def _write_validated_draft(
    target: PublishedTable,
    df: DataFrame,
    database: DatabaseConfig | SQLiteDatabase,
    table: str,
) -> TableVersion:
    draft = target.draft(df)
    copied_count = target.read(draft).count()
    source_count = count_rows(df.sparkSession, database, table)
    if copied_count != source_count:
        raise RowCountMismatch(
            f"copied {copied_count} rows of {table}, which has {source_count}"
        )
    return draft
