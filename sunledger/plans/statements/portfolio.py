"""Jobs that build the statement in each of the three pricing modes."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from sunledger.columns import (
    CURRENT_DETAIL_COLUMNS,
    CURRENT_STATEMENT_COLUMNS,
    KWH_TEXT_COLUMNS,
    STATEMENT_COLUMNS,
)
from sunledger.operators.scope import Scope, apply_scope
from sunledger.operators.statement import (
    CURRENT_STATEMENT_TABLES,
    STATEMENT_TABLES,
    PricingMode,
    select_storage_columns,
    build_flagged_statement,
    statement,
)
from sunledger.plans import defaults
from sunledger.sources.published import TableWithQuarantine
from sunledger.sources.tables import Source, load_tables
from sunledger.sources.workspace import resolve_job_folder


def publish_statement(
    df: DataFrame, folder: str, columns: Sequence[str] = STATEMENT_COLUMNS
) -> DataFrame:
    """Publish `<folder>/statement` and its quarantine, partitioned by year, and return the accepted rows."""
    table = TableWithQuarantine(df.sparkSession, f"{folder}/statement")
    table.replace(select_storage_columns(df, columns))
    return table.accepted().drop(*KWH_TEXT_COLUMNS)


def monthly_statement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    plant_name: str | None = None,
    installations: Collection[str] | None = None,
    min_year: int | None = None,
) -> DataFrame:
    """Build and publish the statement priced from each month's plan history, including the effective discount.

    The grain is one row per reading, subscriber, plant link and tariff row. Rows with unparseable energy values or
    zero contracted kWh are quarantined. A rerun overwrites the table.
    """
    tables = load_tables(spark, source, *STATEMENT_TABLES)
    flagged_df = build_flagged_statement(
        apply_scope(tables, Scope(plant_name, installations, min_year)),
        PricingMode.SAME_MONTH,
    )
    return publish_statement(
        flagged_df, resolve_job_folder(spark, output, "monthly_statement")
    )


def current_plan_statement(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build and publish the statement priced from current plan terms, applying quota overrides to the variance."""
    flagged_df = build_flagged_statement(
        load_tables(spark, source, *CURRENT_STATEMENT_TABLES), PricingMode.CURRENT
    )
    return publish_statement(
        flagged_df,
        resolve_job_folder(spark, output, "current_plan_statement"),
        CURRENT_STATEMENT_COLUMNS,
    )


def installation_statement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    plant_name: str | None = defaults.PLANT_NAME,
    installations: Collection[str] | None = defaults.INSTALLATIONS,
    min_year: int | None = defaults.MIN_YEAR,
    installation_number: int | None = defaults.INSTALLATION_NUMBER,
) -> DataFrame:
    """Build and publish the monthly current-plan statement for one listed installation of one plant."""
    tables = load_tables(spark, source, *CURRENT_STATEMENT_TABLES)
    scope = Scope(plant_name, installations, min_year, installation_number)
    flagged_df = build_flagged_statement(
        apply_scope(tables, scope), PricingMode.CURRENT
    )
    return publish_statement(
        flagged_df,
        resolve_job_folder(spark, output, "installation_statement"),
        CURRENT_DETAIL_COLUMNS,
    )


def asof_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Build the statement priced from the plan terms as of each month, forward-filling every saved term."""
    return statement(
        load_tables(spark, source, *STATEMENT_TABLES), PricingMode.AS_OF
    ).selectExpr(*STATEMENT_COLUMNS)
