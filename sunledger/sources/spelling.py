"""Table and column name mappings for the billing database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.columns import PLAN_ID, GENERATING_UNIT
from sunledger.sources.schemas import SchemaMismatch, conform_to_schema

# Maps a declared column to its database name, or to `None` if it is not stored and is filled with nulls.
ColumnNames = Mapping[str, str | None]

# The name of each table in the database.
TABLE_NAMES = {
    "beneficiaries": "tbl_beneficiario",
    "readings": "tbl_usina_energia_injetada_unidade_kwh",
    "plans": "tbl_plano_assinatura_benef",
    "plan_history": "tbl_plano_assinatura_benef_hist",
    "plant_links": "tbl_usina_tbl_beneficiario",
    "plants": "tbl_usina",
    "partners": "tbl_parceiro",
    "tariffs": "tbl_concessionaria_semestre_kwh",
    "generation": "tbl_usina_energia_injetada_total_kwh",
}
# Overrides for columns that are not stored under their declared names.
COLUMN_NAMES: Mapping[str, ColumnNames] = {
    "beneficiaries": {
        PLAN_ID: "tbl_plano_assinatura_beneficiario_id_tbl_plano_assinatura_benef"
    },
    "plants": {GENERATING_UNIT: None},
}


def map_source_columns(
    df: DataFrame,
    table_name: str,
    column_names: Mapping[str, ColumnNames] = COLUMN_NAMES,
) -> DataFrame:
    """Map database columns to the table's declared schema. Raises `SchemaMismatch` if a column is missing."""
    column_mapping = column_names.get(table_name, {})
    source_columns = {column.lower(): column for column in df.columns}
    if missing := [
        column
        for column in column_mapping.values()
        if column and column.lower() not in source_columns
    ]:
        raise SchemaMismatch(
            f"table {table_name}: {'; '.join(f'column {column} is missing' for column in missing)}"
        )
    target_names = {target_name.lower() for target_name in column_mapping}
    passthrough_columns = (
        df[column] for column in df.columns if column.lower() not in target_names
    )
    mapped_columns = (
        (df[source_columns[column.lower()]] if column else F.lit(None)).alias(
            target_name
        )
        for target_name, column in column_mapping.items()
    )
    return conform_to_schema(
        df.select(*passthrough_columns, *mapped_columns), table_name
    )
