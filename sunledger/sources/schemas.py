"""Schema definitions and schema validation for the source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType

from sunledger.columns import (
    FEE,
    KWH,
    NOMINAL_DISCOUNT,
    PLAN_ID,
    READING_INSTALLATION,
    GENERATING_UNIT,
)

_PLAN_COLUMNS = {
    PLAN_ID: "bigint",
    KWH: "int",
    FEE: "decimal(15,2)",
    NOMINAL_DISCOUNT: "decimal(5,2)",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "beneficiaries": {
        "id_beneficiario": "bigint",
        "cpf_numero_instalacao": "string",
        "cpf_cnpj_beneficiario": "string",
        "nome_beneficiario": "string",
        PLAN_ID: "bigint",
        "tbl_parceiro_id_parceiros": "bigint",
    },
    "readings": {
        READING_INSTALLATION: "string",
        "mes_ano": "date",
        "fora_ponta_kwh": "string",
        "ponta_kwh": "string",
    },
    "plans": _PLAN_COLUMNS,
    "plan_history": {**_PLAN_COLUMNS, "aud_ins_dttm": "timestamp_ntz"},
    "plant_links": {
        "tbl_usina_id_tbl_usina": "bigint",
        "tbl_beneficiario_id_beneficiario": "bigint",
    },
    "plants": {
        "id_tbl_usina": "bigint",
        "nome_usina": "string",
        "tbl_concessionaria_id_concessionaria": "bigint",
        GENERATING_UNIT: "string",
    },
    "partners": {"id_parceiros": "bigint", "nome": "string"},
    "tariffs": {
        "id_concessionaria": "bigint",
        "ano": "int",
        "semestre": "int",
        "valor_medio_kwh": "decimal(9,4)",
    },
    "generation": {
        GENERATING_UNIT: "string",
        "mes_ano": "date",
        "fora_ponta_kwh": "string",
    },
    "quota_overrides": {"id_beneficiario": "bigint", "kwh_override": "int"},
    "report_requests": {
        "request_id": "bigint",
        "nome_usina": "string",
        GENERATING_UNIT: "string",
        "min_year": "int",
        "installations": "array<string>",
        "requested_at": "timestamp_ntz",
    },
    "reading_changes": {
        "change_id": "bigint",
        READING_INSTALLATION: "string",
        "mes_ano": "date",
        "change_type": "string",
        "fora_ponta_kwh": "string",
        "ponta_kwh": "string",
        "changed_at": "timestamp_ntz",
    },
}

# Maximum number of decimal digits for each integer type.
_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source table or has an incompatible type."""


def to_ddl(fields: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select, reorder, rename and cast columns to match the table's declared schema.

    Names are matched case-insensitively and extra columns are dropped. A type is compatible if it casts
    losslessly to the declared type. All mismatches are reported in a single `SchemaMismatch`.
    """
    expected_schema = SCHEMAS[table_name]
    if df.dtypes == list(expected_schema.items()):
        return df
    select_exprs, errors = [], []
    for column, data_type in expected_schema.items():
        matches = [field for field in df.schema if field.name.lower() == column.lower()]
        if len(matches) != 1:
            errors.append(f"column {column} is {'ambiguous' if matches else 'missing'}")
        elif not _is_compatible_type(matches[0].dataType, data_type):
            errors.append(
                f"column {column} is {matches[0].dataType.simpleString()}, not {data_type}"
            )
        else:
            select_exprs.append(f"CAST(`{matches[0].name}` AS {data_type}) AS {column}")
    if errors:
        raise SchemaMismatch(f"table {table_name}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)


def _is_compatible_type(actual: DataType, expected: str) -> bool:
    actual_name = actual.simpleString()
    if actual_name in (expected, "void"):
        return True
    if actual_name in _INTEGER_DIGITS:
        if expected in _INTEGER_DIGITS:
            return _INTEGER_DIGITS[actual_name] <= _INTEGER_DIGITS[expected]
        actual = DecimalType(_INTEGER_DIGITS[actual_name], 0)
    if not (isinstance(actual, DecimalType) and expected.startswith("decimal")):
        return False
    precision, scale = map(
        int, expected.removeprefix("decimal(").removesuffix(")").split(",")
    )
    return (
        actual.scale <= scale and actual.precision - actual.scale <= precision - scale
    )
