"""Column name constants for the source tables and the statement.

Do not change the values: they are also the keys in the JSON reports.
"""

READING_INSTALLATION = "numero_instalacao_beneficiario"
GENERATING_UNIT = "numero_instalacao_geradora"
PLAN_ID = "id_tbl_plano_assinatura_benef"

KWH = "kWhDisponibilizadosMes"
FEE = "valorMensalidade"
NOMINAL_DISCOUNT = "percent_desc_energia"
PLAN_TERMS = (KWH, FEE, NOMINAL_DISCOUNT)

APPLIED_DISCOUNT = "percentual_desconto_aplicado"
RECEIVED_KWH = "edp_total_kwh"
VARIANCE = "edp_dif_recebidos_x_contratado"
TARIFF = "valor_kwh_edp"

KWH_TEXT_COLUMNS = ("fora_ponta_kwh", "ponta_kwh")
READING_COLUMNS = (READING_INSTALLATION, "mes_ano", *KWH_TEXT_COLUMNS)

# Field names and types for the two report sections, in output order.
DETAIL_SECTION = "detalhamento_beneficiarios"
DETAIL_FIELDS = {
    "parceiro": "string",
    "ano": "int",
    "semestre": "string",
    "mes_ano": "date",
    "instalacao": "string",
    "cpf_cnpj_beneficiario": "string",
    "nome_beneficiario": "string",
    KWH: "int",
    FEE: "decimal(15,2)",
    NOMINAL_DISCOUNT: "decimal(5,2)",
    "valor_kwh": "decimal(15,2)",
    APPLIED_DISCOUNT: "decimal(15,2)",
    RECEIVED_KWH: "bigint",
    VARIANCE: "bigint",
    PLAN_ID: "bigint",
    TARIFF: "decimal(9,4)",
}
GENERATION_SECTION = "geral_usina"
GENERATION_FIELDS = {
    GENERATING_UNIT: "string",
    "mes_ano": "string",
    "ano": "int",
    "total_kwh_gerado": "string",
}

CURRENT_DETAIL_COLUMNS = tuple(
    name for name in DETAIL_FIELDS if name != APPLIED_DISCOUNT
)

STATEMENT_ID_COLUMNS = ("id_beneficiario", "id_tbl_usina", "id_parceiros")
STATEMENT_COLUMNS = (*DETAIL_FIELDS, *STATEMENT_ID_COLUMNS)
CURRENT_STATEMENT_COLUMNS = (*CURRENT_DETAIL_COLUMNS, *STATEMENT_ID_COLUMNS)

QUARANTINE_REASON = "quarantine_reason"
