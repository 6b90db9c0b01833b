WITH saves AS (
    SELECT * FROM plan_history
    WHERE id_tbl_plano_assinatura_benef IS NOT NULL AND aud_ins_dttm IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_tbl_plano_assinatura_benef, aud_ins_dttm
        ORDER BY kwhdisponibilizadosmes DESC NULLS LAST, valormensalidade DESC NULLS LAST,
                 percent_desc_energia DESC NULLS LAST
    ) = 1
), openings AS (
    SELECT * FROM saves
    WINDOW in_time AS (PARTITION BY id_tbl_plano_assinatura_benef ORDER BY aud_ins_dttm)
    QUALIFY row_number() OVER in_time = 1
         OR kwhdisponibilizadosmes IS DISTINCT FROM lag(kwhdisponibilizadosmes) OVER in_time
         OR valormensalidade IS DISTINCT FROM lag(valormensalidade) OVER in_time
         OR percent_desc_energia IS DISTINCT FROM lag(percent_desc_energia) OVER in_time
)
SELECT id_tbl_plano_assinatura_benef, (row_number() OVER in_time)::INT AS version_no,
       kwhdisponibilizadosmes AS kWhDisponibilizadosMes, valormensalidade AS valorMensalidade, percent_desc_energia,
       aud_ins_dttm AS valid_from, lead(aud_ins_dttm) OVER in_time AS valid_to
FROM openings
WINDOW in_time AS (PARTITION BY id_tbl_plano_assinatura_benef ORDER BY aud_ins_dttm)
