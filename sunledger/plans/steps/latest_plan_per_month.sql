SELECT id_tbl_plano_assinatura_benef, date_trunc('month', aud_ins_dttm)::DATE AS month_start,
       kwhdisponibilizadosmes AS kWhDisponibilizadosMes, valormensalidade AS valorMensalidade,
       percent_desc_energia, aud_ins_dttm
FROM plan_history
WHERE id_tbl_plano_assinatura_benef IS NOT NULL AND aud_ins_dttm IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_tbl_plano_assinatura_benef, month_start
    ORDER BY aud_ins_dttm DESC, kwhdisponibilizadosmes DESC NULLS LAST, valormensalidade DESC NULLS LAST,
             percent_desc_energia DESC NULLS LAST
) = 1
