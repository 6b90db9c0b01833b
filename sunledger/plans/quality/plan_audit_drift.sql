-- builds on: latest_plan_per_month
SELECT id_tbl_plano_assinatura_benef,
       CASE WHEN h.aud_ins_dttm IS NULL THEN 'no_history'
            WHEN p.id_tbl_plano_assinatura_benef IS NULL THEN 'no_plan'
            ELSE 'differs' END AS status,
       h.aud_ins_dttm AS last_saved_at,
       if(status = 'differs', p.kwhdisponibilizadosmes IS DISTINCT FROM h.kWhDisponibilizadosMes, NULL) AS kwh_differs,
       if(status = 'differs', p.valormensalidade IS DISTINCT FROM h.valorMensalidade, NULL) AS fee_differs,
       if(status = 'differs', p.percent_desc_energia IS DISTINCT FROM h.percent_desc_energia, NULL) AS discount_differs
FROM plans p
FULL JOIN (
    SELECT * FROM latest_plan_per_month
    QUALIFY month_start = max(month_start) OVER (PARTITION BY id_tbl_plano_assinatura_benef)
) h USING (id_tbl_plano_assinatura_benef)
WHERE status <> 'differs' OR kwh_differs OR fee_differs OR discount_differs
