SELECT id_tbl_plano_assinatura_benef, min(aud_ins_dttm) AS first_save, max(aud_ins_dttm) AS last_save,
       count(*) AS saves, min(valormensalidade) AS min_fee, max(valormensalidade) AS max_fee
FROM (
    SELECT *, count(*) FILTER (aud_ins_dttm > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY id_tbl_plano_assinatura_benef ORDER BY aud_ins_dttm) AS session
    FROM (
        SELECT *, lag(aud_ins_dttm) OVER (PARTITION BY id_tbl_plano_assinatura_benef ORDER BY aud_ins_dttm) AS previous
        FROM plan_history
        WHERE id_tbl_plano_assinatura_benef IS NOT NULL AND aud_ins_dttm IS NOT NULL
    )
)
GROUP BY id_tbl_plano_assinatura_benef, session
