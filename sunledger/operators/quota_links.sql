-- builds on: subscriber_plants
SELECT DISTINCT id_beneficiario, coalesce(kwh_override, kwhdisponibilizadosmes) AS quota_kwh, id_tbl_usina,
       id_concessionaria
FROM subscriber_plants
LEFT JOIN plans USING (id_tbl_plano_assinatura_benef)
LEFT JOIN quota_overrides USING (id_beneficiario)
WHERE quota_kwh > 0
