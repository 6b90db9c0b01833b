-- builds on: keyed_subscribers, latest_plan_per_month
SELECT id_beneficiario, mes_ano, p.id_tbl_plano_assinatura_benef, h.month_start IS NOT NULL AS has_history,
       coalesce(h.kWhDisponibilizadosMes, p.kwhdisponibilizadosmes) AS kWhDisponibilizadosMes,
       coalesce(h.valorMensalidade, p.valormensalidade) AS valorMensalidade,
       coalesce(h.percent_desc_energia, p.percent_desc_energia) AS percent_desc_energia
FROM keyed_subscribers
JOIN readings ON numero_instalacao_beneficiario = instalacao
JOIN plans p USING (id_tbl_plano_assinatura_benef)
LEFT JOIN latest_plan_per_month h
       ON h.id_tbl_plano_assinatura_benef = p.id_tbl_plano_assinatura_benef
      AND h.month_start = date_trunc('month', mes_ano)
