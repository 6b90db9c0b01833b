-- builds on: keyed_subscribers, installation_month_energy, latest_plan_per_month
SELECT id_beneficiario, month_start, total_kwh AS received_kwh,
       coalesce(h.kWhDisponibilizadosMes, p.kwhdisponibilizadosmes) AS contracted_kwh,
       coalesce(h.valorMensalidade, p.valormensalidade) AS fee,
       CASE WHEN total_kwh > 0 THEN total_kwh - contracted_kwh ELSE 0 END AS variance_kwh
FROM keyed_subscribers
JOIN plans p USING (id_tbl_plano_assinatura_benef)
JOIN installation_month_energy USING (instalacao)
LEFT JOIN latest_plan_per_month h USING (id_tbl_plano_assinatura_benef, month_start)
