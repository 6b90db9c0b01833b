-- builds on: parsed_readings, keyed_subscribers, subscriber_plants, latest_plan_per_month
SELECT numero_instalacao_beneficiario, mes_ano, fora_ponta_kwh, ponta_kwh,
       ['no_subscriber', 'no_plan', 'no_plant', 'no_partner', 'no_tariff', 'unreadable', 'zero_quota'][max(
           CASE WHEN s.id_beneficiario IS NULL THEN 1
                WHEN p.id_tbl_plano_assinatura_benef IS NULL THEN 2
                WHEN l.id_tbl_usina IS NULL THEN 3
                WHEN id_parceiros IS NULL THEN 4
                WHEN t.ano IS NULL THEN 5
                WHEN edp_total_kwh IS NULL THEN 6
                WHEN coalesce(h.kWhDisponibilizadosMes, p.kwhdisponibilizadosmes) = 0 THEN 7
                ELSE 8 END
       )] AS reason
FROM (SELECT *, row_number() OVER () AS reading FROM parsed_readings) r
LEFT JOIN keyed_subscribers s ON s.instalacao = r.numero_instalacao_beneficiario
LEFT JOIN plans p ON p.id_tbl_plano_assinatura_benef = s.id_tbl_plano_assinatura_benef
LEFT JOIN subscriber_plants l ON l.id_beneficiario = s.id_beneficiario
LEFT JOIN partners ON id_parceiros = s.tbl_parceiro_id_parceiros
LEFT JOIN tariffs t ON t.id_concessionaria = l.id_concessionaria AND t.ano = r.ano AND t.semestre = r.semester_no
LEFT JOIN latest_plan_per_month h
       ON h.id_tbl_plano_assinatura_benef = p.id_tbl_plano_assinatura_benef AND h.month_start = r.month_start
GROUP BY reading, numero_instalacao_beneficiario, mes_ano, fora_ponta_kwh, ponta_kwh
HAVING reason IS NOT NULL
