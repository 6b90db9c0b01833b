-- builds on: parsed_readings, standing_changes
SELECT numero_instalacao_beneficiario, mes_ano, fora_ponta_kwh, ponta_kwh, NULL::BIGINT AS change_id, edp_total_kwh
FROM parsed_readings ANTI JOIN standing_changes USING (numero_instalacao_beneficiario, month_start)
UNION ALL
SELECT numero_instalacao_beneficiario, mes_ano, fora_ponta_kwh, ponta_kwh, change_id, edp_total_kwh
FROM standing_changes WHERE change_type = 'upsert'
