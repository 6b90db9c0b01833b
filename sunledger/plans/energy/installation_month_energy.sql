-- builds on: parsed_readings
SELECT numero_instalacao_beneficiario AS instalacao, month_start, count(*) AS reading_count,
       TRY_CAST(sum(fora_ponta_int) AS BIGINT) AS off_peak_kwh, TRY_CAST(sum(ponta_int) AS BIGINT) AS peak_kwh,
       TRY_CAST(sum(edp_total_kwh) AS BIGINT) AS total_kwh
FROM parsed_readings
WHERE numero_instalacao_beneficiario IS NOT NULL AND mes_ano IS NOT NULL AND edp_total_kwh IS NOT NULL
GROUP BY numero_instalacao_beneficiario, month_start
