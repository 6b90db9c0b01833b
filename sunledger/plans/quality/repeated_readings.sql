-- builds on: parsed_readings
SELECT numero_instalacao_beneficiario AS instalacao, month_start, count(*) AS reading_count,
       count(DISTINCT (mes_ano, fora_ponta_kwh, ponta_kwh)) AS distinct_rows,
       min(edp_total_kwh) AS min_kwh, max(edp_total_kwh) AS max_kwh, coalesce(min_kwh < max_kwh, false) AS conflicting
FROM parsed_readings
WHERE numero_instalacao_beneficiario IS NOT NULL AND mes_ano IS NOT NULL
GROUP BY numero_instalacao_beneficiario, month_start
HAVING count(*) >= 2
