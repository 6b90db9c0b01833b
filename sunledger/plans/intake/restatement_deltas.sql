-- builds on: installation_month_energy, corrected_readings
SELECT instalacao, month_start, total_kwh AS kwh_before, kwh_after,
       coalesce(kwh_after, 0) - coalesce(total_kwh, 0) AS delta_kwh,
       CASE WHEN total_kwh IS NULL THEN 'added' WHEN kwh_after IS NULL THEN 'removed' ELSE 'changed' END AS kind
FROM installation_month_energy
FULL JOIN (
    SELECT numero_instalacao_beneficiario AS instalacao, date_trunc('month', mes_ano)::DATE AS month_start,
           sum(edp_total_kwh)::BIGINT AS kwh_after
    FROM corrected_readings
    WHERE numero_instalacao_beneficiario IS NOT NULL AND mes_ano IS NOT NULL
    GROUP BY ALL
) USING (instalacao, month_start)
WHERE total_kwh IS DISTINCT FROM kwh_after
