-- builds on: whole_kwh
SELECT numero_instalacao_geradora, date_trunc('month', mes_ano)::DATE AS month_start, sum(kwh)::BIGINT AS generated_kwh
FROM generation JOIN whole_kwh ON text = fora_ponta_kwh
WHERE numero_instalacao_geradora IS NOT NULL AND mes_ano IS NOT NULL AND kwh IS NOT NULL
GROUP BY ALL
