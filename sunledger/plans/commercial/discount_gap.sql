-- builds on: monthly_statement
SELECT id_parceiros, semestre, count(*) AS statement_rows, count(*) FILTER (gap > 0) AS rows_below,
       count(DISTINCT id_beneficiario) FILTER (gap > 0) AS subscribers_below,
       avg(percent_desc_energia) AS mean_nominal, avg(percentual_desconto_aplicado) AS mean_applied,
       max(gap)::DECIMAL(16, 2) AS worst_gap
FROM (SELECT *, percent_desc_energia - percentual_desconto_aplicado AS gap FROM monthly_statement)
WHERE valor_kwh_edp > 0 AND gap IS NOT NULL
GROUP BY id_parceiros, semestre
