-- builds on: monthly_statement
SELECT CASE grouping(id_parceiros, ano, semestre)
           WHEN 0 THEN 'semester' WHEN 1 THEN 'year' WHEN 3 THEN 'partner' ELSE 'total' END AS grain,
       id_parceiros, ano, semestre, count(*) AS statement_rows, count(DISTINCT id_beneficiario) AS subscribers,
       count(DISTINCT id_tbl_usina) AS plants, sum(edp_total_kwh)::BIGINT AS total_kwh,
       coalesce(sum(variance) FILTER (variance > 0), 0)::BIGINT AS surplus_kwh,
       coalesce(sum(-variance) FILTER (variance < 0), 0)::BIGINT AS shortfall_kwh
FROM (SELECT *, edp_dif_recebidos_x_contratado AS variance FROM monthly_statement)
GROUP BY ROLLUP (id_parceiros, ano, semestre)
HAVING count(*) > 0
