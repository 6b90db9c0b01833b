-- builds on: monthly_statement
SELECT semestre, count(*) AS statement_rows, count(DISTINCT id_beneficiario) AS subscribers,
       sum(edp_total_kwh)::BIGINT AS total_kwh,
       coalesce(sum(edp_dif_recebidos_x_contratado), 0)::BIGINT AS variance_kwh,
       CASE WHEN row_number() OVER (ORDER BY min(mes_ano)) <= 2 THEN 1 ELSE 2 END AS written_by_run
FROM monthly_statement
GROUP BY semestre
