-- builds on: monthly_statement, installation_month_energy
SELECT instalacao, month_start, reading_count, statement_rows, subscribers, plants, total_kwh AS metered_kwh,
       stated_kwh, stated_kwh - total_kwh AS excess_kwh
FROM (
    SELECT instalacao, date_trunc('month', mes_ano)::DATE AS month_start, count(*) AS statement_rows,
           count(DISTINCT id_beneficiario) AS subscribers, count(DISTINCT id_tbl_usina) AS plants,
           sum(edp_total_kwh)::BIGINT AS stated_kwh
    FROM monthly_statement
    GROUP BY ALL
) JOIN installation_month_energy USING (instalacao, month_start)
WHERE statement_rows > reading_count
