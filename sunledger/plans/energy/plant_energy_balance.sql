-- builds on: subscriber_plants, installation_month_energy, unit_month_generation
SELECT id_tbl_usina, month_start, generated_kwh, coalesce(credited, 0) AS credited_kwh,
       coalesce(served, 0) AS installations, generated_kwh - credited_kwh AS surplus_kwh
FROM (FROM plants JOIN unit_month_generation USING (numero_instalacao_geradora))
FULL JOIN (
    SELECT id_tbl_usina, month_start, sum(total_kwh)::BIGINT AS credited, count(*) AS served
    FROM (SELECT DISTINCT id_tbl_usina, instalacao FROM subscriber_plants)
    JOIN installation_month_energy USING (instalacao)
    GROUP BY ALL
) USING (id_tbl_usina, month_start)
