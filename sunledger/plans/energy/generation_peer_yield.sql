-- builds on: unit_month_generation
SELECT id_tbl_usina, month_start, generated_kwh, own_yield, count(*) OVER peers AS peer_count,
       median(own_yield) OVER peers AS peer_yield,
       CASE WHEN peer_count >= 3 AND peer_yield > 0 THEN own_yield / peer_yield END AS relative_yield
FROM (
    SELECT *, median(generated_kwh::DOUBLE) OVER (PARTITION BY id_tbl_usina) AS usual,
           generated_kwh / usual AS own_yield
    FROM plants JOIN unit_month_generation USING (numero_instalacao_geradora)
)
WHERE tbl_concessionaria_id_concessionaria IS NOT NULL AND usual > 0
WINDOW peers AS (PARTITION BY tbl_concessionaria_id_concessionaria, month_start)
