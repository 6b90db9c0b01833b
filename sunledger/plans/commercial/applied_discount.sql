-- builds on: subscriber_plants, unit_price
SELECT id_tbl_plano_assinatura_benef, id_concessionaria, ano, semestre AS semester_no, percent_desc_energia,
       valor_medio_kwh AS valor_kwh_edp, valor_kwh,
       try_cast(CASE WHEN valor_medio_kwh = 0 OR sign(cost - 100 * cents) * sign(cost) < 0 THEN 0
                     ELSE (20000 * (cost - 100 * cents) + cost) // nullif(2 * cost, 0) END * 0.01
                AS DECIMAL(15, 2)) AS percentual_desconto_aplicado
FROM (
    SELECT *, (p.valormensalidade * 100)::HUGEINT AS cents,
           p.kwhdisponibilizadosmes * (valor_medio_kwh * 10000)::HUGEINT AS cost
    FROM (SELECT DISTINCT id_tbl_plano_assinatura_benef, id_concessionaria FROM subscriber_plants)
    JOIN plans p USING (id_tbl_plano_assinatura_benef)
    JOIN unit_price USING (id_tbl_plano_assinatura_benef)
    JOIN tariffs USING (id_concessionaria)
    WHERE ano IS NOT NULL AND semestre IN (1, 2)
)
