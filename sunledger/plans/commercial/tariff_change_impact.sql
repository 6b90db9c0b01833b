-- builds on: subscriber_plants
WITH prices AS (
    SELECT id_concessionaria, ano, semestre, min(valor_medio_kwh) AS price
    FROM tariffs
    WHERE semestre IN (1, 2) AND valor_medio_kwh > 0
    GROUP BY ALL
), customers AS (
    SELECT DISTINCT id_beneficiario, id_concessionaria, kwhdisponibilizadosmes::DECIMAL(20, 0) AS kwh,
           valormensalidade AS fee
    FROM subscriber_plants JOIN plans USING (id_tbl_plano_assinatura_benef)
    WHERE kwh > 0 AND fee IS NOT NULL
)
SELECT n.id_concessionaria, n.ano, n.semestre AS semester_no, o.price AS old_price, n.price AS new_price,
       count(id_beneficiario) AS subscribers,
       count(*) FILTER (fee < kwh * o.price AND fee >= kwh * n.price) AS lost_discount,
       count(*) FILTER (fee >= kwh * o.price AND fee < kwh * n.price) AS gained_discount
FROM prices n
JOIN prices o ON o.id_concessionaria = n.id_concessionaria
             AND 2 * o.ano::BIGINT + o.semestre + 1 = 2 * n.ano::BIGINT + n.semestre
LEFT JOIN customers c ON c.id_concessionaria = n.id_concessionaria
GROUP BY ALL
