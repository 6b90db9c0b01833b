-- builds on: parsed_readings, subscriber_plants
SELECT n.*, count(t.semestre) AS tariff_rows,
       CASE WHEN tariff_rows = 0 THEN 'missing'
            WHEN tariff_rows > 1 THEN 'repeated'
            WHEN max(t.valor_medio_kwh) IS NULL THEN 'null_price'
            WHEN max(t.valor_medio_kwh) <= 0 THEN 'not_positive'
            ELSE 'ok' END AS status,
       (SELECT e.valor_medio_kwh FROM tariffs e
        WHERE e.id_concessionaria = n.id_concessionaria AND e.semestre IN (1, 2) AND e.valor_medio_kwh > 0
          AND (e.ano < n.ano OR e.ano = n.ano AND e.semestre < n.semester_no)
        ORDER BY e.ano DESC, e.semestre DESC, e.valor_medio_kwh LIMIT 1) AS fallback_price
FROM (
    SELECT id_concessionaria, ano, semester_no, count(*) AS reading_count
    FROM parsed_readings
    JOIN (SELECT DISTINCT instalacao, id_concessionaria FROM subscriber_plants)
      ON instalacao = numero_instalacao_beneficiario
    WHERE mes_ano IS NOT NULL AND id_concessionaria IS NOT NULL
    GROUP BY ALL
) n
LEFT JOIN tariffs t ON t.id_concessionaria = n.id_concessionaria AND t.ano = n.ano AND t.semestre = n.semester_no
GROUP BY n.id_concessionaria, n.ano, n.semester_no, n.reading_count
