-- builds on: unit_month_generation
SELECT id_tbl_usina, '{' || concat_ws(',', '"months":[' || months || ']', '"prices":[' || prices || ']') || '}'
           AS report_json
FROM plants
LEFT JOIN (
    SELECT numero_instalacao_geradora,
           string_agg(to_json(struct_pack(month_start, generated_kwh)), ',' ORDER BY month_start) AS months
    FROM unit_month_generation
    GROUP BY ALL
) USING (numero_instalacao_geradora)
LEFT JOIN (
    SELECT id_concessionaria,
           string_agg('{"id_concessionaria":' || id_concessionaria || ',"ano":' || ano || ',"semester_no":' || semestre
                      || ',"price":' || price || '}', ',' ORDER BY ano, semestre) AS prices
    FROM (
        SELECT id_concessionaria, ano, semestre, min(valor_medio_kwh) AS price
        FROM tariffs
        WHERE ano IS NOT NULL AND semestre IN (1, 2) AND valor_medio_kwh > 0
        GROUP BY ALL
    )
    GROUP BY ALL
) ON id_concessionaria = tbl_concessionaria_id_concessionaria
