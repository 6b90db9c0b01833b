-- builds on: generation_series
-- Each row of the generation section as JSON, with its place in a sorted array.
SELECT numero_instalacao_geradora,
       row_number() OVER (ORDER BY mes_ano NULLS FIRST, total_kwh_gerado NULLS FIRST) AS place,
       '{' || concat_ws(',',
           '"numero_instalacao_geradora":' || to_json(numero_instalacao_geradora),
           '"mes_ano":' || to_json(mes_ano),
           '"ano":' || ano,
           '"total_kwh_gerado":' || to_json(total_kwh_gerado)
       ) || '}' AS record_json
FROM generation_series
