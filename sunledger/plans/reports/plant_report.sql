-- builds on: statement_records, generation_records
SELECT '{' || concat_ws(',',
           '"detalhamento_beneficiarios":[' || string_agg(detail, ',' ORDER BY place) || ']',
           '"geral_usina":[' || string_agg(generated, ',' ORDER BY place) || ']'
       ) || '}' AS report_json,
       count(detail) AS detail_records, count(generated) AS generation_records,
       coalesce(sum(edp_total_kwh), 0)::BIGINT AS total_kwh
FROM (
    SELECT place, record_json AS detail, edp_total_kwh FROM statement_records
    WHERE pricing = 'same_month' AND regexp_full_match(instalacao, '70010[1-9]') AND ano >= 2023
      AND nome_usina = 'UFV_TALVORIM'
    UNION ALL BY NAME
    SELECT place, record_json AS generated FROM generation_records WHERE numero_instalacao_geradora = '900000700'
)
