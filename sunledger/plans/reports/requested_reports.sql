-- builds on: requested_rows, generation_records
SELECT request_id,
       '{' || concat_ws(',',
           '"detalhamento_beneficiarios":[' || string_agg(detail, ',' ORDER BY place) || ']',
           '"geral_usina":[' || string_agg(generated, ',' ORDER BY place) || ']'
       ) || '}' AS report_json,
       count(detail) AS detail_records, count(generated) AS generation_records,
       coalesce(sum(edp_total_kwh), 0)::BIGINT AS total_kwh
FROM (
    SELECT request_id, place, record_json AS detail, edp_total_kwh FROM requested_rows
    UNION ALL BY NAME
    SELECT request_id, place, record_json AS generated
    FROM report_requests LEFT JOIN generation_records USING (numero_instalacao_geradora)
)
GROUP BY request_id
