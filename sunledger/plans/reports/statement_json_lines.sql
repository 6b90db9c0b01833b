-- builds on: statement_records
SELECT id_beneficiario, id_tbl_usina, mes_ano, record_json, len(json_keys(record_json))::INT AS field_count
FROM statement_records
WHERE pricing = 'current'
