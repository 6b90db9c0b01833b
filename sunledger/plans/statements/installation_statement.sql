-- builds on: current_plan_statement
SELECT * EXCLUDE (id_beneficiario, id_tbl_usina, id_parceiros)
FROM current_plan_statement
WHERE instalacao = '700101' AND ano >= 2023
  AND id_tbl_usina IN (SELECT id_tbl_usina FROM plants WHERE nome_usina = 'UFV_TALVORIM')
