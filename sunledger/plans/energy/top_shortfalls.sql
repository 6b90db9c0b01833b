-- builds on: monthly_statement
SELECT id_tbl_usina, semestre,
       (row_number() OVER (
           PARTITION BY id_tbl_usina, semestre ORDER BY sum(edp_dif_recebidos_x_contratado), id_beneficiario
       ))::INT AS place,
       id_beneficiario, instalacao, -sum(edp_dif_recebidos_x_contratado)::BIGINT AS shortfall_kwh,
       count(DISTINCT month(mes_ano))::INT AS short_months
FROM monthly_statement
WHERE edp_dif_recebidos_x_contratado < 0
GROUP BY id_tbl_usina, semestre, id_beneficiario, instalacao
QUALIFY place <= 5
