-- builds on: keyed_subscribers
SELECT s.*, p.id_tbl_usina, p.nome_usina, p.tbl_concessionaria_id_concessionaria AS id_concessionaria
FROM keyed_subscribers s
JOIN plant_links l ON l.tbl_beneficiario_id_beneficiario = s.id_beneficiario
JOIN plants p ON p.id_tbl_usina = l.tbl_usina_id_tbl_usina
