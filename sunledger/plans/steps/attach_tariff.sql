-- builds on: subscriber_plants
SELECT id_beneficiario, id_tbl_usina, id_concessionaria, mes_ano, valor_medio_kwh AS valor_kwh_edp
FROM subscriber_plants
JOIN readings ON numero_instalacao_beneficiario = instalacao
JOIN tariffs USING (id_concessionaria)
WHERE ano = year(mes_ano) AND semestre = (month(mes_ano) + 5) // 6
