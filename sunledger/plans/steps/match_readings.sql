-- builds on: keyed_subscribers
SELECT id_beneficiario, instalacao, cpf_cnpj_beneficiario, mes_ano, fora_ponta_kwh, ponta_kwh
FROM keyed_subscribers JOIN readings ON numero_instalacao_beneficiario = instalacao
