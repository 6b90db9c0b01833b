-- builds on: keyed_subscribers
SELECT id_beneficiario, cpf_numero_instalacao, instalacao FROM keyed_subscribers
