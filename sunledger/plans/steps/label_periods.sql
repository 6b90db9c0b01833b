-- builds on: parsed_readings
SELECT numero_instalacao_beneficiario, mes_ano, ano, semestre FROM parsed_readings
