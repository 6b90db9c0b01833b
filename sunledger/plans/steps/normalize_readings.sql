-- builds on: parsed_readings
SELECT numero_instalacao_beneficiario, mes_ano, ano, semestre, fora_ponta_int, ponta_int, edp_total_kwh
FROM parsed_readings
