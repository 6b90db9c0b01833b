-- builds on: parsed_readings
SELECT numero_instalacao_beneficiario, mes_ano, edp_total_kwh FROM parsed_readings
