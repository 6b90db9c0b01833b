SELECT numero_instalacao_beneficiario, mes_ano, fora_ponta_kwh, ponta_kwh FROM readings
