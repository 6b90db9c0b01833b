-- builds on: keyed_subscribers, parsed_readings
SELECT id_beneficiario, mes_ano, kwhdisponibilizadosmes AS kWhDisponibilizadosMes, edp_total_kwh,
       CASE WHEN edp_total_kwh <= 0 THEN 0 ELSE try_cast(edp_total_kwh::HUGEINT - kwhdisponibilizadosmes AS BIGINT) END
           AS edp_dif_recebidos_x_contratado
FROM keyed_subscribers
JOIN parsed_readings ON numero_instalacao_beneficiario = instalacao
JOIN plans USING (id_tbl_plano_assinatura_benef)
