-- builds on: contract_variance
SELECT id_beneficiario, mes_ano, kWhDisponibilizadosMes, coalesce(kwh_override, kWhDisponibilizadosMes) AS quota_kwh,
       edp_total_kwh,
       CASE WHEN edp_total_kwh <= 0 THEN 0 ELSE try_cast(edp_total_kwh::HUGEINT - quota_kwh AS BIGINT) END
           AS edp_dif_recebidos_x_contratado
FROM contract_variance LEFT JOIN quota_overrides USING (id_beneficiario)
