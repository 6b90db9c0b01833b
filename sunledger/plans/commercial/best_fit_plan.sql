-- builds on: keyed_subscribers, installation_month_energy
SELECT id_beneficiario, needed_kwh, best.id_tbl_plano_assinatura_benef AS best_plan_id,
       best.kwhdisponibilizadosmes AS best_kwh, best.valormensalidade AS best_fee,
       (own.valormensalidade - best.valormensalidade)::DECIMAL(16, 2) AS monthly_saving
FROM keyed_subscribers s
JOIN (
    SELECT instalacao, ceil(avg(total_kwh))::BIGINT AS needed_kwh
    FROM installation_month_energy
    WHERE year(month_start) = 2025
    GROUP BY instalacao
    HAVING needed_kwh > 0
) USING (instalacao)
LEFT JOIN plans own ON own.id_tbl_plano_assinatura_benef = s.id_tbl_plano_assinatura_benef
LEFT JOIN (FROM plans WHERE valormensalidade > 0) best ON best.kwhdisponibilizadosmes >= needed_kwh
QUALIFY row_number() OVER (PARTITION BY id_beneficiario ORDER BY best_fee, best_kwh DESC, best_plan_id) = 1
