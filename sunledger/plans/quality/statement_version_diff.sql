-- builds on: statement_rows
WITH months AS (
    SELECT pricing, id_beneficiario, date_trunc('month', mes_ano)::DATE AS month_start, kWhDisponibilizadosMes AS kwh,
           valorMensalidade AS fee, coalesce(sum(edp_dif_recebidos_x_contratado), 0)::BIGINT AS variance
    FROM statement_rows
    WHERE NOT corrected
    GROUP BY ALL
)
SELECT id_beneficiario, month_start, c.kwh AS current_kwh, h.kwh AS history_kwh, c.fee AS current_fee,
       h.fee AS history_fee, c.variance AS current_variance, h.variance AS history_variance
FROM (FROM months WHERE pricing = 'current') c
FULL JOIN (FROM months WHERE pricing = 'same_month') h USING (id_beneficiario, month_start)
WHERE c.kwh IS DISTINCT FROM h.kwh OR c.fee IS DISTINCT FROM h.fee OR c.variance IS DISTINCT FROM h.variance
