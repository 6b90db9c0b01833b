-- builds on: attach_month_history
SELECT id_tbl_plano_assinatura_benef, date_trunc('month', mes_ano)::DATE AS month_start,
       count(DISTINCT id_beneficiario) AS subscribers, kWhDisponibilizadosMes, valorMensalidade, percent_desc_energia,
       has_history, ((2 * cents + sign(cents) * abs(kwh)) // nullif(2 * kwh, 0) * 0.01)::DECIMAL(15, 2) AS valor_kwh
FROM (
    SELECT *, (valorMensalidade * 100)::HUGEINT AS cents, kWhDisponibilizadosMes::HUGEINT AS kwh
    FROM attach_month_history
    WHERE mes_ano IS NOT NULL
)
GROUP BY ALL
