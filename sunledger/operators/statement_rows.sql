-- builds on: parsed_readings, corrected_readings, subscriber_plants, latest_plan_per_month
-- The statement on each pricing, over stored and over corrected readings.
-- DuckDB divides decimals as doubles, so prices are worked out in whole numbers.
WITH combinations AS (
    SELECT r.corrected, partners.nome AS parceiro, t.ano, 'Semestre_' || t.semestre || '_' || t.ano AS semestre,
           r.mes_ano, s.instalacao, s.cpf_cnpj_beneficiario, s.nome_beneficiario, r.edp_total_kwh,
           t.valor_medio_kwh AS valor_kwh_edp, s.id_beneficiario, s.id_tbl_usina, s.nome_usina, id_parceiros,
           id_tbl_plano_assinatura_benef, p.kwhdisponibilizadosmes AS plan_kwh, p.valormensalidade AS plan_fee,
           p.percent_desc_energia AS plan_discount
    FROM (
        SELECT false AS corrected, numero_instalacao_beneficiario, mes_ano, edp_total_kwh FROM parsed_readings
        UNION ALL SELECT true, numero_instalacao_beneficiario, mes_ano, edp_total_kwh FROM corrected_readings
    ) r
    JOIN subscriber_plants s ON s.instalacao = r.numero_instalacao_beneficiario
    JOIN plans p USING (id_tbl_plano_assinatura_benef)
    JOIN partners ON id_parceiros = s.tbl_parceiro_id_parceiros
    JOIN tariffs t ON t.id_concessionaria = s.id_concessionaria AND t.ano = year(r.mes_ano)
                  AND t.semestre = (month(r.mes_ano) + 5) // 6
    WHERE r.edp_total_kwh IS NOT NULL
), saved AS (
    SELECT pricing, c.id_tbl_plano_assinatura_benef, c.mes_ano,
           arg_max(h.kWhDisponibilizadosMes, h.month_start) AS saved_kwh,
           arg_max(h.valorMensalidade, h.month_start) AS saved_fee,
           arg_max(h.percent_desc_energia, h.month_start) AS saved_discount
    FROM (
        SELECT DISTINCT unnest(['same_month', 'as_of']) AS pricing, id_tbl_plano_assinatura_benef, mes_ano
        FROM combinations
    ) c
    JOIN latest_plan_per_month h USING (id_tbl_plano_assinatura_benef)
    WHERE h.month_start <= c.mes_ano AND (pricing = 'as_of' OR h.month_start = date_trunc('month', c.mes_ano))
    GROUP BY ALL
), termed AS (
    SELECT *, coalesce(saved_kwh, plan_kwh) AS kwh, coalesce(saved_fee, plan_fee) AS fee,
           (fee * 100)::HUGEINT AS cents, kwh * (valor_kwh_edp * 10000)::HUGEINT AS cost,
           CASE WHEN pricing = 'current' THEN coalesce(kwh_override, kwh) ELSE kwh END AS quota
    FROM (SELECT unnest(['current', 'same_month', 'as_of']) AS pricing, * FROM combinations)
    LEFT JOIN saved USING (pricing, id_tbl_plano_assinatura_benef, mes_ano)
    LEFT JOIN quota_overrides USING (id_beneficiario)
)
SELECT parceiro, ano, semestre, mes_ano, instalacao, cpf_cnpj_beneficiario, nome_beneficiario,
       kwh AS kWhDisponibilizadosMes, fee AS valorMensalidade,
       coalesce(saved_discount, plan_discount) AS percent_desc_energia,
       ((2 * cents + sign(cents) * abs(kwh::HUGEINT)) // nullif(2 * kwh::HUGEINT, 0) * 0.01)::DECIMAL(15, 2)
           AS valor_kwh,
       try_cast(CASE WHEN valor_kwh_edp = 0 OR sign(cost - 100 * cents) * sign(cost) < 0 THEN 0
                     ELSE (20000 * (cost - 100 * cents) + cost) // nullif(2 * cost, 0) END * 0.01
                AS DECIMAL(15, 2)) AS percentual_desconto_aplicado,
       edp_total_kwh,
       CASE WHEN edp_total_kwh > 0 THEN try_cast(edp_total_kwh::HUGEINT - quota AS BIGINT) ELSE 0 END
           AS edp_dif_recebidos_x_contratado,
       id_tbl_plano_assinatura_benef, valor_kwh_edp, id_beneficiario, id_tbl_usina, id_parceiros,
       nome_usina, pricing, corrected
FROM termed
WHERE kwh IS DISTINCT FROM 0
