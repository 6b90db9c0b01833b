-- builds on: subscriber_month_variance, subscriber_plants
SELECT id_beneficiario, year(month_start)::INT AS ano, count(*)::INT AS priced_months,
       sum(kwh)::BIGINT AS received_kwh, sum(kwh * tariff)::DECIMAL(28, 4) AS tariff_cost,
       sum(fee)::DECIMAL(28, 2) AS fees, (tariff_cost - fees)::DECIMAL(28, 4) AS savings
FROM (
    SELECT id_beneficiario, month_start, received_kwh AS kwh, fee, min(valor_medio_kwh) AS tariff
    FROM subscriber_month_variance
    JOIN subscriber_plants USING (id_beneficiario)
    JOIN tariffs USING (id_concessionaria)
    WHERE ano = year(month_start) AND semestre = (month(month_start) + 5) // 6 AND valor_medio_kwh > 0
      AND fee IS NOT NULL
    GROUP BY ALL
)
GROUP BY id_beneficiario, ano
