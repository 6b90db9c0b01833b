-- builds on: subscriber_month_variance
SELECT tax_id, year(month_start)::INT AS ano, if(length(tax_id) = 11, 'person', 'company') AS holder_type,
       count(DISTINCT id_beneficiario) AS subscribers, count(*) AS subscriber_months,
       sum(received_kwh)::BIGINT AS received_kwh, sum(coalesce(contracted_kwh, 0))::BIGINT AS contracted_kwh,
       sum(coalesce(variance_kwh, 0))::BIGINT AS variance_kwh, sum(coalesce(fee, 0))::DECIMAL(28, 2) AS fees
FROM subscriber_month_variance
JOIN (SELECT id_beneficiario, regexp_replace(cpf_cnpj_beneficiario, '[^0-9]', '', 'g') AS tax_id FROM beneficiaries)
    USING (id_beneficiario)
WHERE length(tax_id) IN (11, 14)
GROUP BY tax_id, ano
