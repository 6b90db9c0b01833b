-- builds on: subscriber_month_variance
SELECT id_parceiros, year(month_start)::INT AS ano, v.*
FROM subscriber_month_variance v
JOIN beneficiaries USING (id_beneficiario)
JOIN partners ON id_parceiros = tbl_parceiro_id_parceiros
