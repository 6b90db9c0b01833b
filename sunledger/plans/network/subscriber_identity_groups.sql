-- builds on: keyed_subscribers
WITH RECURSIVE records AS MATERIALIZED (
    SELECT id_beneficiario AS id, 'installation ' || nullif(instalacao, '') AS installation,
           CASE WHEN length(digits) IN (11, 14) THEN 'tax id ' || digits END AS tax_id
    FROM (SELECT *, regexp_replace(cpf_cnpj_beneficiario, '[^0-9]', '', 'g') AS digits FROM keyed_subscribers)
), traits AS (
    SELECT id, unnest([installation, tax_id]) AS trait FROM records
), ties AS MATERIALIZED (
    SELECT DISTINCT a.id, b.id AS neighbour FROM traits a JOIN traits b USING (trait)
), reached(origin, id) AS (
    SELECT id, id FROM records
    UNION
    SELECT origin, neighbour FROM reached JOIN ties USING (id)
)
SELECT origin AS id_beneficiario, min(id) AS group_id, count(*) AS group_subscribers,
       count(DISTINCT tax_id) AS group_tax_ids, count(DISTINCT installation) AS group_installations
FROM reached JOIN records USING (id)
GROUP BY origin
