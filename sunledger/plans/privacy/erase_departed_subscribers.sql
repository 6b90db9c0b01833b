-- builds on: keyed_subscribers
SELECT id_beneficiario,
       (SELECT date_trunc('month', max(mes_ano))::DATE FROM (FROM readings UNION ALL BY NAME FROM reading_changes)
        WHERE numero_instalacao_beneficiario = instalacao) AS last_month,
       (SELECT count(*) FROM plant_links WHERE tbl_beneficiario_id_beneficiario = s.id_beneficiario) AS links_erased,
       (SELECT count(*) FROM quota_overrides o WHERE o.id_beneficiario = s.id_beneficiario) AS overrides_erased,
       (SELECT count(*) FROM readings WHERE numero_instalacao_beneficiario = instalacao) AS readings_erased,
       (SELECT count(*) FROM reading_changes WHERE numero_instalacao_beneficiario = instalacao) AS changes_erased,
       (SELECT count(*) FROM report_requests WHERE list_contains(installations, instalacao)) AS requests_edited
FROM keyed_subscribers s
WHERE last_month < DATE '2024-01-01'
