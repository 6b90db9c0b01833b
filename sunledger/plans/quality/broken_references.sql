-- builds on: keyed_subscribers
WITH foreign_keys(key_no, child_table, parent_table) AS (VALUES
    (1, 'readings', 'beneficiaries'), (2, 'beneficiaries', 'plans'), (3, 'beneficiaries', 'partners'),
    (4, 'plant_links', 'beneficiaries'), (5, 'plant_links', 'plants'), (6, 'plan_history', 'plans'),
    (7, 'quota_overrides', 'beneficiaries'), (8, 'plants', 'tariffs'), (9, 'generation', 'plants')
), pointers(key_no, value, found) AS (
    SELECT 1, numero_instalacao_beneficiario AS v, v IN (SELECT instalacao FROM keyed_subscribers) FROM readings
    UNION ALL
    SELECT 2, id_tbl_plano_assinatura_benef AS v, v IN (SELECT id_tbl_plano_assinatura_benef FROM plans)
    FROM beneficiaries
    UNION ALL
    SELECT 3, tbl_parceiro_id_parceiros AS v, v IN (SELECT id_parceiros FROM partners) FROM beneficiaries
    UNION ALL
    SELECT 4, tbl_beneficiario_id_beneficiario AS v, v IN (SELECT id_beneficiario FROM beneficiaries) FROM plant_links
    UNION ALL
    SELECT 5, tbl_usina_id_tbl_usina AS v, v IN (SELECT id_tbl_usina FROM plants) FROM plant_links
    UNION ALL
    SELECT 6, id_tbl_plano_assinatura_benef AS v, v IN (SELECT id_tbl_plano_assinatura_benef FROM plans)
    FROM plan_history
    UNION ALL
    SELECT 7, id_beneficiario AS v, v IN (SELECT id_beneficiario FROM beneficiaries) FROM quota_overrides
    UNION ALL
    SELECT 8, tbl_concessionaria_id_concessionaria AS v, v IN (SELECT id_concessionaria FROM tariffs) FROM plants
    UNION ALL
    SELECT 9, numero_instalacao_geradora AS v, v IN (SELECT numero_instalacao_geradora FROM plants) FROM generation
)
SELECT child_table, parent_table, count(pointers.key_no) AS child_rows, child_rows - count(value) AS null_rows,
       count(value) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT value) FILTER (found IS NOT TRUE) AS orphan_values
FROM foreign_keys LEFT JOIN pointers USING (key_no)
GROUP BY child_table, parent_table
