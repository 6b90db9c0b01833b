-- builds on: keyed_subscribers, subscriber_plants
SELECT id_beneficiario, instalacao, nome AS parceiro, kwhdisponibilizadosmes AS plan_kwh,
       coalesce(kwh_override, kwhdisponibilizadosmes) AS quota_kwh,
       list_sort(list_distinct(coalesce(linked, []))) AS plant_ids,
       list_sort(list_distinct(coalesce(utilities, []))) AS utility_ids
FROM keyed_subscribers
LEFT JOIN partners ON id_parceiros = tbl_parceiro_id_parceiros
LEFT JOIN plans USING (id_tbl_plano_assinatura_benef)
LEFT JOIN quota_overrides USING (id_beneficiario)
LEFT JOIN (
    SELECT id_beneficiario, list(id_tbl_usina) AS linked, list(id_concessionaria) AS utilities
    FROM subscriber_plants
    GROUP BY id_beneficiario
) USING (id_beneficiario)
