-- builds on: quota_links, unit_month_generation
SELECT id_tbl_usina, count(share) AS subscribers, coalesce(sum(share), 0) AS contracted_kwh, capacity_kwh,
       CASE WHEN capacity_kwh > 0 THEN contracted_kwh / capacity_kwh END AS load_ratio
FROM plants
LEFT JOIN (
    SELECT id_tbl_usina, quota_kwh / count(*) OVER (PARTITION BY id_beneficiario) AS share FROM quota_links
) USING (id_tbl_usina)
LEFT JOIN (
    SELECT numero_instalacao_geradora, avg(generated_kwh) AS capacity_kwh
    FROM unit_month_generation
    WHERE year(month_start) = 2025
    GROUP BY ALL
) USING (numero_instalacao_geradora)
GROUP BY id_tbl_usina, capacity_kwh
