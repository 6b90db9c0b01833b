-- builds on: quota_links, plant_subscription_load
WITH RECURSIVE allocations AS (
    SELECT 0 AS iteration, id_beneficiario, id_tbl_usina, quota_kwh, capacity_kwh,
           quota_kwh / count(*) OVER (PARTITION BY id_beneficiario) AS kwh
    FROM quota_links JOIN plant_subscription_load USING (id_tbl_usina)
    WHERE capacity_kwh > 0
    UNION ALL
    SELECT iteration + 1, id_beneficiario, id_tbl_usina, quota_kwh, capacity_kwh,
           quota_kwh * (relieved / sum(relieved) OVER (PARTITION BY id_beneficiario))
    FROM (
        SELECT *, kwh / (sum(kwh) OVER (PARTITION BY id_tbl_usina) / capacity_kwh) AS relieved
        FROM allocations
        WHERE iteration < 10
    )
)
SELECT id_beneficiario, id_tbl_usina, kwh AS allocated_kwh,
       sum(kwh) OVER (PARTITION BY id_tbl_usina) / capacity_kwh AS plant_load
FROM allocations
WHERE iteration = 10
