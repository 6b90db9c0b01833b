-- builds on: quota_links
WITH claims AS (
    SELECT *, ceil(1000 * quota_kwh::BIGINT / count(*) OVER (PARTITION BY id_beneficiario))::HUGEINT AS claim
    FROM quota_links
), cut AS (
    SELECT *, 1000000 * claim // sum(claim) OVER plant AS units, 1000000 * claim % sum(claim) OVER plant AS remainder
    FROM claims
    WINDOW plant AS (PARTITION BY id_tbl_usina)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id_tbl_usina ORDER BY remainder DESC, id_beneficiario) AS place,
           1000000 - sum(units) OVER (PARTITION BY id_tbl_usina) AS left_over
    FROM cut
)
SELECT id_tbl_usina, id_beneficiario, quota_kwh,
       (if(place <= left_over, units + 1, units) * 0.0001)::DECIMAL(7, 4) AS share_percent
FROM ranked
