-- builds on: subscriber_month_variance
WITH RECURSIVE months AS (
    SELECT id_beneficiario, month_start, row_number() OVER in_time AS step, greatest(variance_kwh, 0) AS earned_kwh,
           greatest(-variance_kwh, 0) AS shortfall, sum(earned_kwh) OVER in_time AS earned_so_far,
           sum(earned_kwh) OVER (in_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 60 MONTH PRECEDING) AS lapsed
    FROM subscriber_month_variance
    WHERE month_start <= DATE '2025-12-01'
    WINDOW in_time AS (PARTITION BY id_beneficiario ORDER BY month_start)
), spending AS (
    SELECT id_beneficiario, 0::BIGINT AS step, 0::HUGEINT AS gone FROM months WHERE step = 1
    UNION ALL
    SELECT m.id_beneficiario, m.step, least(greatest(gone, lapsed) + shortfall, earned_so_far)
    FROM spending s JOIN months m ON m.id_beneficiario = s.id_beneficiario AND m.step = s.step + 1
)
SELECT id_beneficiario, month_start AS earned_month, (month_start + INTERVAL 60 MONTH)::DATE AS expiry_month,
       earned_kwh, least(earned_kwh, earned_so_far - gone)::BIGINT AS remaining_kwh
FROM months
JOIN (SELECT id_beneficiario, max(gone) AS gone FROM spending GROUP BY ALL) USING (id_beneficiario)
WHERE remaining_kwh > 0 AND expiry_month > DATE '2025-12-01'
