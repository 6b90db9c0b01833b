-- builds on: subscriber_month_variance
WITH RECURSIVE months AS MATERIALIZED (
    SELECT id_beneficiario, month_start, coalesce(variance_kwh, 0) AS variance_kwh,
           row_number() OVER (PARTITION BY id_beneficiario ORDER BY month_start) AS step
    FROM subscriber_month_variance
), carried AS (
    SELECT *, variance_kwh AS cumulative_kwh, variance_kwh AS net FROM months WHERE step = 1
    UNION ALL
    SELECT m.*, c.cumulative_kwh + m.variance_kwh, greatest(c.net, 0) + m.variance_kwh
    FROM carried c JOIN months m ON m.id_beneficiario = c.id_beneficiario AND m.step = c.step + 1
)
SELECT id_beneficiario, month_start, variance_kwh, cumulative_kwh, greatest(net, 0) AS balance_kwh,
       greatest(-net, 0) AS uncovered_kwh
FROM carried
