-- builds on: installation_month_energy
SELECT instalacao, (previous + INTERVAL 1 MONTH)::DATE AS gap_start, (month_start - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', previous, month_start) - 1)::INT AS missing_months
FROM (
    SELECT *, lag(month_start) OVER (PARTITION BY instalacao ORDER BY month_start) AS previous
    FROM installation_month_energy
)
WHERE missing_months > 0
