-- builds on: subscriber_month_variance
SELECT id_beneficiario, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS month_count,
       -sum(variance_kwh)::BIGINT AS shortfall_kwh
FROM (
    SELECT *, count(*) FILTER (step IS DISTINCT FROM 1) OVER (PARTITION BY id_beneficiario ORDER BY month_start) AS run
    FROM (
        SELECT *, date_diff('month', lag(month_start) OVER (PARTITION BY id_beneficiario ORDER BY month_start),
                            month_start) AS step
        FROM subscriber_month_variance
        WHERE variance_kwh < 0
    )
)
GROUP BY id_beneficiario, run
HAVING count(*) >= 3
