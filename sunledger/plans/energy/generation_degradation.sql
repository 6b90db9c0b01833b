-- builds on: unit_month_generation
SELECT numero_instalacao_geradora, count(*)::INT AS month_count, exp(12 * sum(dt * y) / sum(dt * dt)) AS yearly_factor
FROM (
    SELECT *, t - avg(t) OVER (PARTITION BY numero_instalacao_geradora, month(month_start)) AS dt
    FROM (
        SELECT *, date_diff('month', DATE '2020-01-01', month_start) AS t, ln(generated_kwh) AS y
        FROM unit_month_generation
        WHERE generated_kwh > 0
    )
)
GROUP BY numero_instalacao_geradora
HAVING count(*) >= 24 AND count(DISTINCT month(month_start)) = 12
