-- builds on: installation_month_energy
SELECT instalacao, month_start, total_kwh, max(earlier_kwh) FILTER (back = 1) AS previous_month_kwh,
       max(earlier_kwh) FILTER (back = 12) AS previous_year_kwh,
       CASE WHEN previous_year_kwh > 0 THEN total_kwh / previous_year_kwh END AS year_ratio,
       (sum(earlier_kwh) FILTER (back < 12))::BIGINT AS trailing_kwh,
       (count(*) FILTER (back < 12))::INT AS trailing_months
FROM (
    SELECT e.*, earlier.total_kwh AS earlier_kwh, date_diff('month', earlier.month_start, e.month_start) AS back
    FROM installation_month_energy e JOIN installation_month_energy earlier USING (instalacao)
    WHERE back BETWEEN 0 AND 12
)
GROUP BY instalacao, month_start, total_kwh
