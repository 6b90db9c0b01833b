-- builds on: partner_months
SELECT id_parceiros, ano, n AS subscriber_months, ratios[ceil(n / 10)::INT] AS p10, ratios[ceil(n / 2)::INT] AS p50,
       ratios[ceil(9 * n / 10)::INT] AS p90
FROM (
    SELECT id_parceiros, ano, count(*) AS n, list_sort(list(received_kwh / contracted_kwh)) AS ratios
    FROM partner_months
    WHERE contracted_kwh > 0
    GROUP BY ALL
)
