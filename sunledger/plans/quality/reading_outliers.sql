-- builds on: installation_month_energy
SELECT instalacao, month_start, total_kwh, median_kwh, deviation_kwh, (total_kwh - median_kwh) / deviation_kwh AS score
FROM installation_month_energy
JOIN (
    SELECT instalacao, median(total_kwh::DOUBLE) AS median_kwh, mad(total_kwh::DOUBLE) AS deviation_kwh
    FROM installation_month_energy
    GROUP BY instalacao
    HAVING count(*) >= 12
) USING (instalacao)
WHERE deviation_kwh > 0 AND abs(total_kwh - median_kwh) > 6 * deviation_kwh
