-- builds on: installation_month_energy
SELECT instalacao, list({'month_start': month_start, 'total_kwh': total_kwh} ORDER BY month_start) AS months
FROM installation_month_energy
GROUP BY instalacao
