-- builds on: keyed_subscribers, installation_month_energy
WITH active AS (
    SELECT id_beneficiario, month_start, min(month_start) OVER (PARTITION BY id_beneficiario) AS cohort_month
    FROM keyed_subscribers JOIN installation_month_energy USING (instalacao)
    WHERE total_kwh > 0
), ages AS (
    SELECT cohort_month, cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month_start) FROM active)))) AS age
    FROM (SELECT cohort_month, count(DISTINCT id_beneficiario) AS cohort_size FROM active GROUP BY cohort_month)
)
SELECT ages.cohort_month, age::INT AS months_since, cohort_size, count(id_beneficiario) AS active_subscribers,
       count(id_beneficiario) / cohort_size AS retention
FROM ages
LEFT JOIN active ON active.cohort_month = ages.cohort_month
                AND date_diff('month', active.cohort_month, month_start) = age
GROUP BY ages.cohort_month, age, cohort_size
