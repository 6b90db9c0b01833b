-- builds on: whole_kwh
SELECT source_column, shape, count(*) AS value_count, sum(kwh)::BIGINT AS whole_kwh,
       (sum(fraction) FILTER (shape = 'ok'))::DECIMAL(28, 3) AS dropped_kwh
FROM (
    SELECT source_column, kwh,
           ('0.' || regexp_extract(split_part(stored, ',', 2), '^[0-9]{0,3}') || '0')::DECIMAL(5, 4) AS fraction,
           CASE WHEN stored IS NULL THEN 'missing'
                WHEN kwh IS NULL THEN 'unreadable'
                WHEN NOT regexp_matches(split_part(stored, ',', 1), '[0-9]') THEN 'blank'
                WHEN stored LIKE '%,%.%'
                  OR len([1 FOR run IN regexp_extract_all(stored, '[.][0-9]*') IF length(run) <> 4]) > 0
                THEN 'ambiguous'
                WHEN regexp_extract(stored, '^[^0-9]*') LIKE '%-%' THEN 'negative'
                ELSE 'ok' END AS shape
    FROM (
        SELECT 'readings.fora_ponta_kwh' AS source_column, fora_ponta_kwh AS stored FROM readings
        UNION ALL SELECT 'readings.ponta_kwh', ponta_kwh FROM readings
        UNION ALL SELECT 'generation.fora_ponta_kwh', fora_ponta_kwh FROM generation
    ) JOIN whole_kwh ON text IS NOT DISTINCT FROM stored
)
GROUP BY source_column, shape
