-- Every kWh text that occurs anywhere, with its whole kWh; null if it is unreadable.
SELECT text,
       CASE WHEN whole IN ('', '+', '-') THEN 0
            WHEN regexp_full_match(whole, '[+-]?[0-9]+') THEN try_cast(whole AS BIGINT) END AS kwh
FROM (
    SELECT text, trim(split_part(replace(coalesce(text, ''), '.', ''), ',', 1), ' ') AS whole
    FROM (
        SELECT unnest([fora_ponta_kwh, ponta_kwh]) AS text FROM readings
        UNION SELECT unnest([fora_ponta_kwh, ponta_kwh]) FROM reading_changes
        UNION SELECT fora_ponta_kwh FROM generation
    )
)
