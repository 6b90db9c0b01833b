SELECT changed_at::DATE AS change_day, count(*) AS change_count, count(*) FILTER (kind = 'upsert') AS upserts,
       count(*) FILTER (kind = 'delete') AS deletes, change_count - upserts - deletes AS invalid,
       count(*) FILTER (kind IN ('upsert', 'delete') AND date_diff('month', mes_ano, changed_at) > 3) AS backdated
FROM (
    SELECT DISTINCT *, if(numero_instalacao_beneficiario IS NULL OR mes_ano IS NULL, NULL, change_type) AS kind
    FROM reading_changes
)
GROUP BY change_day
