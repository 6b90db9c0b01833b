-- builds on: whole_kwh
SELECT c.*, date_trunc('month', mes_ano)::DATE AS month_start,
       CASE WHEN change_type = 'upsert' THEN try_cast(off_peak.kwh::HUGEINT + peak.kwh AS BIGINT) END AS edp_total_kwh,
       count(*) OVER (PARTITION BY numero_instalacao_beneficiario, month_start) AS change_count
FROM (SELECT DISTINCT * FROM reading_changes) c
JOIN whole_kwh off_peak ON off_peak.text IS NOT DISTINCT FROM c.fora_ponta_kwh
JOIN whole_kwh peak ON peak.text IS NOT DISTINCT FROM c.ponta_kwh
WHERE numero_instalacao_beneficiario IS NOT NULL AND mes_ano IS NOT NULL AND change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (
    PARTITION BY numero_instalacao_beneficiario, month_start ORDER BY changed_at DESC, change_id DESC
) = 1
