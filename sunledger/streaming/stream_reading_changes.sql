-- builds on: standing_changes
SELECT numero_instalacao_beneficiario AS instalacao, month_start, change_id, changed_at, change_type, edp_total_kwh,
       change_count
FROM standing_changes
