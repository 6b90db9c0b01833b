-- builds on: whole_kwh
SELECT r.*, date_trunc('month', mes_ano)::DATE AS month_start, year(mes_ano)::INT AS ano,
       ((month(mes_ano) + 5) // 6)::INT AS semester_no, 'Semestre_' || semester_no || '_' || ano AS semestre,
       off_peak.kwh AS fora_ponta_int, peak.kwh AS ponta_int,
       try_cast(off_peak.kwh::HUGEINT + peak.kwh AS BIGINT) AS edp_total_kwh
FROM readings r
JOIN whole_kwh off_peak ON off_peak.text IS NOT DISTINCT FROM r.fora_ponta_kwh
JOIN whole_kwh peak ON peak.text IS NOT DISTINCT FROM r.ponta_kwh
