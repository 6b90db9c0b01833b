-- builds on: statement_records
SELECT request_id, s.*
FROM report_requests JOIN statement_records s USING (nome_usina)
WHERE pricing = 'same_month' AND list_contains(installations, instalacao) AND ano >= min_year
