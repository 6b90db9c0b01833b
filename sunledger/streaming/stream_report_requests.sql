-- builds on: requested_reports
SELECT request_id, requested_at, report_json, detail_records, generation_records, total_kwh
FROM report_requests JOIN requested_reports USING (request_id)
