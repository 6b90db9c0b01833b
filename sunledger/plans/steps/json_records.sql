-- builds on: generation_records
SELECT numero_instalacao_geradora, record_json FROM generation_records
