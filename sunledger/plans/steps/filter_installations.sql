SELECT * FROM readings WHERE numero_instalacao_beneficiario IN (SELECT unnest(installations) FROM report_requests)
