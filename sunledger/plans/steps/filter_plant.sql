SELECT * FROM plants WHERE nome_usina IN (SELECT nome_usina FROM report_requests)
