-- builds on: statement_rows
SELECT * EXCLUDE (percentual_desconto_aplicado, nome_usina, pricing, corrected)
FROM statement_rows
WHERE pricing = 'current' AND NOT corrected
