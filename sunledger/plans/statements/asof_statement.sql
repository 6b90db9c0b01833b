-- builds on: statement_rows
SELECT * EXCLUDE (nome_usina, pricing, corrected) FROM statement_rows WHERE pricing = 'as_of' AND NOT corrected
