-- builds on: monthly_statement
SELECT * FROM monthly_statement
