SELECT * FROM readings WHERE year(mes_ano) >= 2023
