-- builds on: monthly_statement
SELECT id_tbl_usina, ano, ((place - 1) // 500 + 1)::INT AS page_no, count(*)::INT AS record_count,
       list(struct_pack(mes_ano, id_beneficiario, instalacao, edp_total_kwh, edp_dif_recebidos_x_contratado)
            ORDER BY place) AS records
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY id_tbl_usina, ano ORDER BY mes_ano, id_beneficiario, edp_total_kwh) AS place
    FROM monthly_statement
)
GROUP BY id_tbl_usina, ano, page_no
