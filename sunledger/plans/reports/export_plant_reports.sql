-- builds on: monthly_statement
SELECT id_tbl_usina, nome_usina, count(s.mes_ano) AS detail_records,
       (SELECT count(*) FROM generation g WHERE g.numero_instalacao_geradora = p.numero_instalacao_geradora)
           AS generation_records,
       coalesce(sum(edp_total_kwh), 0)::BIGINT AS total_kwh
FROM plants p LEFT JOIN monthly_statement s USING (id_tbl_usina)
GROUP BY id_tbl_usina, nome_usina, p.numero_instalacao_geradora
