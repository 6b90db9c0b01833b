SELECT numero_instalacao_geradora, strftime(g.mes_ano, '%Y-%m') AS mes_ano, year(g.mes_ano)::INT AS ano,
       fora_ponta_kwh AS total_kwh_gerado
FROM generation g
