SELECT id_tbl_plano_assinatura_benef, kwhdisponibilizadosmes AS kWhDisponibilizadosMes,
       valormensalidade AS valorMensalidade,
       ((2 * cents + sign(cents) * abs(kwh)) // nullif(2 * kwh, 0) * 0.01)::DECIMAL(15, 2) AS valor_kwh
FROM (SELECT *, (valormensalidade * 100)::HUGEINT AS cents, kwhdisponibilizadosmes::HUGEINT AS kwh FROM plans)
