SELECT id_beneficiario, id_tbl_plano_assinatura_benef, kwhdisponibilizadosmes AS kWhDisponibilizadosMes,
       valormensalidade AS valorMensalidade, percent_desc_energia
FROM beneficiaries JOIN plans USING (id_tbl_plano_assinatura_benef)
