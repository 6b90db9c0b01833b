-- builds on: statement_rows
-- Each statement row as JSON, with its place in a sorted array.
SELECT *,
       row_number() OVER (
           ORDER BY parceiro NULLS FIRST, mes_ano, instalacao, cpf_cnpj_beneficiario NULLS FIRST,
                    nome_beneficiario NULLS FIRST, kWhDisponibilizadosMes NULLS FIRST, valorMensalidade NULLS FIRST,
                    percent_desc_energia NULLS FIRST, percentual_desconto_aplicado NULLS FIRST, edp_total_kwh,
                    id_tbl_plano_assinatura_benef, valor_kwh_edp NULLS FIRST
       ) AS place,
       '{' || concat_ws(',',
           '"parceiro":' || to_json(parceiro),
           '"ano":' || ano,
           '"semestre":' || to_json(semestre),
           '"mes_ano":' || to_json(mes_ano),
           '"instalacao":' || to_json(instalacao),
           '"cpf_cnpj_beneficiario":' || to_json(cpf_cnpj_beneficiario),
           '"nome_beneficiario":' || to_json(nome_beneficiario),
           '"kWhDisponibilizadosMes":' || kWhDisponibilizadosMes,
           '"valorMensalidade":' || valorMensalidade,
           '"percent_desc_energia":' || percent_desc_energia,
           '"valor_kwh":' || valor_kwh,
           CASE WHEN pricing <> 'current' THEN '"percentual_desconto_aplicado":' || percentual_desconto_aplicado END,
           '"edp_total_kwh":' || edp_total_kwh,
           '"edp_dif_recebidos_x_contratado":' || edp_dif_recebidos_x_contratado,
           '"id_tbl_plano_assinatura_benef":' || id_tbl_plano_assinatura_benef,
           '"valor_kwh_edp":' || valor_kwh_edp
       ) || '}' AS record_json
FROM statement_rows
WHERE pricing <> 'as_of' AND NOT corrected
