-- builds on: keyed_subscribers
SELECT id_beneficiario, issue, instalacao
FROM (
    SELECT id_beneficiario, instalacao,
           coalesce(instalacao, '') = '' AS no_installation,
           composite NOT LIKE '%#%' AS no_separator,
           composite LIKE '%#%#%' AS extra_separator,
           length(substr(composite, instr(composite, '#') + 1)) > 99 AS truncated,
           instalacao <> '' AND count(*) OVER (PARTITION BY instalacao) > 1 AS shared_installation,
           length(tax_digits) NOT IN (11, 14) AS bad_tax_id,
           composite LIKE '%#%' AND key_digits <> '' AND tax_digits <> '' AND key_digits <> tax_digits
               AS tax_id_mismatch
    FROM (
        SELECT *, cpf_numero_instalacao AS composite,
               regexp_replace(split_part(cpf_numero_instalacao, '#', 1), '[^0-9]', '', 'g') AS key_digits,
               regexp_replace(coalesce(cpf_cnpj_beneficiario, ''), '[^0-9]', '', 'g') AS tax_digits
        FROM keyed_subscribers
    )
) UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (id_beneficiario, instalacao))))
WHERE applies
