SELECT * FROM readings WHERE regexp_full_match(numero_instalacao_beneficiario, ' *[+]?0*700101 *')
