SELECT *, replace(substr(cpf_numero_instalacao, instr(cpf_numero_instalacao, '#') + 1, 99), '#', '') AS instalacao
FROM beneficiaries
