SELECT id_beneficiario, id_parceiros, nome AS parceiro
FROM beneficiaries JOIN partners ON id_parceiros = tbl_parceiro_id_parceiros
