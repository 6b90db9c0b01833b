-- builds on: subscriber_plants
SELECT id_beneficiario, id_tbl_usina, nome_usina, id_concessionaria FROM subscriber_plants
