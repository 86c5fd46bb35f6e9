"""Schemas shared by the tests."""

DETAIL_SCHEMA = ("place_id bigint, municipio string, nome_local string, bairro string, zona int, latitude double, "
                 "longitude double, numero_secao int, ano_eleicao int, cargo string, candidato string, "
                 "total_votos bigint")
