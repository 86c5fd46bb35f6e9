"""Star build on small hand-made inputs: first row wins, dense ids, key
matching, unmatched lines, and the checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from urnaflow.operators import star

LISTING_SCHEMA = ("source_file string, source_line int, name string, zona string, localidade string, "
                  "endereco string, bairro string, latitude string, longitude string")
BALLOT_SCHEMA = ("source_file string, source_line int, ano_eleicao int, nr_turno int, nr_secao int, "
                 "ds_cargo string, nr_votavel int, nm_votavel string, qt_votos bigint, nm_local_votacao string, "
                 "nm_municipio string")


def listings(spark):
    # Invented places; two files list the same school with different coordinates.
    rows = [
        ("urnas/2018.csv", 2, "Escola  São João", "24.0", "Vila Alta", "Rua A", "Centro", "-4,5", "-42.1"),
        ("urnas/2016.csv", 3, "ESCOLA SAO JOAO ", "24", "VILA ALTA", "Rua B", "Centro", "-4.6", "-42.2"),
        ("urnas/2016.csv", 2, "Colégio X", "10.0", "Vila Alta", "Rua C", None, "0", "0.0"),
        ("urnas/2016.csv", 4, "Colégio X", "11.0", "Outra", "Rua D", "Sul", None, "-42"),
        ("urnas/2016.csv", 5, None, None, "Vila Alta", None, None, "abc", "-42"),
        ("urnas/2018.csv", 3, "Colegio X", "2.0", "Vila  Alta", "Rua E", "Norte", "-4", "-42"),
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def ballots(spark):
    # Invented vote lines: accent and spacing variants, a null place name,
    # an unknown place and a repeated line.
    rows = [
        ("v/2016.csv", 2, 2016, 1, 5, "Prefeito", 10, "ANA", 7, "ESCOLA SÃO JOÃO", "VILA ALTA"),
        ("v/2016.csv", 3, 2016, 2, 5, "Prefeito", 10, "ANA", 3, "escola sao joao", "vila alta"),
        ("v/2016.csv", 4, 2016, 1, 5, "Prefeito", 10, "ANA", 3, "escola sao joao", "vila alta"),
        ("v/2016.csv", 5, 2016, 1, 6, "Prefeito", 95, "VOTO BRANCO", 0, "COLEGIO X", "OUTRA"),
        ("v/2016.csv", 6, 2016, 1, 7, "Prefeito", 96, "VOTO NULO", 2, None, "VILA ALTA"),
        ("v/2016.csv", 7, 2016, 1, 8, "Prefeito", 10, "ANA", 9, "ESCOLA DESCONHECIDA", "VILA ALTA"),
        ("v/2016.csv", 8, 2016, 1, 8, "Prefeito", 10, "ANA", None, "COLEGIO X", "VILA ALTA"),
    ]
    return spark.createDataFrame(rows, BALLOT_SCHEMA)


def test_places_first_row_wins_and_ids_are_dense(spark):
    places = star.build_places(listings(spark)).orderBy("place_id").collect()
    assert [p.place_id for p in places] == [1, 2, 3, 4]
    # Order of first appearance: (file, line) in binary order.
    assert [p.place_name for p in places] == ["Colégio X", "ESCOLA SAO JOAO ", "Colégio X", None]
    school = places[1]
    assert (school.zone, school.address, school.latitude, school.longitude) == (24, "Rua B", -4.6, -42.2)
    assert places[0].zone == 10 and places[0].latitude == 0.0 and places[0].geom is not None
    assert places[2].municipality == "Outra" and places[2].latitude is None and places[2].geom is None
    assert places[3].latitude is None


def test_ids_do_not_depend_on_partitioning(spark):
    a = star.build_places(listings(spark)).orderBy("place_id").collect()
    b = star.build_places(listings(spark).repartition(5)).orderBy("place_id").collect()
    assert a == b


def test_votes_match_accent_insensitively_and_keep_repeats(spark):
    places = star.build_places(listings(spark))
    keys = star.place_key_table(places)
    votes = star.build_votes(ballots(spark), keys)
    by_place = {r[0]: (r[1], r[2]) for r in votes.groupBy("place_id").agg(
        F.count(F.lit(1)), F.sum("votes")).collect()}
    assert by_place[2] == (3, 13)      # the school, repeated line counted twice
    assert by_place[3] == (1, 0)       # Colégio X in Outra, a 0-vote line
    assert by_place[4] == (1, 2)       # null name matches the null-name place
    assert by_place[1] == (1, None)    # null vote count kept as null
    unmatched = star.unmatched_lines(ballots(spark), keys).collect()
    assert [u.nm_local_votacao for u in unmatched] == ["ESCOLA DESCONHECIDA"]
    assert votes.count() + len(unmatched) == ballots(spark).count()


def test_detail_merges_rounds_and_checks_pass(spark):
    places = star.build_places(listings(spark))
    votes = star.build_votes(ballots(spark), star.place_key_table(places))
    detail = star.vote_detail(places, votes).where("place_id = 2").collect()
    assert len(detail) == 1 and detail[0].total_votos == 13 and detail[0].municipio == "VILA ALTA"
    assert star.primary_key_violations(places).count() == 0
    assert star.foreign_key_violations(votes, places).count() == 0


def test_checks_report_planted_violations(spark):
    places = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "place_id bigint, place_name string")
    votes = spark.createDataFrame([(2,), (3,), (3,), (None,)], "place_id bigint")
    pk = {(r.place_id, r.occurrences) for r in star.primary_key_violations(places).collect()}
    assert pk == {(1, 2), (None, 1)}
    fk = {(r.place_id, r.rows) for r in star.foreign_key_violations(votes, places).collect()}
    assert fk == {(3, 2)}
