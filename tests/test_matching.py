"""Loads from delivered files, other ways of matching places, and republished documents."""

from __future__ import annotations

import csv
import io
import os
from urnaflow.operators import matching
from urnaflow.plans import build_jobs
from pyspark.sql import functions as F

HEADER = "ANO_ELEICAO,NR_TURNO,NR_SECAO,DS_CARGO,NR_VOTAVEL,NM_VOTAVEL,QT_VOTOS,NM_LOCAL_VOTACAO,NM_MUNICIPIO"


def test_abbreviations_are_written_out(spark):
    # Made-up names for the test.
    cases = {"ESC.MUN. SAO X": "ESCOLA MUNICIPAL SAO X", "U.E. Y (ANEXO)": "UNIDADE ESCOLAR Y",
             "U. E. Y": "UNIDADE ESCOLAR Y", "DESC. Z": "DESC. Z", "(ANEXO) Z": "(ANEXO) Z", "": ""}
    rows = spark.createDataFrame(list(cases.items()), "key string, want string")
    for row in rows.select("want", matching.expand_abbreviations(F.col("key")).alias("got")).collect():
        assert row.got == row.want


def test_star_from_files_of_mixed_form(spark, tmp_path):
    """Header order and case, line ends and charsets differ; the rows are made up for the test."""
    description = ", ".join(["texto"] * 5000)
    files = [
        ("entregas/urnas/a_2020.csv", f'Name,description,ZONA,LOCALIDADE,ENDERECO,BAIRRO,LATITUDE,LONGITUDE\r\n'
         f'Escola São João,"{description}",24.0,AÇAÍ,RUA A,CENTRO,"-5,5",-42\r\nCreche,,x,AÇAÍ,,,,\r\n', "ibm850", "cp850"),
        ("entregas/urnas/b_2020.csv", "name,zona\nsem colunas,1\n", None, "utf-8"),
        ("entregas/votacao/a_2020.csv", HEADER.lower() + "\r2020,1,7,Prefeito,10,ANA,5,ESCOLA SAO JOAO,ACAI\r"
         "2020,1,7,Prefeito,10,ANA,5,ESCOLA SAO JOAO,ACAI\r2020,1,7,Prefeito,10,ANA,99999999999,OUTRA,ACAI\r", None,
         "utf-8"),
        ("entregas/votacao/b_2020.csv", ",".join(reversed(HEADER.split(","))) + "\nAÇAÍ,Escola São João,x,ANA,10,Prefeito,7,1,2020\n",
         "unknown", "cp1252"),
        ("entregas/votacao/c_2020.csv", "", None, "utf-8"),
    ]
    rows = [(path, bytearray(text.encode(charset)), declared) for path, text, declared, charset in files]
    spark.createDataFrame(rows, "path string, content binary, charset string").write.parquet(
        f"{tmp_path}/delivered_files.parquet")
    got = build_jobs.build_star_from_files(spark, str(tmp_path), f"{tmp_path}/out").orderBy("place_id").collect()
    assert [tuple(r) for r in got] == [(1, "Escola São João", "AÇAÍ", 24, -5.5, -42.0, 3, 10),
                                       (2, "Creche", "AÇAÍ", None, None, None, 0, 0)]
    assert {r.path for r in spark.read.parquet(f"{tmp_path}/out/rejected_files").collect()} == {
        "entregas/urnas/b_2020.csv", "entregas/votacao/c_2020.csv"}
    charsets = {r.path[9:]: r.charset for r in spark.read.parquet(f"{tmp_path}/out/charsets").collect()}
    assert charsets["urnas/a_2020.csv"] == "ibm850" and charsets["votacao/b_2020.csv"] == "windows-1252"
    assert spark.read.parquet(f"{tmp_path}/out/unmatched_lines").count() == 1
