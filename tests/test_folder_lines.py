"""Files in a folder read in byte ranges, against the same files held in a table.
All files are made up."""

from __future__ import annotations

import tempfile
from datetime import datetime
from pathlib import Path

from conftest import rows_of
from urnaflow.plans import build_jobs
from urnaflow.sources import csv_files, folder_lines

PLACE = "Name,ZONA,LOCALIDADE,ENDERECO,BAIRRO,LATITUDE,LONGITUDE"
VOTE = "ANO_ELEICAO,NR_TURNO,NR_SECAO,DS_CARGO,NR_VOTAVEL,NM_VOTAVEL,QT_VOTOS,NM_LOCAL_VOTACAO,NM_MUNICIPIO"


def test_ranges_give_the_rows_of_whole_files(spark):
    places = [PLACE, *[f'"Escola São {k}, nova",{k % 90}.0,Vila Ação,Rua {k},Centro,-5.{k},-42' for k in range(3000)], "", "x,1", "", ""]
    votes = [VOTE, *[f"2024,1,{k % 40},Prefeito,{k % 7},NOME {k % 7},{k},\"ESCOLA SAO {k % 3100}, NOVA\",VILA ACAO{',' * (k % 50 == 0)}"
                     for k in range(4000)]]
    files = {"entregas/urnas/grande 100%+é.csv": ("\r\n".join(places).encode("cp850"), "IBM850"),
             "entregas/urnas/b.csv": (("\ufeff" + "\n".join(places[:9])).encode(), None),
             "entregas/votacao/v.csv": ("\n".join(votes).encode("cp1252"), None),
             "entregas/votacao/w.csv": ("\r".join(votes[:50]).encode(), None), "entregas/votacao/leer.csv": (b"", None),
             "entregas/urnas/ohne.csv": (b"\nx,y\n", None), "entregas/urnas/anders.csv": (b"NAME,ZONA\na,1\n", None)}
    folder = Path(tempfile.mkdtemp(prefix="ranges-", dir="/tmp"))
    for path, (content, _) in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    table = spark.createDataFrame([(p, datetime(2024, 1, 1), len(b), bytearray(b), c) for p, (b, c) in files.items()],
                                  "path string, modification_time timestamp, length long, content binary, charset string")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        ranges = folder_lines._raw_lines(spark, str(folder)).where("path like '%grande%'").select("range").distinct().count()
        lines = folder_lines.folder_data_lines(spark, str(folder), table.select("path", "charset"))
        assert ranges > 5
        assert rows_of(lines) == rows_of(csv_files.data_lines(table).select(lines.columns))
        # 3,000 schools, the short line and the blank one inside the large file.
        found = build_jobs.build_star_from_folder(spark, str(folder), table.select("path", "charset"))
        assert found.count() == 3002 and found.agg({"votes": "sum"}).first()[0] > 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
