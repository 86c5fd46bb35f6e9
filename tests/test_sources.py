"""Raw CSV files: charsets, line ends, quoting, header order, bad lines;
checked against a plain-Python reading of the same bytes."""

from __future__ import annotations

import csv
import os
from datetime import datetime

import pytest

from urnaflow.sources import csv_files, encodings

FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def files(spark, items):
    now = datetime(2024, 10, 1)
    return spark.createDataFrame([(p, now, len(b), bytearray(b)) for p, b in items], FILES_SCHEMA)


# Made-up files for the test.
PLACES_A = ('NAME,ZONA,LOCALIDADE,ENDERECO,BAIRRO,LATITUDE,LONGITUDE\r\n'
            '"Escola ""Nova""",24.0,Vila,"Rua A, 10",Centro,"-4,5",-42\r\n'
            'Escola B,25.0,Vila,Rua B,Sul,-4.6,-42.1,extra\r\n'
            'Escola C,26.0,Vila\r\n\r\n').encode("utf-8")
PLACES_B = ('﻿bairro,Name,zona,Latitude,LONGITUDE,localidade,endereco\n'
            'Centro,São José,3,-5,-41,Vila,Rua C\n').encode("utf-8")
PLACES_CP1252 = 'NAME,ZONA,LOCALIDADE,ENDERECO,BAIRRO,LATITUDE,LONGITUDE\rJoão Ação,1,Vila,Rua “D”,Centro,1,2\r'.encode(
    "cp1252") + b"\x81"
PLACES_MISSING = b"NAME,ZONA,LOCALIDADE\nA,1,V\n"
VOTES = ("ANO_ELEICAO,NR_TURNO,NR_SECAO,DS_CARGO,NR_VOTAVEL,NM_VOTAVEL,QT_VOTOS,NM_LOCAL_VOTACAO,NM_MUNICIPIO\n"
         "2024,1,12,Prefeito,10,ANA,7.5,Escola A,VILA\n2024,1,x,Prefeito,10,ANA,8,Escola A,VILA\n").encode("utf-8")

ALL = [("entrada/urnas/a.csv", PLACES_A), ("entrada/urnas/b.csv", PLACES_B), ("entrada/urnas/c.csv", PLACES_CP1252),
       ("entrada/urnas/d.csv", PLACES_MISSING), ("entrada/urnas/empty.csv", b""), ("entrada/votacao/v.csv", VOTES)]


def test_decoding_and_line_ends(spark):
    rows = {r.path: r for r in csv_files.transcoded(files(spark, ALL)).collect()}
    assert rows["entrada/urnas/c.csv"].charset == "windows-1252"
    assert rows["entrada/urnas/c.csv"].text == PLACES_CP1252.decode("cp1252", errors="replace").replace("\r", "\n")
    assert "Ă" not in rows["entrada/urnas/c.csv"].text and "�" in rows["entrada/urnas/c.csv"].text
    assert rows["entrada/urnas/b.csv"].text.startswith("bairro")
    assert rows["entrada/urnas/a.csv"].lines == 5 and "\r" not in rows["entrada/urnas/a.csv"].text
    assert rows["entrada/urnas/empty.csv"].charset == "utf-8" and rows["entrada/urnas/empty.csv"].lines == 0


def test_place_rows_follow_each_header(spark):
    got = sorted(tuple(r) for r in csv_files.place_file_rows(files(spark, ALL)).collect())
    assert got == sorted([
        ("entrada/urnas/a.csv", 2, 'Escola "Nova"', "24.0", "Vila", "Rua A, 10", "Centro", "-4,5", "-42"),
        ("entrada/urnas/a.csv", 4, "Escola C", "26.0", "Vila", None, None, None, None),
        ("entrada/urnas/b.csv", 2, "São José", "3", "Vila", "Rua C", "Centro", "-5", "-41"),
        ("entrada/urnas/c.csv", 2, "João Ação", "1", "Vila", "Rua “D”", "Centro", "1", "2"),
        # The undefined byte after the last line end is a short third line.
        ("entrada/urnas/c.csv", 3, "\ufffd", None, None, None, None, None, None),
    ])


def test_bad_lines_and_required_columns(spark):
    src = files(spark, ALL)
    counts = {r.path: (r.data_lines, r.too_long, r.too_short, r.kept) for r in csv_files.bad_line_counts(src).collect()}
    assert counts["entrada/urnas/a.csv"] == (3, 1, 1, 2)
    assert "entrada/urnas/empty.csv" not in counts
    dropped = [(r.path, r.line_no) for r in csv_files.dropped_lines(src).collect()]
    assert dropped == [("entrada/urnas/a.csv", 3)]
    checks = {r.path: (r.kind, r.missing, r.ok) for r in csv_files.check_required_columns(src).collect()}
    assert checks["entrada/urnas/d.csv"] == ("place", ["BAIRRO", "ENDERECO", "LATITUDE", "LONGITUDE"], False)
    assert checks["entrada/urnas/empty.csv"][1] == sorted(csv_files.PLACE_REQUIRED)
    assert checks["entrada/urnas/b.csv"][2] is True


def test_vote_numbers_must_be_integers(spark):
    rows = csv_files.vote_file_rows(files(spark, ALL)).orderBy("source_line").collect()
    assert [(r.nr_secao, r.qt_votos) for r in rows] == [(12, None), (None, 8)]


def test_detection(spark):
    rows = {r.path: r for r in encodings.detect_encodings(files(spark, ALL + [("x.bin", bytes(range(256)))])).collect()}
    assert rows["entrada/urnas/c.csv"].charset == "windows-1252"
    assert rows["entrada/urnas/b.csv"].charset == "utf-8-sig"
    assert rows["entrada/urnas/a.csv"].charset == "utf-8"
    assert rows["x.bin"].charset is None


def _python_rows(content: bytes):
    try:
        text = content.decode("utf-8")
        if text.startswith("﻿"):
            text = text[1:]
    except UnicodeDecodeError:
        text = content.decode("cp1252", errors="replace")
    lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    while lines and lines[-1] == "":
        lines.pop()
    if not lines:
        return None, []
    header = [h.strip().upper() for h in next(csv.reader([lines[0]]))]
    rows = []
    for no, line in enumerate(lines[1:], start=2):
        fields = next(csv.reader([line])) if line else [""]
        rows.append((no, fields))
    return header, rows


def test_counts_match_python_csv_on_the_raw_table(spark, sf_small):
    src = spark.read.parquet(os.path.join(sf_small, "source_files.parquet"))
    # Binary junk has no CSV reading to compare with; keep the text files.
    text_files = {r.path for r in encodings.detect_encodings(src).collect() if r.charset is not None}
    got = {r.path: (r.data_lines, r.too_long, r.too_short) for r in csv_files.bad_line_counts(src).collect()
           if r.path in text_files}
    want = {}
    for r in src.where(src.path.isin(sorted(text_files))).select("path", "content").collect():
        header, rows = _python_rows(bytes(r.content))
        if header is None or not any(header):
            continue
        n = len(header)
        want[r.path] = (len(rows), sum(len(f) > n for _, f in rows), sum(len(f) < n for _, f in rows))
    assert got == want


def test_folder_scan_aligns_reordered_headers(spark):
    import tempfile

    from urnaflow.sources.csv_scan import MissingColumnError, csv_folder_scan
    folder = tempfile.mkdtemp(prefix="csvscan-", dir="/tmp")
    # Made-up listing files: reordered header, a long line, a short line.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write('NAME,ZONA,LOCALIDADE\n"Escola ""X""",1,Vila\nB,2,Vila,extra\nC,3\n')
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write("localidade,name,zona,extra\nOutra,D,4,z\n")
    rows = csv_folder_scan(spark, folder, ["NAME", "ZONA", "LOCALIDADE"]).select("name", "zona", "localidade")
    assert sorted(tuple(r) for r in rows.collect()) == [("C", "3", None), ("D", "4", "Outra"),
                                                        ('Escola "X"', "1", "Vila")]
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8") as f:
        f.write("NAME,ZONA\nE,5\n")
    try:
        csv_folder_scan(spark, folder, ["NAME", "ZONA", "LOCALIDADE"])
        raised = False
    except MissingColumnError:
        raised = True
    assert raised
    empty = tempfile.mkdtemp(prefix="csvscan-empty-", dir="/tmp")
    try:
        csv_folder_scan(spark, empty, ["NAME"])
        raised = False
    except Exception:
        raised = True
    assert raised


def test_folder_scan_refuses_unsupported_charsets_clearly(spark):
    import tempfile

    from urnaflow.sources.csv_scan import csv_folder_scan
    folder = tempfile.mkdtemp(prefix="csvscan-cp-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "wb") as f:
        f.write("NAME,ZONA\r\nJoão,1\r\n".encode("cp1252"))
    try:
        csv_folder_scan(spark, folder, ["NAME", "ZONA"], encoding="windows-1252")
        message = ""
    except ValueError as e:
        message = str(e)
    assert "UTF-8" in message
    rows = csv_folder_scan(spark, folder, ["NAME", "ZONA"], encoding="iso-8859-1").collect()
    assert [(r.name, r.zona) for r in rows] == [("João", "1")]


def test_csv_folder_scan_reads_long_headers(spark, tmp_path):
    from urnaflow.sources.csv_scan import csv_folder_scan

    names = [f"{'x' * 200}{k}" for k in range(400)] + ["NAME"]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + "," * 400 + "last\n")
    assert [r["name"] for r in csv_folder_scan(spark, str(tmp_path), ["NAME"]).collect()] == ["last"]


@pytest.mark.parametrize("size", range(1, 12))
def test_charset_is_guessed_when_the_prefix_cuts_a_character(spark, size):
    row = encodings.detect_encodings(files(spark, [("a.csv", "ãé€𝄞".encode())]), size).first()
    assert (row.sample_bytes, row.charset, row.confidence) == (size, "utf-8", 1.0)
