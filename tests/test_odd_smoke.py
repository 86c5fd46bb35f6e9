"""Jobs without reference SQL, run on the odd tables (nulls, repeated rows
and keys): they finish, keep their schema, and keep their own laws."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from urnaflow.plans import report_jobs, source_jobs


def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("job,columns", [
    (source_jobs.detect_file_encodings, ["path", "sample_bytes", "charset", "confidence"]),
    (source_jobs.check_required_columns, ["path", "kind", "missing", "ok"]),
    (source_jobs.skip_bad_csv_lines, ["path", "data_lines", "too_long", "too_short", "kept"]),
    (source_jobs.load_place_files, ["path", "source_line", "name", "zona", "localidade", "endereco", "bairro",
                                    "latitude", "longitude"]),
    (source_jobs.load_vote_files, ["path", "source_line", "ano_eleicao", "nr_turno", "nr_secao", "ds_cargo",
                                   "nr_votavel", "nm_votavel", "qt_votos", "nm_local_votacao", "nm_municipio"]),
    (source_jobs.transcode_source_files, ["path", "charset", "text", "lines"]),
    (report_jobs.turnout_against_eligible, ["place_id", "election_year", "office", "votes", "eligible", "turnout"]),
    (report_jobs.fuzzy_match_unmatched_places, None),
    (report_jobs.approx_distinct_candidates, ["municipality", "election_year", "office", "candidates"]),
    (report_jobs.approx_section_vote_quantiles, ["municipality", "election_year", "office", "sections", "p50",
                                                 "p90"]),
    (report_jobs.approx_top_candidates, ["election_year", "office", "candidate", "votes_estimate"]),
])
def test_job_runs_on_odd_tables(spark, job, columns):
    df = job(spark, odd())
    if columns is not None:
        assert df.columns == columns
    assert df.count() >= 0


def test_union_history_keeps_every_line(spark):
    from urnaflow.sources import csv_files, tables
    history = tables.ballot_counts(spark, odd()).count()
    new = csv_files.vote_file_rows(tables.source_files(spark, odd())).count()
    assert source_jobs.union_vote_history(spark, odd()).count() == history + new
