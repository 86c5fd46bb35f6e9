"""Merged yearly summaries against exact counts."""

from __future__ import annotations

import os

import pytest

from conftest import data_root, sql_rows
from urnaflow.plans import report_jobs
from urnaflow.plans.star_sql import STAR_CTES, strip_sql

EXACT = STAR_CTES + f"""
, m AS (SELECT {strip_sql('p.municipality')} AS municipality, x.ano_eleicao AS y, x.place_id, x.nr_secao, {strip_sql('x.ds_cargo')} AS office,
               {strip_sql('x.nm_votavel')} AS name, x.qt_votos FROM matched x JOIN places p USING (place_id))
, years AS (SELECT DISTINCT municipality, y FROM m)
SELECT a.municipality, a.y AS from_year, b.y AS to_year,
       (SELECT list(total ORDER BY total) FROM (SELECT coalesce(sum(qt_votos), 0) AS total FROM m WHERE m.municipality IS NOT DISTINCT FROM
          a.municipality AND m.y BETWEEN a.y AND b.y GROUP BY place_id, nr_secao, m.y, office)) AS totals,
       (SELECT count(DISTINCT name) FROM m WHERE m.municipality IS NOT DISTINCT FROM a.municipality AND m.y BETWEEN a.y AND b.y) AS names
FROM years a JOIN years b ON a.municipality IS NOT DISTINCT FROM b.municipality AND a.y <= b.y
"""


@pytest.mark.parametrize("folder", ["odd"])
def test_ranges_are_near_the_exact_values(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    found = {(r["municipality"], r["from_year"], r["to_year"]): r for r in report_jobs.estimate_any_year_range(spark, tables_dir).collect()}
    want = sql_rows(tables_dir, EXACT)
    assert len(found) == len(want)
    far = 0
    for municipality, first, last, totals, names in want:
        r = found[municipality, first, last]
        assert r["sections"] == len(totals)
        below, upto = (sum(t < r["p50_votes"] for t in totals), sum(t <= r["p50_votes"] for t in totals))
        slack = max(1, 0.01 * len(totals))
        assert below - slack <= len(totals) / 2 <= upto + slack
        far += abs(r["candidates"] - names) > 0.05 * names
    assert far <= 0.05 * len(want)
