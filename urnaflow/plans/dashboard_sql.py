"""Reference SQL (DuckDB dialect) for the dashboard jobs.

The selection is replayed from the request log exactly as
``star_inputs.logged_selection`` does: the first request by request_id that
sets the required filters and whose number filters are integers.
"""

from urnaflow.plans.star_sql import STAR_CTES, strip_sql

_FILTERS = [
    # (selection field, request column, detail column, is_text)
    ("municipality", "municipio", "municipio", True),
    ("zone", "zona", "zona", False),
    ("neighborhood", "bairro", "bairro", True),
    ("section", "secao", "numero_secao", False),
    ("year", "ano", "ano_eleicao", False),
    ("office", "cargo", "cargo", True),
    ("candidate", "candidato", "candidato", True),
]


def _is_set(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> 'TODOS')"


def selection_ctes(require: tuple[str, ...] = (), keep: tuple[str, ...] | None = None) -> str:
    """CTE ``sel``: the replayed selection as one row of typed filter values."""
    conds = [f"(NOT {_is_set(rc)} OR regexp_full_match(trim({rc}), '[+-]?[0-9]+'))"
             for _, rc, _, is_text in _FILTERS if not is_text]
    if require:
        conds += [_is_set(rc) for f, rc, _, _ in _FILTERS if f in require]
    else:
        conds.append("(" + " OR ".join(_is_set(rc) for _, rc, _, _ in _FILTERS) + ")")
    cols = []
    for f, rc, _, is_text in _FILTERS:
        if keep is not None and f not in keep:
            cols.append(f"NULL AS f_{f}")
        elif is_text:
            cols.append(f"CASE WHEN {_is_set(rc)} THEN {rc} END AS f_{f}")
        else:
            cols.append(f"CASE WHEN {_is_set(rc)} THEN CAST(trim({rc}) AS BIGINT) END AS f_{f}")
    return (f", sel AS (SELECT {', '.join(cols)} FROM filter_requests WHERE {' AND '.join(conds)} "
            f"ORDER BY request_id LIMIT 1)")


def passing_cte(only: tuple[str, ...] | None = None, name: str = "passing") -> str:
    """CTE of detail rows passing the selection's (listed) filters."""
    conds = []
    for f, _, dc, is_text in _FILTERS:
        if only is not None and f not in only:
            continue
        lhs = strip_sql(f"d.{dc}") if is_text else f"d.{dc}"
        conds.append(f"(s.f_{f} IS NULL OR {lhs} = s.f_{f})")
    return f", {name} AS (SELECT d.* FROM detail d LEFT JOIN sel s ON TRUE WHERE {' AND '.join(conds)})"


def _tally(src: str, with_place: bool = False) -> str:
    place = "place_id, " if with_place else ""
    return (f"SELECT {place}ano_eleicao AS election_year, {strip_sql('cargo')} AS office, "
            f"{strip_sql('candidato')} AS candidate, CAST(sum(total_votos) AS BIGINT) AS votes "
            f"FROM {src} GROUP BY ALL")


_RANK = ("CAST(row_number() OVER (ORDER BY votes DESC NULLS LAST, election_year NULLS LAST, "
         "office NULLS LAST, candidate NULLS LAST) AS INTEGER) AS position")

SELECTION_TALLY_SQL = STAR_CTES + selection_ctes() + passing_cte() + f"""
, tally AS ({_tally('passing')})
SELECT election_year, office, candidate, votes, {_RANK} FROM tally
"""

SELECTION_TOTAL_SQL = STAR_CTES + selection_ctes() + passing_cte() + """
SELECT CAST(coalesce(sum(total_votos), 0) AS BIGINT) AS total_votes FROM passing
"""

PLACE_TALLIES_SQL = STAR_CTES + selection_ctes() + passing_cte() + _tally("passing", with_place=True)

REQUIRE_SELECTION_SQL = SELECTION_TALLY_SQL

PLACE_DRILLDOWN_SQL = STAR_CTES + selection_ctes() + passing_cte(
    ("section", "year", "office", "candidate")) + f"""
, focused AS (SELECT * FROM passing WHERE place_id = 1)
, tally AS ({_tally('focused')})
SELECT election_year, office, candidate, votes, {_RANK} FROM tally
UNION ALL
SELECT NULL, NULL, NULL, CAST(coalesce(sum(total_votos), 0) AS BIGINT), NULL FROM focused
"""

MULTI_LEVEL_TALLY_SQL = STAR_CTES + selection_ctes() + passing_cte() + f"""
, per_place AS ({_tally('passing', with_place=True)})
SELECT 'place' AS level, place_id, election_year, office, candidate, votes FROM per_place
UNION ALL
SELECT 'selection', NULL, election_year, office, candidate, CAST(sum(votes) AS BIGINT) FROM per_place
GROUP BY election_year, office, candidate
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, CAST(coalesce(sum(total_votos), 0) AS BIGINT) FROM passing
"""

_PLOTTABLE = ("latitude IS NOT NULL AND NOT isnan(latitude) AND latitude <> 0 AND "
              "longitude IS NOT NULL AND NOT isnan(longitude) AND longitude <> 0")

_MARKERS = f"""
, markers AS (
  SELECT place_id, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
         coalesce({strip_sql('any_value(nome_local)')}, '') AS label,
         coalesce({strip_sql('any_value(bairro)')}, '') || ' - ' || coalesce({strip_sql('any_value(municipio)')}, '')
           AS sublabel,
         CAST(sum(total_votos) AS BIGINT) AS votes,
         any_value(municipio) AS m, any_value(bairro) AS b, any_value(zona) AS z
  FROM passing WHERE {_PLOTTABLE} GROUP BY place_id)
"""

MAP_MARKERS_SQL = STAR_CTES + selection_ctes() + passing_cte() + _MARKERS + """
SELECT place_id, latitude, longitude, label, sublabel, votes FROM markers
"""

MAP_FOCUS_SQL = STAR_CTES + selection_ctes() + passing_cte() + _MARKERS + f"""
SELECT place_id, latitude, longitude,
       CAST(CASE WHEN (SELECT f_municipality FROM sel) IS NOT NULL THEN 12 ELSE 8 END AS INTEGER) AS zoom
FROM markers
ORDER BY {strip_sql('m')} NULLS LAST, label NULLS LAST, coalesce({strip_sql('b')}, '') NULLS LAST,
         z NULLS LAST, place_id
LIMIT 1
"""

PLOTTABLE_PLACES_SQL = STAR_CTES + f"SELECT place_id, latitude, longitude FROM places WHERE {_PLOTTABLE}"


def _facet(values_sql: str, order: str = "value") -> str:
    return (f", vals AS (SELECT DISTINCT value FROM ({values_sql}) WHERE value IS NOT NULL AND value <> '') "
            f"SELECT CAST(row_number() OVER (ORDER BY {order}, value) AS INTEGER) AS position, value FROM vals")


FACET_YEARS_SQL = STAR_CTES + _facet(
    "SELECT CAST(ano_eleicao AS VARCHAR) AS value FROM detail WHERE ano_eleicao <> 0",
    "CAST(value AS INTEGER) DESC")

FACET_MUNICIPALITIES_SQL = STAR_CTES + _facet(f"SELECT {strip_sql('municipio')} AS value FROM detail")

FACET_OFFICES_SQL = STAR_CTES + _facet(f"SELECT {strip_sql('cargo')} AS value FROM detail")

FACET_ZONES_SQL = STAR_CTES + selection_ctes(("municipality",)) + passing_cte(("municipality",)) + _facet(
    "SELECT CAST(zona AS VARCHAR) AS value FROM passing")

FACET_NEIGHBORHOODS_SQL = STAR_CTES + selection_ctes(("municipality",)) + passing_cte(
    ("municipality",)) + _facet(f"SELECT {strip_sql('bairro')} AS value FROM passing")

FACET_SECTIONS_SQL = STAR_CTES + selection_ctes(("municipality",)) + passing_cte(
    ("municipality", "zone", "neighborhood")) + _facet(
    "SELECT CAST(numero_secao AS VARCHAR) AS value FROM passing", "CAST(value AS INTEGER)")

FACET_CANDIDATES_SQL = STAR_CTES + selection_ctes(("municipality",)) + passing_cte(
    ("municipality", "year", "office")) + _facet(f"SELECT {strip_sql('candidato')} AS value FROM passing")
