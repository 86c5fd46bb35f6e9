"""Reference SQL (DuckDB dialect) for the report, quality and request jobs."""

from urnaflow.plans.dashboard_sql import selection_ctes
from urnaflow.plans.star_sql import STAR_CTES, coord_sql, key_sql, strip_sql, zone_sql

_PLOTTABLE = ("latitude IS NOT NULL AND NOT isnan(latitude) AND latitude <> 0 AND "
              "longitude IS NOT NULL AND NOT isnan(longitude) AND longitude <> 0")

_MATCHED_WITH_PLACE = f"""
, mp AS (
  SELECT m.*, {strip_sql('p.municipality')} AS muni, p.latitude, p.longitude,
         ({_PLOTTABLE.replace('latitude', 'p.latitude').replace('longitude', 'p.longitude')}) AS plottable
  FROM matched m JOIN places p USING (place_id))
"""

RESULTS_BY_ROUND_SQL = STAR_CTES + _MATCHED_WITH_PLACE + f"""
SELECT muni AS municipality, ano_eleicao AS election_year, nr_turno AS election_round,
       {strip_sql('ds_cargo')} AS office, nr_votavel AS candidate_number, {strip_sql('nm_votavel')} AS candidate,
       CAST(sum(qt_votos) AS BIGINT) AS votes
FROM mp GROUP BY ALL
"""

_MUNICIPAL = f"""
, mt AS (
  SELECT {strip_sql('municipio')} AS municipality, ano_eleicao AS election_year, {strip_sql('cargo')} AS office,
         {strip_sql('candidato')} AS candidate, CAST(sum(total_votos) AS BIGINT) AS votes
  FROM detail GROUP BY ALL)
, ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY municipality, election_year, office
                                    ORDER BY votes DESC NULLS LAST, candidate NULLS LAST) AS INTEGER) AS position
  FROM mt)
"""

MUNICIPAL_RESULTS_SQL = STAR_CTES + _MUNICIPAL + "SELECT * FROM ranked"

TOP_CANDIDATES_PER_MUNICIPALITY_SQL = STAR_CTES + _MUNICIPAL + "SELECT * FROM ranked WHERE position <= 3"

CANDIDATE_VOTE_SHARE_BY_PLACE_SQL = STAR_CTES + f"""
, per AS (
  SELECT place_id, ano_eleicao AS election_year, {strip_sql('cargo')} AS office,
         {strip_sql('candidato')} AS candidate, CAST(sum(total_votos) AS BIGINT) AS votes
  FROM detail GROUP BY ALL)
SELECT *, CAST(sum(votes) OVER (PARTITION BY place_id, election_year, office) AS BIGINT) AS place_office_votes,
       CASE WHEN sum(votes) OVER (PARTITION BY place_id, election_year, office) <> 0
            THEN votes / sum(votes) OVER (PARTITION BY place_id, election_year, office) END AS share
FROM per
"""

CANDIDATE_MAP_POINTS_SQL = STAR_CTES + selection_ctes(("candidate",), ("candidate", "year", "office")) + f"""
SELECT place_id, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
       CAST(sum(total_votos) AS BIGINT) AS votes
FROM detail d JOIN sel s ON {strip_sql('d.candidato')} = s.f_candidate
WHERE (s.f_year IS NULL OR d.ano_eleicao = s.f_year)
  AND (s.f_office IS NULL OR {strip_sql('d.cargo')} = s.f_office) AND {_PLOTTABLE}
GROUP BY place_id
"""

VOTE_DENSITY_GRID_SQL = STAR_CTES + _MATCHED_WITH_PLACE + f"""
, per AS (
  SELECT place_id, ano_eleicao AS election_year, {strip_sql('ds_cargo')} AS office,
         any_value(latitude) AS latitude, any_value(longitude) AS longitude, sum(qt_votos) AS votes
  FROM mp WHERE plottable GROUP BY place_id, ano_eleicao, {strip_sql('ds_cargo')})
SELECT CAST(floor(longitude / 0.1) AS BIGINT) AS cell_x, CAST(floor(latitude / 0.1) AS BIGINT) AS cell_y,
       election_year, office, count(*) AS places, CAST(sum(votes) AS BIGINT) AS votes
FROM per GROUP BY ALL
"""

MUNICIPALITY_SUMMARY_SQL = STAR_CTES + _MATCHED_WITH_PLACE + """
SELECT muni AS municipality, ano_eleicao AS election_year, count(DISTINCT place_id) AS places,
       count(DISTINCT (place_id, nr_secao)) FILTER (WHERE nr_secao IS NOT NULL) AS sections,
       count(*) AS lines, CAST(sum(qt_votos) AS BIGINT) AS votes,
       count(DISTINCT place_id) FILTER (WHERE plottable) AS plottable_places
FROM mp GROUP BY ALL
"""

PLACES_WITHOUT_VOTES_SQL = STAR_CTES + """
SELECT place_id, place_name, municipality FROM places
WHERE place_id NOT IN (SELECT place_id FROM matched)
"""

SHARED_SECTION_NUMBERS_SQL = STAR_CTES + _MATCHED_WITH_PLACE + """
SELECT muni AS municipality, nr_secao AS section, count(DISTINCT place_id) AS places,
       count(DISTINCT ano_eleicao) AS years
FROM mp WHERE nr_secao IS NOT NULL GROUP BY ALL HAVING count(DISTINCT place_id) >= 2
"""

COORDINATE_QUALITY_SQL = f"""
WITH c AS (
  SELECT source_file, source_line, {coord_sql('latitude')} AS lat, {coord_sql('longitude')} AS lng,
         coalesce(contains(latitude, ','), false) OR coalesce(contains(longitude, ','), false) AS comma
  FROM place_listings)
SELECT source_file, source_line, lat AS latitude, lng AS longitude,
       (lat IS NULL OR lng IS NULL) AS missing,
       (coalesce(lat = 0, false) OR coalesce(lng = 0, false)) AS zero, comma,
       NOT (lat IS NULL OR lng IS NULL) AND NOT (coalesce(lat = 0, false) OR coalesce(lng = 0, false)) AS plottable
FROM c
"""

_LISTING_IDS = f"""
, lrows AS (
  SELECT p.place_id, l.source_file, {zone_sql('l.zona')} AS zone, {coord_sql('l.latitude')} AS lat,
         {coord_sql('l.longitude')} AS lng, {strip_sql('l.endereco')} AS address,
         {strip_sql('l.bairro')} AS neighborhood
  FROM keyed_listings l JOIN places p USING (place_key, municipality_key))
"""

PLACE_LISTING_CONFLICTS_SQL = STAR_CTES + _LISTING_IDS + """
, per AS (
  SELECT place_id, count(*) AS rows, count(DISTINCT {'v': zone}) AS zones,
         count(DISTINCT {'a': lat, 'b': lng}) AS coordinates, count(DISTINCT {'v': address}) AS addresses,
         count(DISTINCT {'v': neighborhood}) AS neighborhoods
  FROM lrows GROUP BY place_id)
SELECT * FROM per WHERE rows > 1 AND (zones > 1 OR coordinates > 1 OR addresses > 1 OR neighborhoods > 1)
"""

NAMESAKE_PLACE_MERGES_SQL = STAR_CTES + _LISTING_IDS + """
, per AS (
  SELECT place_id, source_file, count(*) AS rows, count(DISTINCT {'v': zone}) AS zones,
         count(DISTINCT {'v': address}) AS addresses
  FROM lrows GROUP BY place_id, source_file)
SELECT * FROM per WHERE zones > 1 OR addresses > 1
"""

REPEATED_VOTE_LINES_SQL = """
SELECT source_file, min(source_line) AS first_line, count(*) AS copies, any_value(qt_votos) AS votes
FROM ballot_counts
GROUP BY source_file, dt_geracao, ano_eleicao, nr_turno, nm_municipio, cd_municipio, nr_zona, nr_secao,
         nr_local_votacao, nm_local_votacao, ds_local_votacao_endereco, cd_cargo, ds_cargo, nr_votavel,
         nm_votavel, sq_candidato, qt_votos
HAVING count(*) >= 2
"""

LATE_SECTION_ARRIVALS_SQL = """
WITH f AS (
  SELECT ano_eleicao, nm_municipio, nr_zona, nr_secao, nr_turno, min(dt_geracao) AS first_generated
  FROM ballot_counts GROUP BY ALL),
m AS (SELECT ano_eleicao, nm_municipio, min(dt_geracao) AS main_generated FROM ballot_counts GROUP BY ALL)
SELECT f.ano_eleicao AS election_year, f.nm_municipio AS municipality, nr_zona AS zone, nr_secao AS section,
       nr_turno AS election_round, first_generated, main_generated,
       CAST(floor((epoch_us(first_generated) - epoch_us(main_generated)) / 86400000000) AS INTEGER) AS delay_days
FROM f JOIN m ON f.ano_eleicao IS NOT DISTINCT FROM m.ano_eleicao
             AND f.nm_municipio IS NOT DISTINCT FROM m.nm_municipio
WHERE epoch_us(first_generated) - epoch_us(main_generated) >= 86400000000
"""

VOTE_CONSERVATION_CHECK_SQL = STAR_CTES + """
, r AS (
  SELECT b.ano_eleicao, b.qt_votos, p.place_id FROM keyed_ballots b
  LEFT JOIN places p USING (place_key, municipality_key))
SELECT ano_eleicao AS election_year, count(*) AS input_lines, count(place_id) AS matched_lines,
       count(*) - count(place_id) AS unmatched_lines,
       CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS input_votes,
       CAST(coalesce(sum(qt_votos) FILTER (WHERE place_id IS NOT NULL), 0) AS BIGINT) AS matched_votes,
       CAST(coalesce(sum(qt_votos) FILTER (WHERE place_id IS NULL), 0) AS BIGINT) AS unmatched_votes,
       true AS balanced
FROM r GROUP BY ALL
"""

NORMALIZED_MATCH_KEYS_SQL = f"""
WITH raw AS (
  SELECT 'place' AS kind, name AS raw FROM place_listings
  UNION SELECT 'municipality', localidade FROM place_listings
  UNION SELECT 'place', nm_local_votacao FROM ballot_counts
  UNION SELECT 'municipality', nm_municipio FROM ballot_counts)
SELECT kind, raw, {key_sql('raw')} AS key FROM raw
"""

_FILTERS = ["municipio", "zona", "bairro", "secao", "ano", "cargo", "candidato"]


def _wild(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL AND {c} <> 'TODOS' THEN {c} END"


REQUEST_LOG_DEDUP_SQL = f"""
WITH u AS (SELECT * FROM filter_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
SELECT request_id, requested_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS delay_seconds,
       {', '.join(f'{_wild(c)} AS {c}' for c in _FILTERS)},
       ({' AND '.join(f'({_wild(c)}) IS NULL' for c in _FILTERS)}) AS unfiltered
FROM u
"""


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN CAST(trim({c}) AS BIGINT) END"


ANSWER_FILTER_REQUESTS_SQL = STAR_CTES + f"""
, u AS (SELECT * FROM filter_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
, w AS (SELECT request_id, {', '.join(f'{_wild(c)} AS {c}' for c in _FILTERS)} FROM u)
, r AS (
  SELECT request_id, municipio, bairro, cargo, candidato, zona, secao, ano,
         {_num('zona')} AS z, {_num('secao')} AS s, {_num('ano')} AS y
  FROM w
  WHERE NOT ({' AND '.join(f'{c} IS NULL' for c in _FILTERS)})
    AND (zona IS NULL OR {_num('zona')} IS NOT NULL) AND (secao IS NULL OR {_num('secao')} IS NOT NULL)
    AND (ano IS NULL OR {_num('ano')} IS NOT NULL))
, hits AS (
  SELECT r.request_id, d.ano_eleicao AS election_year, {strip_sql('d.cargo')} AS office,
         {strip_sql('d.candidato')} AS candidate, d.total_votos
  FROM r JOIN detail d
    ON (r.municipio IS NULL OR {strip_sql('d.municipio')} = r.municipio)
   AND (r.bairro IS NULL OR {strip_sql('d.bairro')} = r.bairro)
   AND (r.z IS NULL OR d.zona = r.z) AND (r.s IS NULL OR d.numero_secao = r.s)
   AND (r.y IS NULL OR d.ano_eleicao = r.y)
   AND (r.cargo IS NULL OR {strip_sql('d.cargo')} = r.cargo)
   AND (r.candidato IS NULL OR {strip_sql('d.candidato')} = r.candidato))
, t AS (SELECT request_id, election_year, office, candidate, CAST(sum(total_votos) AS BIGINT) AS votes
        FROM hits GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY votes DESC NULLS LAST,
       election_year NULLS LAST, office NULLS LAST, candidate NULLS LAST) AS INTEGER) AS position
FROM t
"""

MATCH_RATE_BY_MUNICIPALITY_SQL = STAR_CTES + """
, r AS (
  SELECT b.municipality_key, b.ano_eleicao, b.qt_votos, p.place_id FROM keyed_ballots b
  LEFT JOIN places p USING (place_key, municipality_key))
SELECT municipality_key, ano_eleicao AS election_year, count(*) AS lines, count(place_id) AS matched_lines,
       CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS votes,
       CAST(coalesce(sum(qt_votos) FILTER (WHERE place_id IS NOT NULL), 0) AS BIGINT) AS matched_votes,
       count(place_id) / count(*) AS line_match_rate,
       CASE WHEN coalesce(sum(qt_votos), 0) <> 0
            THEN coalesce(sum(qt_votos) FILTER (WHERE place_id IS NOT NULL), 0) / sum(qt_votos) END AS vote_match_rate
FROM r GROUP BY ALL
"""

RUNOFF_VOTE_SHIFT_SQL = STAR_CTES + f"""
, t AS (
  SELECT place_id, ano_eleicao AS election_year, nr_secao AS section, {strip_sql('ds_cargo')} AS office,
         nr_votavel AS candidate_number, {strip_sql('nm_votavel')} AS candidate,
         CAST(coalesce(sum(qt_votos) FILTER (WHERE nr_turno = 1), 0) AS BIGINT) AS first_round_votes,
         CAST(coalesce(sum(qt_votos) FILTER (WHERE nr_turno = 2), 0) AS BIGINT) AS second_round_votes,
         max(nr_turno) AS last_round
  FROM matched GROUP BY ALL)
SELECT * EXCLUDE last_round, second_round_votes - first_round_votes AS change FROM t
QUALIFY max(last_round) OVER (PARTITION BY place_id, election_year, section, office) = 2
"""

CANDIDATE_RESULTS_ACROSS_YEARS_SQL = STAR_CTES + f"""
SELECT c.nr_titulo AS voter_number, m.ano_eleicao AS election_year, {strip_sql('m.ds_cargo')} AS office,
       arg_min({strip_sql('c.nm_candidato')}, c.sq_candidato) AS registered_name,
       CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS votes,
       CAST(coalesce(sum(qt_votos) FILTER (WHERE nr_turno = 1), 0) AS BIGINT) AS first_round_votes
FROM matched m JOIN candidacies c USING (sq_candidato) WHERE sq_candidato <> -1
GROUP BY c.nr_titulo, m.ano_eleicao, {strip_sql('m.ds_cargo')}
"""


def _recap(key: str) -> str:
    return strip_sql(f"substr(list_filter(string_split(description, '<br>'), "
                     f"lambda x: starts_with(x, '{key}:'))[1], {len(key) + 2})")


REPAIR_LISTINGS_FROM_DESCRIPTION_SQL = f"""
WITH r AS (
  SELECT source_file, source_line, qtd_aptos, {zone_sql('zona')} AS own, {_recap('ZONA')} AS zone_text,
         replace(replace({_recap('QTD_APTOS')}, '.', ''), ',', '') AS voters
  FROM place_listings)
SELECT source_file, source_line, coalesce(own, {zone_sql('zone_text')}) AS zone,
       CASE WHEN regexp_full_match(voters, '[0-9]+') THEN TRY_CAST(voters AS BIGINT)
            WHEN regexp_full_match(qtd_aptos, '[0-9]+\\.0') THEN TRY_CAST(replace(qtd_aptos, '.0', '') AS BIGINT)
       END AS eligible_voters,
       own IS NULL AND {zone_sql('zone_text')} IS NOT NULL AS zone_restored
FROM r
"""

REQUEST_LATENCY_REPORT_SQL = """
WITH rows AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, request_id,
         CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS delay
  FROM filter_requests)
, single AS (SELECT day, request_id, count(*) AS copies, min(delay) AS delay FROM rows GROUP BY ALL)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY delay) AS n, count(*) OVER (PARTITION BY day) AS total
  FROM single)
SELECT day, CAST(sum(copies) AS BIGINT) AS received, count(*) AS requests,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicates,
       min(delay) FILTER (WHERE n * 100 >= total * 50) AS p50_delay,
       min(delay) FILTER (WHERE n * 100 >= total * 90) AS p90_delay,
       min(delay) FILTER (WHERE n * 100 >= total * 99) AS p99_delay, max(delay) AS max_delay
FROM ranked GROUP BY day
"""
