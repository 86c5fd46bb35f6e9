"""Reference SQL (DuckDB dialect) for the star build and the detail view.

Each constant is one statement over views named like the input tables; the
tests run it in DuckDB and compare the rows with the Spark job's result.
``STAR_CTES`` is the shared prefix: match keys, the place dimension, the
matched vote lines and the detail view.
"""

# Python's whitespace set (str.split / str.strip) as an RE2 class.
WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def key_sql(x: str) -> str:
    """DuckDB expression of the match key of ``x``."""
    return (f"trim(regexp_replace(strip_accents(upper(replace(coalesce({x}, ''), 'ß', 'ss'))), "
            f"'{WS}+', ' ', 'g'))")


def strip_sql(x: str) -> str:
    """DuckDB expression stripping surrounding whitespace."""
    return f"regexp_replace(CAST({x} AS VARCHAR), '^{WS}+|{WS}+$', '', 'g')"


def coord_sql(x: str) -> str:
    """DuckDB expression parsing coordinate text."""
    num = (f"regexp_extract(regexp_replace({x}, '^([^,]*),', '\\1.'), "
           f"'^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1)")
    return f"TRY_CAST(NULLIF({num}, '') AS DOUBLE)"


def zone_sql(x: str) -> str:
    """DuckDB expression reading a whole-number zone."""
    d = f"TRY_CAST({x} AS DOUBLE)"
    return (f"CASE WHEN {d} IS NOT NULL AND NOT isnan({d}) AND {d} % 1 = 0 "
            f"AND {d} BETWEEN -2147483648 AND 2147483647 THEN CAST({d} AS INTEGER) END")


STAR_CTES = f"""
WITH keyed_listings AS (
  SELECT *, {key_sql('name')} AS place_key, {key_sql('localidade')} AS municipality_key
  FROM place_listings
), first_rows AS (
  SELECT * FROM keyed_listings
  QUALIFY row_number() OVER (PARTITION BY place_key, municipality_key ORDER BY source_file, source_line) = 1
), places AS (
  SELECT CAST(row_number() OVER (ORDER BY source_file, source_line) AS BIGINT) AS place_id,
         name AS place_name, {zone_sql('zona')} AS zone, localidade AS municipality,
         endereco AS address, bairro AS neighborhood,
         {coord_sql('latitude')} AS latitude, {coord_sql('longitude')} AS longitude,
         place_key, municipality_key, source_file AS first_file, source_line AS first_line
  FROM first_rows
), keyed_ballots AS (
  SELECT *, {key_sql('nm_local_votacao')} AS place_key, {key_sql('nm_municipio')} AS municipality_key
  FROM ballot_counts
), matched AS (
  SELECT b.*, p.place_id
  FROM keyed_ballots b JOIN places p USING (place_key, municipality_key)
), unmatched AS (
  SELECT b.* FROM keyed_ballots b
  WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.place_key = b.place_key
                    AND p.municipality_key = b.municipality_key)
), fact AS (
  SELECT place_id, ano_eleicao AS election_year, nr_turno AS election_round, nr_secao AS section,
         ds_cargo AS office, nr_votavel AS candidate_number, nm_votavel AS candidate,
         CAST(qt_votos AS BIGINT) AS votes
  FROM matched
), detail AS (
  SELECT t.place_id, p.municipality AS municipio, p.place_name AS nome_local, p.neighborhood AS bairro,
         p.zone AS zona, p.latitude, p.longitude, t.section AS numero_secao, t.election_year AS ano_eleicao,
         t.office AS cargo, t.candidate AS candidato, t.total_votos
  FROM (SELECT place_id, election_year, section, office, candidate, CAST(sum(votes) AS BIGINT) AS total_votos
        FROM fact GROUP BY ALL) t
  JOIN places p USING (place_id)
)
"""

BUILD_PLACE_DIMENSION_SQL = STAR_CTES + """
SELECT place_id, place_name, zone, municipality, address, neighborhood, latitude, longitude,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
            THEN {'x': longitude, 'y': latitude, 'srid': 4326} END AS geom
FROM places
"""

BUILD_VOTE_FACT_SQL = STAR_CTES + "SELECT * FROM fact"

VOTE_DETAIL_SQL = STAR_CTES + "SELECT * FROM detail"

UNMATCHED_VOTE_LINES_SQL = STAR_CTES + """
SELECT source_file, source_line, nm_municipio, nm_local_votacao, ano_eleicao, nr_secao, qt_votos
FROM unmatched
"""

BUILD_ELECTION_STAR_SQL = STAR_CTES + """
SELECT (SELECT count(*) FROM places) AS places,
       (SELECT count(*) FROM place_listings) AS listing_rows,
       (SELECT count(*) FROM ballot_counts) AS vote_lines,
       (SELECT count(*) FROM matched) AS matched_lines,
       (SELECT count(*) FROM unmatched) AS unmatched_lines,
       (SELECT CAST(coalesce(sum(qt_votos), 0) AS BIGINT) FROM matched) AS matched_votes
"""

PRIMARY_KEY_VIOLATIONS_SQL = STAR_CTES + """
SELECT place_id, count(*) AS occurrences FROM places GROUP BY place_id
HAVING place_id IS NULL OR count(*) > 1
"""

FOREIGN_KEY_VIOLATIONS_SQL = STAR_CTES + """
SELECT place_id, count(*) AS rows FROM fact
WHERE place_id IS NOT NULL AND place_id NOT IN (SELECT place_id FROM places)
GROUP BY place_id
"""

RESUME_STAR_LOAD_SQL = STAR_CTES + """
SELECT election_year, count(*) AS lines, CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes FROM fact GROUP BY ALL
"""

MUNICIPALITY_INDEX_SQL = STAR_CTES + """
SELECT DISTINCT municipality_key FROM places WHERE place_id IN (SELECT place_id FROM matched)
"""

FULL_REFRESH_SQL = STAR_CTES + f"""
, docs AS (
  SELECT DISTINCT municipio, nome_local, coalesce(bairro, '') AS b, zona FROM detail
  WHERE municipio IS NOT NULL AND nome_local IS NOT NULL AND numero_secao IS NOT NULL)
SELECT (SELECT count(*) FROM places) AS places, (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT count(*) FROM unmatched) AS unmatched_lines, (SELECT count(*) FROM docs) AS compact_documents,
       CAST(ceil((SELECT count(*) FROM docs) / 200) AS INTEGER) AS shards
"""


def slug_sql(x: str) -> str:
    """DuckDB expression of the file-name slug of ``x``."""
    return (f"regexp_replace(regexp_replace(lower({key_sql(x)}), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')")


PUBLISH_MUNICIPALITY_FILES_SQL = STAR_CTES + f"""
, d AS (SELECT {slug_sql('municipio')} AS slug, {strip_sql('municipio')} AS m, zona AS z,
               {strip_sql('nome_local')} AS n, numero_secao AS s, total_votos FROM detail)
SELECT slug, count(DISTINCT {{'m': m, 'z': z, 'n': n}}) AS documents,
       count(DISTINCT {{'m': m, 'z': z, 'n': n, 's': s}}) AS sections,
       CAST(coalesce(sum(total_votos), 0) AS BIGINT) AS votes
FROM d GROUP BY slug
"""

READ_BACK_DOCUMENTS_SQL = STAR_CTES + f"""
, docrows AS (
  SELECT *, coalesce(bairro, '') AS kb FROM detail
  WHERE municipio IS NOT NULL AND nome_local IS NOT NULL AND numero_secao IS NOT NULL)
, docs AS (SELECT municipio, nome_local, kb, zona, min(place_id) AS mp FROM docrows GROUP BY ALL)
, numbered AS (
  SELECT *, row_number() OVER (ORDER BY municipio, nome_local, kb, zona NULLS LAST, mp) AS pos FROM docs)
, firsts AS (SELECT n.*, p.latitude AS lat, p.longitude AS lng FROM numbered n JOIN places p ON p.place_id = n.mp)
SELECT CAST((f.pos - 1) // 200 + 1 AS INTEGER) AS shard, {strip_sql('r.municipio')} AS m,
       {strip_sql('r.nome_local')} AS n, {strip_sql('r.kb')} AS b, coalesce(CAST(r.zona AS VARCHAR), '') AS z,
       f.lat, f.lng, CAST(r.numero_secao AS VARCHAR) AS sec, r.ano_eleicao AS year,
       {strip_sql('r.cargo')} AS office, {strip_sql('r.candidato')} AS candidate, r.total_votos AS votes
FROM docrows r JOIN firsts f
  ON r.municipio = f.municipio AND r.nome_local = f.nome_local AND r.kb = f.kb
 AND r.zona IS NOT DISTINCT FROM f.zona
"""

EXPORT_STAR_TO_DATABASE_SQL = STAR_CTES + """
SELECT 'places' AS table_name, count(*) AS rows FROM places
UNION ALL SELECT 'votes', count(*) FROM fact
"""
