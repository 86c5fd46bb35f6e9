"""Reference SQL (DuckDB dialect) for the loads that match places in other ways."""

from urnaflow.plans.star_sql import STAR_CTES, key_sql, zone_sql


def long_key_sql(key: str) -> str:
    """DuckDB expression of a match key with its abbreviations written out."""
    for short, word in ((r"ESC\.", "ESCOLA "), (r"MUN\.", "MUNICIPAL "), (r"U\. ?E\.", "UNIDADE ESCOLAR ")):
        key = f"regexp_replace({key}, '(^|[^\\pL\\pN]){short}', '\\1{word}', 'g')"
    return f"trim(regexp_replace(regexp_replace({key}, '\\(ANEXO\\)$', ''), ' +', ' ', 'g'))"


ABBREVIATION_AWARE_MATCH_KEYS_SQL = STAR_CTES + f"""
, spellings AS (
  SELECT municipality_key, place_key, {long_key_sql('place_key')} AS long_key, count(*) AS lines,
         CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS votes
  FROM keyed_ballots GROUP BY ALL)
, expanded AS (
  SELECT municipality_key, {long_key_sql('place_key')} AS long_key, min(place_id) AS expanded_id
  FROM places GROUP BY ALL)
SELECT municipality_key, place_key, long_key, coalesce(p.place_id, expanded_id) AS place_id,
       CASE WHEN p.place_id IS NOT NULL THEN 'exact' WHEN expanded_id IS NOT NULL THEN 'expanded'
            ELSE 'none' END AS match, lines, votes
FROM spellings LEFT JOIN places p USING (municipality_key, place_key)
LEFT JOIN expanded USING (municipality_key, long_key)
"""

PLACE_MATCH_SUGGESTIONS_REVIEW_SQL = STAR_CTES + f"""
, deciding AS (
  SELECT {key_sql('nm_municipio')} AS municipality_key, {key_sql('nm_local_votacao')} AS place_key, decisao,
         {key_sql('localidade')} AS suggested_municipality, {key_sql('name')} AS suggested_place
  FROM place_name_reviews WHERE reviewed_at IS NOT NULL AND decisao IN ('ACEITA', 'RECUSADA')
  QUALIFY row_number() OVER (PARTITION BY {key_sql('nm_municipio')}, {key_sql('nm_local_votacao')}
                             ORDER BY reviewed_at DESC, review_id DESC) = 1)
SELECT *, false AS corrected FROM fact
UNION ALL
SELECT p.place_id, u.ano_eleicao, u.nr_turno, u.nr_secao, u.ds_cargo, u.nr_votavel, u.nm_votavel,
       CAST(u.qt_votos AS BIGINT), true
FROM unmatched u JOIN deciding d USING (municipality_key, place_key)
JOIN places p ON p.municipality_key = d.suggested_municipality AND p.place_key = d.suggested_place
WHERE d.decisao = 'ACEITA'
"""

BUILD_STAR_KEEPING_NAMESAKES_SQL = STAR_CTES + f"""
, zoned AS (
  SELECT *, {zone_sql('zona')} AS zone FROM keyed_listings
  QUALIFY row_number() OVER (PARTITION BY place_key, municipality_key, {zone_sql('zona')}
                             ORDER BY source_file, source_line) = 1)
, apart AS (SELECT *, row_number() OVER (ORDER BY source_file, source_line) AS id FROM zoned)
SELECT id AS place_id, name AS place_name, localidade AS municipality, zone, endereco AS address,
       count(b.source_file) AS lines, CAST(coalesce(sum(b.qt_votos), 0) AS BIGINT) AS votes
FROM apart a LEFT JOIN keyed_ballots b
  ON b.place_key = a.place_key AND b.municipality_key = a.municipality_key AND b.nr_zona = a.zone
GROUP BY ALL
"""
