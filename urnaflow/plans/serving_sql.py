"""Reference SQL (DuckDB dialect) for the dashboard's option lists."""

from urnaflow.plans.star_sql import STAR_CTES, strip_sql


def _list(name: str, value: str, order: str, *filters: str) -> str:
    """One list for every combination of its filters."""
    columns = {"municipality": "VARCHAR", "zone": "INTEGER", "neighborhood": "VARCHAR", "election_year": "INTEGER",
               "office": "VARCHAR"}
    shown = ", ".join(f"{c if c in filters else f'CAST(NULL AS {t})'} AS {c}" for c, t in columns.items())
    having = "".join(f" AND (grouping({f}) = 1 OR {f} IS NOT NULL AND CAST({f} AS VARCHAR) NOT IN ('', '0'))" for f in filters)
    groups = f"{value}, CUBE ({', '.join(filters)})" if filters else value
    combination = ", ".join((*filters, *[f"grouping({f})" for f in filters])) or "1"
    return f"""
SELECT '{name}' AS list, {shown}, CAST({value} AS VARCHAR) AS value,
       CAST(row_number() OVER (PARTITION BY {combination} ORDER BY {order}) AS INTEGER) AS position,
       count(DISTINCT place_id) AS places, CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes
FROM typed WHERE {value} IS NOT NULL AND CAST({value} AS VARCHAR) <> '' GROUP BY {groups} HAVING true{having}"""


PUBLISH_FILTER_OPTIONS_SQL = STAR_CTES + f"""
, typed AS (
  SELECT place_id, {strip_sql('municipio')} AS municipality, zona AS zone, {strip_sql('bairro')} AS neighborhood,
         numero_secao AS section, ano_eleicao AS election_year, {strip_sql('cargo')} AS office,
         {strip_sql('candidato')} AS candidate, total_votos AS votes
  FROM detail)
""" + " UNION ALL ".join([
    _list("year", "election_year", "election_year DESC"),
    _list("municipality", "municipality", "municipality"),
    _list("office", "office", "office"),
    _list("zone", "zone", "CAST(zone AS VARCHAR)", "municipality"),
    _list("neighborhood", "neighborhood", "neighborhood", "municipality"),
    _list("section", "section", "section", "municipality", "zone", "neighborhood"),
    _list("candidate", "candidate", "candidate", "municipality", "election_year", "office"),
])
