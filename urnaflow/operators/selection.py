"""Dashboard selections: seven optional equality filters.

A selection sets any of municipality, zone, neighborhood (place filters) and
section, year, office, candidate (vote filters).  ``None`` means no filter.
Text filters compare with the stripped value exactly, keeping case and
accents; number filters compare with the integer columns.  Only the set
filters become predicates, so an empty selection adds no filter at all and the
scan keeps every pushed-down predicate the optimizer can derive.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urnaflow.functions.text import strip_text

PLACE_FILTERS = ("municipality", "zone", "neighborhood")
VOTE_FILTERS = ("section", "year", "office", "candidate")

# Detail-view column each filter compares with, and whether it is text.
DETAIL_COLUMN = {
    "municipality": ("municipio", True),
    "zone": ("zona", False),
    "neighborhood": ("bairro", True),
    "section": ("numero_secao", False),
    "year": ("ano_eleicao", False),
    "office": ("cargo", True),
    "candidate": ("candidato", True),
}


@dataclass(frozen=True)
class Selection:
    municipality: str | None = None
    zone: int | None = None
    neighborhood: str | None = None
    section: int | None = None
    year: int | None = None
    office: str | None = None
    candidate: str | None = None

    def is_empty(self) -> bool:
        return all(getattr(self, f.name) is None for f in fields(self))

    def only(self, *names: str) -> "Selection":
        """A copy keeping only the named filters."""
        return Selection(**{n: getattr(self, n) for n in names})

    def without(self, *names: str) -> "Selection":
        return Selection(**{f.name: (None if f.name in names else getattr(self, f.name)) for f in fields(self)})

    def predicate(self, columns: dict[str, tuple[str, bool]] | None = None) -> Column:
        """AND of the set filters over the named columns (default: detail view)."""
        columns = columns or DETAIL_COLUMN
        cond = F.lit(True)
        for name, (col_name, is_text) in columns.items():
            value = getattr(self, name)
            if value is None:
                continue
            c = F.col(col_name)
            cond = cond & ((strip_text(c) == F.lit(value)) if is_text else (c == F.lit(int(value))))
        return cond


def apply_selection(detail: DataFrame, sel: Selection) -> DataFrame:
    """Detail rows passing every set filter."""
    return detail if sel.is_empty() else detail.where(sel.predicate())
