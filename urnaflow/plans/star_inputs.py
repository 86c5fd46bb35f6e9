"""Wiring from the raw tables to the star frames most jobs start from."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnaflow.functions.text import integer_text, strip_text
from urnaflow.operators import star
from urnaflow.operators.selection import Selection
from urnaflow.session import materialize
from urnaflow.sources import tables


@dataclass
class StarFrames:
    """Lazy frames of one star build.  Place ids are deterministic, so the
    dimension may be recomputed by any consumer and still agree."""

    listings: DataFrame
    ballots: DataFrame
    places: DataFrame
    keys: DataFrame

    @property
    def votes(self) -> DataFrame:
        return star.build_votes(self.ballots, self.keys)

    @property
    def matched(self) -> DataFrame:
        return star.matched_lines(self.ballots, self.keys)

    @property
    def unmatched(self) -> DataFrame:
        return star.unmatched_lines(self.ballots, self.keys)

    @property
    def detail(self) -> DataFrame:
        return star.vote_detail(self.places, self.votes)

    @property
    def attributes(self) -> DataFrame:
        """The places' attributes, named as in ``detail``."""
        return star.place_attributes(self.places)

    @property
    def voted_places(self) -> DataFrame:
        """The attributes of places with votes.  The distinct spellings in the
        vote lines tell which these are, so no line is joined."""
        return self.attributes.join(star.name_pair_index(self.ballots, self.keys), "place_id", "left_semi")

    @property
    def lines(self) -> DataFrame:
        """Line-level detail: the same sums and distinct values as ``detail``
        without pre-summing per section."""
        return star.line_detail(self.places, self.votes)


def star_frames(spark: SparkSession, tables_dir: str, listings: DataFrame | None = None,
                ballots: DataFrame | None = None) -> StarFrames:
    """Star frames built from the raw tables of ``tables_dir``."""
    listings = listings if listings is not None else tables.place_listings(spark, tables_dir)
    ballots = ballots if ballots is not None else tables.ballot_counts(spark, tables_dir)
    # The dimension is small and read by every consumer: compute it once.
    places = materialize(star.build_places(listings))
    keys = star.broadcast_if_small(star.place_key_table(places), materialize=False)
    return StarFrames(listings, ballots, places, keys)


def star_from_tables(places: DataFrame, ballots: DataFrame, listings: DataFrame | None = None) -> StarFrames:
    """Star frames over an already built place dimension."""
    keys = star.broadcast_if_small(star.place_key_table(places), materialize=False)
    return StarFrames(listings, ballots, places, keys)


REQUEST_FILTERS = {
    "municipality": ("municipio", True),
    "zone": ("zona", False),
    "neighborhood": ("bairro", True),
    "section": ("secao", False),
    "year": ("ano", False),
    "office": ("cargo", True),
    "candidate": ("candidato", True),
}


def logged_selection(spark: SparkSession, tables_dir: str, require: tuple[str, ...] = (),
                     keep: tuple[str, ...] | None = None) -> Selection:
    """Replay a selection from the dashboard's request log.

    Takes the first request (lowest request_id) that sets every filter in
    ``require`` (or at least one filter when ``require`` is empty) and whose
    number filters are integers, keeping the filters in ``keep``.  Reads one
    row to the driver.  Without a request log the selection is empty.
    """
    path = tables.table_path(tables_dir, tables.FILTER_REQUESTS)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return Selection()
    req = spark.read.parquet(path)

    def is_set(col: str):
        return F.col(col).isNotNull() & (F.col(col) != "TODOS")

    cond = F.lit(True)
    for name, (col, is_text) in REQUEST_FILTERS.items():
        if not is_text:
            cond = cond & (~is_set(col) | integer_text(F.col(col)).isNotNull())
    if require:
        for name in require:
            cond = cond & is_set(REQUEST_FILTERS[name][0])
    else:
        any_set = F.lit(False)
        for col, _ in REQUEST_FILTERS.values():
            any_set = any_set | is_set(col)
        cond = cond & any_set
    row = req.where(cond).orderBy("request_id").limit(1).collect()
    if not row:
        return Selection()
    r = row[0]
    values = {}
    for name, (col, is_text) in REQUEST_FILTERS.items():
        if keep is not None and name not in keep:
            continue
        v = r[col]
        if v is None or v == "TODOS":
            continue
        values[name] = v if is_text else int(v.strip())
    return Selection(**values)


#: A number that no zone, section or year has.
NO_NUMBER = -(1 << 62)


def first_selection(requests: DataFrame) -> Selection:
    """The selection of the first request (lowest request_id) that sets a filter;
    empty if none does.

    A number filter matches the number whose plain digits it holds: ``24`` does,
    while ``24.0``, ``024`` and ``+24`` match nothing."""
    columns = [c for c, _ in REQUEST_FILTERS.values()]
    is_set = [F.col(c).isNotNull() & (F.col(c) != "TODOS") for c in columns]
    row = requests.where(reduce(lambda a, b: a | b, is_set)).orderBy("request_id", *columns).first()
    values = {}
    for name, (column, is_text) in REQUEST_FILTERS.items() if row else ():
        value = row[column]
        if value is not None and value != "TODOS":
            plain = re.fullmatch("0|-?[1-9][0-9]*", value, re.ASCII)
            values[name] = value if is_text else int(value) if plain and abs(int(value)) < 1 << 62 else NO_NUMBER
    return Selection(**values)


__all__ = ["NO_NUMBER", "StarFrames", "first_selection", "star_frames", "star_from_tables", "logged_selection", "strip_text"]
