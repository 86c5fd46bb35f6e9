"""The dashboard's seven option lists for every selection they depend on.

The vote lines are shuffled once, so that all lines of a place meet in one task.
There they are summed for each set of year, office, section and candidate that a
list needs.  A place has one municipality, zone and neighborhood, so sums and place
counts for any of these filters add up from the places' sums, which are few by then.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urnaflow.functions.text import strip_text

FILTERS = {"municipality": "string", "zone": "int", "neighborhood": "string", "election_year": "int", "office": "string"}
#: Column of each list and the filters that narrow it.
LISTS = {
    "year": ("election_year", ()), "municipality": ("municipality", ()), "office": ("office", ()),
    "zone": ("zone", ("municipality",)), "neighborhood": ("neighborhood", ("municipality",)),
    "section": ("section", ("municipality", "zone", "neighborhood")),
    "candidate": ("candidate", ("municipality", "election_year", "office")),
}
#: Filters that belong to the place of a line, not to the line.
OF_PLACE = ("municipality", "zone", "neighborhood")
#: Tasks that the places of one municipality are dealt to, and lines of a task in a large table.
PARTS, LINES_PER_TASK = 16, 250_000


def _offered(column: str) -> Column:
    """Whether the column's own list shows its value: not null, empty or year 0."""
    if column in ("zone", "section"):
        return F.col(column).isNotNull()
    return F.col(column).isNotNull() & (F.col(column) != (0 if column == "election_year" else ""))


def _subsets(names: list[str]) -> list[tuple[str, ...]]:
    return [c for n in range(len(names) + 1) for c in combinations(names, n)]


def _all_offered(columns: tuple[str, ...]) -> Column:
    """A filter can only be set to a value that its own list offers."""
    return reduce(and_, map(_offered, columns), F.lit(True))


def _if_chosen(column: str, chosen: tuple[str, ...]) -> Column:
    return (F.col(column) if column in chosen else F.lit(None)).cast(FILTERS[column]).alias(column)


def _line_sets() -> Column:
    """What a vote line counts for: (set, year, office, value) for each list of line
    values and each of its year and office filters, set or not; and once for its place."""
    found = [F.struct(F.lit("place").alias("set"), *[_if_chosen(f, ()) for f in ("election_year", "office")],
                      F.lit(None).cast("string").alias("value"))]
    for name, (column, narrowed_by) in LISTS.items():
        if column not in OF_PLACE:
            for chosen in _subsets([f for f in narrowed_by if f not in OF_PLACE]):
                found.append(F.when(_all_offered((column, *chosen)), F.struct(
                    F.lit(name).alias("set"), *[_if_chosen(f, chosen) for f in ("election_year", "office")],
                    F.col(column).cast("string").alias("value"))))
    return F.array_compact(F.array(*found))


def _list_rows() -> Column:
    """The lists that a sum of places counts for, for each of their place filters, set or not."""
    found = []
    for name, (column, narrowed_by) in LISTS.items():
        of_place = column in OF_PLACE
        value = F.col(column).cast("string") if of_place else F.col("value")
        for chosen in _subsets([f for f in narrowed_by if f in OF_PLACE]):
            fits = (F.col("set") == ("place" if of_place else name)) & _all_offered((column, *chosen) if of_place else chosen)
            found.append(F.when(fits, F.struct(F.lit(name).alias("list"), *[_if_chosen(f, chosen) for f in OF_PLACE],
                                               "election_year", "office", value.alias("value"))))
    return F.array_compact(F.array(*found))


def filter_options(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every option of every list (list, filters, value, position, places, votes) from
    vote lines with their place's attributes, summed in so many ``tasks``.

    A filter is null where it is unset or does not narrow the list.  Options stand
    in the order of their list: years from the newest, sections by number, all else
    as text."""
    typed = lines.select(
        "place_id", strip_text(F.col("municipio")).alias("municipality"), F.col("zona").alias("zone"),
        strip_text(F.col("bairro")).alias("neighborhood"), F.col("numero_secao").alias("section"),
        F.col("ano_eleicao").alias("election_year"), strip_text(F.col("cargo")).alias("office"),
        strip_text(F.col("candidato")).alias("candidate"), F.col("total_votos").alias("votes"))
    # Places of one municipality meet in few tasks, so that their sums are few; a large one is spread.
    dealt = typed.withColumn("part", F.pmod("place_id", F.lit(PARTS)))
    dealt = dealt.repartition(tasks, "municipality", "part") if tasks else dealt.repartition("municipality", "part")
    of_line = ["set", "election_year", "office", "value"]
    by_place = dealt.select("part", "place_id", *OF_PLACE, F.explode(_line_sets()).alias("of"), "votes").select(
        "part", "place_id", *OF_PLACE, "of.*", "votes").groupBy("part", "place_id", *OF_PLACE, *of_line).agg(
        F.sum("votes").alias("votes"))  # a place counts once
    inside = F.col("set").isin("place", "section")  # only these lists know zones and neighborhoods
    summed = by_place.groupBy("municipality", *[F.when(inside, F.col(c)).alias(c) for c in ("zone", "neighborhood")],
                              *of_line).agg(F.count("*").alias("places"), F.sum("votes").alias("votes"))
    keys = ["list", *FILTERS, "value"]
    rows = summed.select(F.explode(_list_rows()).alias("of"), "places", "votes").select("of.*", "places", "votes").groupBy(
        *keys).agg(F.sum("places").alias("places"), F.coalesce(F.sum("votes"), F.lit(0)).alias("votes"))
    number = F.when(F.col("list") == "year", -F.col("value").try_cast("int")).when(
        F.col("list") == "section", F.col("value").try_cast("int"))
    order = Window.partitionBy("list", *FILTERS).orderBy(number, "value")
    return rows.withColumn("position", F.row_number().over(order)).select(
        "list", *FILTERS, "value", "position", "places", "votes")


def write_options(options: DataFrame, path: str) -> None:
    """Store the lists in a folder each, ordered by filters, so that one selection's
    list is read from few row groups."""
    n = int(options.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["list", *FILTERS, "position"]
    ordered = options.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ordered.write.mode("overwrite").partitionBy("list").parquet(path)
