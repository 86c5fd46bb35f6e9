"""A stored vote fact from which every dashboard filter reads few files.

The fact lies in a folder for each election year and office.  Inside one, files
follow a Z-order curve over municipality, candidate, zone and neighborhood: the
curve takes one bit of each column's rank in turn, so rows near each other on it
are near in all four, and each file holds few values of every column.  An index
next to the fact lists those values, hashed, and ``read_filtered`` opens only the files
that can hold what is asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urnaflow.functions.text import strip_text
from urnaflow.operators.selection import Selection

#: Whose bit comes next on the curve.  The first bits part the files the most;
#: municipality has more of them, as zones and neighborhoods lie inside one.
CURVE = ("municipality", "municipality", "municipality", "candidate", "zone", "neighborhood", "candidate",
         "municipality", "zone", "neighborhood", "candidate", "neighborhood", "candidate", "zone")
#: Column and kind of each filter in the stored fact.
STORED = {"municipality": ("municipality", True), "zone": ("zone", False), "neighborhood": ("neighborhood", True),
          "section": ("section", False), "year": ("election_year", False), "office": ("office", True),
          "candidate": ("candidate", True)}
INDEXED = ["municipality", "zone", "neighborhood", "section", "candidate"]
#: Rows of a file in a large table; a small one still gets up to so many files to choose from.
ROWS_PER_FILE, FILES_TO_SKIP = 1_000_000, 240
FOLDER = "office_folder"


def office_folder(office: Column) -> Column:
    """Folder name of an office, in plain characters; a missing one and an empty one
    stay apart."""
    plain = F.replace(F.replace(F.url_encode(office), F.lit("%"), F.lit("~")), F.lit("*"), F.lit("~2A"))
    return F.when(office.isNull(), F.lit("none")).otherwise(F.concat(F.lit("is-"), plain))


def _number(value: Column, is_text: bool) -> Column:
    """A number that orders like the value; texts count by their first seven bytes."""
    if not is_text:
        return value.cast("long")
    return F.conv(F.rpad(F.hex(F.substring(F.encode(strip_text(value), "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("long")


def with_curve(fact: DataFrame) -> DataFrame:
    """The rows with their place on the curve (``curve``).  A column's rank is the
    share of all rows with a smaller value, estimated in one pass; null ranks first."""
    bits = {name: CURVE.count(name) for name in dict.fromkeys(CURVE)}
    numbered = fact.withColumns({f"_{name}": _number(F.col(name), STORED[name][1]) for name in bits})
    steps = numbered.agg(*[F.percentile_approx(f"_{name}", [k / 2**n for k in range(1, 2**n)], 1000).alias(name)
                           for name, n in bits.items()]).first()
    for name in bits:
        above = [F.coalesce(F.col(f"_{name}") > step, F.lit(False)).cast("int") for step in steps[name] or [0]]
        numbered = numbered.withColumn(f"_rank_{name}", reduce(lambda a, b: a + b, above))
    position = F.lit(0)
    for k, name in enumerate(CURVE):
        bits[name] -= 1
        bit = F.shiftright(f"_rank_{name}", bits[name]).bitwiseAND(1)
        position = position.bitwiseOR(F.shiftleft(bit, len(CURVE) - 1 - k))
    return numbered.select(*fact.columns, position.alias("curve"))


def write_filter_layout(fact: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store a fact that has its places' municipality, zone and neighborhood, and
    write the values in every file to ``path``/files.

    Rows of a file are ordered by candidate.  The files are cut by rows, so one
    municipality or candidate with a large share is spread over several."""
    spark = fact.sparkSession
    rows = fact.count()
    files = max(-(-rows // rows_per_file), min(FILES_TO_SKIP, -(-rows // 2000)), 1)
    placed = with_curve(fact.withColumn(FOLDER, office_folder(F.col("office"))))
    (placed.repartitionByRange(files, "election_year", FOLDER, "curve", "candidate", "place_id", "section")
     .sortWithinPartitions("election_year", FOLDER, "candidate").drop("curve")
     .write.mode("overwrite").partitionBy("election_year", FOLDER).parquet(f"{path}/fact"))
    stored = spark.read.parquet(f"{path}/fact")
    file_index(stored).coalesce(1).write.mode("overwrite").parquet(f"{path}/files")


def file_index(stored: DataFrame) -> DataFrame:
    """The rows of each file of a stored fact, and the values in it, hashed."""
    held = [F.collect_set(_hashed(F.col(c), STORED[c][1])).alias(c) for c in INDEXED]
    # The path below the fact's folder; cut out without a pattern, as every row has it.
    file = F.substring_index("_metadata.file_path", "/", -3)
    return stored.groupBy(file.alias("file"), "election_year", "office").agg(F.count("*").alias("rows"), *held)


def _hashed(value: Column, is_text: bool) -> Column:
    return F.when(value.isNotNull(), F.hash(strip_text(value) if is_text else value.cast("int")))


def files_for(spark: SparkSession, path: str, selection: Selection) -> DataFrame:
    """The files that can hold rows of a selection, by the index."""
    index = spark.read.parquet(f"{path}/files")
    wanted = F.lit(True)
    for name, (column, is_text) in STORED.items():
        value = getattr(selection, name)
        if value is not None and name in INDEXED:
            wanted = wanted & F.array_contains(column, _hashed(F.lit(value), is_text))
        elif value is not None:
            own = strip_text(F.col(column)) if is_text else F.col(column)
            wanted = wanted & (own == F.lit(value))
    return index.where(wanted)


def read_filtered(spark: SparkSession, path: str, selection: Selection) -> DataFrame:
    """The rows of a selection, from the files that can hold some."""
    names = [f"{path}/fact/{r['file']}" for r in files_for(spark, path, selection).select("file").distinct().collect()]
    stored = spark.read.parquet(f"{path}/fact")
    if names:
        stored = spark.read.schema(stored.schema).option("basePath", f"{path}/fact").parquet(*names)
    return stored.where(selection.predicate(STORED) if names else F.lit(False)).drop(FOLDER)
