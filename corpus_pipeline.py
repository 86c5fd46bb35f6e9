"""Turn a table of documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and
returns a DataFrame; all but the last return the columns of ``documents``.
``run`` writes what a stage returns and reads it back for the next, so a lost
executor or a restart never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnaflow.llm import exact, language, packing, queries, secrets, simhash
from urnaflow.llm.shared import read_documents
from urnaflow.operators.star import broadcast_if_small
from urnaflow.session import materialize, scratch_path


def _free_name(docs: DataFrame) -> str:
    """A name that no column of the documents has, for a column of a stage's own."""
    return "_" * (1 + max(map(len, docs.columns))) + "stage"


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any text in a known language (null texts, and those
    without letters) and fill in the language of those that name none.

    Rows that repeat, an id or a text, are judged alike.  Without any labelled
    document no language is known, and only the documents without letters go."""
    found = _free_name(docs)
    profiles = language.train_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Exploded, so that the filter below does not make Spark identify each text a second time.
    known = docs.select("*", F.explode(F.array(language.language_of(F.col("text"), profiles)["lang"])).alias(found))
    known = known.where(F.col(found) != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", found)).select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with equal text, white space aside: that with
    the smallest id, or one without an id if none has any.

    Rows are told apart by id and text together, so another text under the id of a
    duplicate stays, and of rows that repeat an id and text one does."""
    sha, of_id, of_sha = (_free_name(docs) + k for k in ("", "_id", "_sha"))
    # A repeated row may be kept once and dropped once: then it stays, once.
    groups = materialize(exact.find_duplicates(docs).groupBy(F.col("doc_id").alias(of_id), F.col("text_sha256").alias(of_sha))
                         .agg(F.max("kept").alias("kept"), F.count("*").alias("n")))
    dropped, repeated = (broadcast_if_small(groups.where(which).select(of_id, of_sha))
                         for which in ("not kept", "kept and n > 1"))
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    same = F.col("doc_id").eqNullSafe(F.col(of_id)) & (F.col(sha) == F.col(of_sha))
    rows = docs.withColumn(sha, F.sha2(text, 256)).join(dropped, same, "left_anti")
    once = Window.partitionBy("doc_id", sha).orderBy("text")
    again = rows.join(repeated, same, "left_semi").withColumn(sha, F.row_number().over(once)).where(F.col(sha) == 1)
    return rows.join(repeated, same, "left_anti").select(docs.columns).unionByName(again.select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows are told apart by a hash of id and text, so another text under the id of a
    duplicate stays, as do texts without an id; the smallest hash stays."""
    row = _free_name(docs)
    named = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    found = simhash.near_duplicates(named, shingle_words=4, max_distance=4, id_col=row)
    dropped = broadcast_if_small(found.where("doc_id != component_id").select(F.col("doc_id").alias(row)))
    return named.join(dropped, row, "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; no document is dropped.  Null texts stay
    null, and so does their length."""
    redacted = docs.withColumn("text", secrets.redacted(F.col("text")))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences.  A null or empty text is
    its end token alone; rows that repeat are packed as often."""
    return packing.pack_documents(docs, queries.tokenizer_file(queries.WORD_VOCABULARY), keep_encoder=False)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    out = scratch_path(spark, "corpus")
    docs = read_documents(spark, tables_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
