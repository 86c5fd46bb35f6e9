"""The corpus operators applied to the ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnaflow.llm import (exact, language, licences, lines, packing, pieces, products, pseudonyms, quality, secrets,
                          simhash)
from urnaflow.llm.shared import read_documents

WORD_VOCABULARY, PIECE_VOCABULARY = "word_bpe_49k.json", "piece_bpe_32k.model"
#: Key of the pseudonyms unless the environment sets a secret one.
PSEUDONYM_KEY_VARIABLE, DEFAULT_PSEUDONYM_KEY = "URNAFLOW_PSEUDONYM_KEY", "unkeyed"


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document has credentials, with counts and a digest of the
    spans that plain patterns find."""
    plain = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in secrets.KINDS]
    found = secrets.find_secrets(read_documents(spark, tables_dir)).withColumnRenamed("spans", "found")
    return found.select("doc_id", *counts[:3], F.sha2(secrets.spans_text(plain), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("found")).alias("spans"), *counts[3:])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are within four bits."""
    return simhash.near_duplicates(read_documents(spark, tables_dir), shingle_words=4, max_distance=4)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict of the compression bands."""
    return quality.judge_quality(read_documents(spark, tables_dir))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of each document, and whether decoding it gives
    the text back."""
    model = tokenizer_file(PIECE_VOCABULARY)
    docs = read_documents(spark, tables_dir)
    return pieces.sample_pieces(docs, model, check=True).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", "lossless")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without passages that an earlier one has."""
    return lines.drop_repeated_lines(read_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_documents(spark, tables_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    profiles = language.train_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), profiles).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.languages")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' pieces in training sequences of 4096 tokens."""
    packed = packing.pack_documents(read_documents(spark, tables_dir), tokenizer_file(WORD_VOCABULARY))
    return with_checksums(packed)


def with_checksums(packed: DataFrame) -> DataFrame:
    """Packed pieces with the checksum of their ids in place of the ids."""
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of those with equal text."""
    return exact.find_duplicates(read_documents(spark, tables_dir))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with pseudonyms for personal numbers, dates and addresses."""
    key = os.environ.get(PSEUDONYM_KEY_VARIABLE, DEFAULT_PSEUDONYM_KEY)
    return pseudonyms.pseudonymise(read_documents(spark, tables_dir), key)


def licences_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    found = licences.find_licences(read_documents(spark, tables_dir))
    named = F.array_distinct(F.transform("places", lambda p: p["label"]))
    quoted = F.transform("notices", lambda n: n["label"])
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(
        F.transform("notices", lambda n: F.least(n["score"], F.lit(1.0)))), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places")["start"].alias("first_word"), F.array_max("places")["start"].alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"), score.alias("score"))


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others,
    after rounding the components down to 64ths."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    rounded = F.transform("embedding", lambda x: F.floor(F.lit(64) * x.cast("double")))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return products.top_products(vectors.select("vec_id", F.when(usable, rounded).alias("vector")),
                                 F.col("vec_id") % 20 == 0, k=20)
