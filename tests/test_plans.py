"""Physical plans: filters reach the scan, layouts prune files, keys stay in
the JVM, and numbering spreads over many tasks."""

from __future__ import annotations

import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from urnaflow.functions.text import normalize_key
from tests_support import DETAIL_SCHEMA
from urnaflow.operators import options
from urnaflow.operators.ranking import global_position
from urnaflow.sinks import filter_layout


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_is_built_in_expressions(spark, sf_tiny):
    df = spark.read.parquet(os.path.join(sf_tiny, "ballot_counts.parquet")).select(
        normalize_key(F.col("nm_local_votacao")))
    plan = plan_of(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filter_and_columns_reach_the_scan(spark, sf_tiny):
    df = spark.read.parquet(os.path.join(sf_tiny, "ballot_counts.parquet")).where(
        F.col("ano_eleicao") == 2024).select("nm_votavel", "qt_votos")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(ano_eleicao), EqualTo(ano_eleicao,2024)]" in plan
    assert "ReadSchema: struct<ano_eleicao:int,nm_votavel:string,qt_votos:bigint>" in plan


def test_numbering_uses_many_tasks_and_is_exact(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    numbered = global_position(df, [F.col("k")], "pos", num_ranges=8)
    rows = numbered.collect()
    assert sorted((r.k, r.pos) for r in rows) == [(i, i + 1) for i in range(5000)]
    assert numbered.rdd.getNumPartitions() > 1



@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), max_size=60),
       st.integers(min_value=1, max_value=9), st.integers(min_value=1, max_value=5))
def test_numbering_is_1_to_n_whatever_the_partitioning(spark, keys, ranges, parts):
    rows = [(k, i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k int, i int").repartition(parts)
    got = global_position(df, [F.col("k"), F.col("i")], "pos", num_ranges=ranges).collect()
    want = {(k, i): n + 1 for n, (k, i) in enumerate(sorted(rows))}
    assert len(got) == len(rows) and all(want[(r.k, r.i)] == r.pos for r in got)


def test_raw_file_rows_need_no_shuffle(spark, sf_tiny):
    from urnaflow.sources import csv_files
    src = spark.read.parquet(os.path.join(sf_tiny, "source_files.parquet"))
    plan = plan_of(csv_files.vote_file_rows(src))
    assert "Exchange" not in plan and "Window" not in plan


def test_top_k_reports_limit_groups_before_the_shuffle(spark, sf_tiny):
    from urnaflow.plans import report_jobs
    for job in (report_jobs.top_candidates_per_municipality, report_jobs.approx_top_candidates):
        assert "WindowGroupLimit" in plan_of(job(spark, sf_tiny))


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_positions_stay_dense_for_branches_with_different_columns(spark, partitions):
    """Enough rows that the sampled range boundaries of two shuffles differ."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"), F.lit("x").alias("other"))
        numbered = global_position(rows, [F.col("name")], name="n")
        found = numbered.agg(F.countDistinct("n").alias("distinct"), F.min("n").alias("low"), F.max("n").alias("high"))
        assert tuple(found.first()) == (300_000, 1, 300_000)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_option_lists_read_the_vote_lines_once(spark):
    lines = spark.createDataFrame([(1, "Vila", "Escola", None, 2, -4.5, -42.0, 1, 2024, "Prefeito", "ANA", 3)], DETAIL_SCHEMA)
    plan = plan_of(options.filter_options(lines))
    assert plan.count("Scan ExistingRDD") == 1
    # Between the rows of a line's lists and the sums of a place, nothing is shuffled.
    lists = max(k for k, line in enumerate(plan.split("\n")) if "Generate explode" in line)
    assert sum("Exchange" in line for line in plan.split("\n")[lists:]) == 1


def test_file_index_takes_no_pattern_to_a_row(spark):
    out = tempfile.mkdtemp(prefix="layout-", dir="/tmp")
    row = (1, 2024, 1, 5, "Prefeito", 10, "ANA", 3, "Vila", 2, "Centro")
    fact = spark.createDataFrame([row], "place_id long, election_year int, election_round int, section int, office string, "
                                        "candidate_number int, candidate string, votes long, municipality string, zone int, "
                                        "neighborhood string")
    filter_layout.write_filter_layout(fact, out)
    index = filter_layout.file_index(spark.read.parquet(f"{out}/fact"))
    assert "regexp" not in plan_of(index)
    assert index.first()["file"].startswith("election_year=2024/office_folder=is-Prefeito/part-")
