"""Exact duplicates against a count in plain Python and DuckDB SQL."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from spokeline.llm import jobs
from spokeline.llm.exact_dedup import FREQUENT_SHARE, exact_duplicates, frequent_candidates
from tests.oracle import assert_same_rows

SCHEMA = "doc_id bigint, text string, digest string"


def test_job_matches_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        assert_same_rows(jobs.exact_copies(spark, data_dir), data_dir, jobs.EXACT_COPIES_SQL)


def test_frequent_and_rare_texts_agree_with_plain_python(spark):
    texts = ["same"] * 900 + [f"text {i % 1200}" for i in range(1500)] + ["x" * 300_000] * 3 + ["", None, " ", "Same"]
    rows = [(i * 7 % len(texts), t, "another column") for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    want = {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), sha256((t or "").encode()).hexdigest()) for i, t, _ in rows}
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_candidates_hold_every_frequent_key(spark):
    n = 400_000
    keys = spark.range(n, numPartitions=9).select(F.when(F.col("id") % 500 == 0, F.lit(-5)).when(F.col("id") % 3 == 1, F.lit(-7)).otherwise(F.col("id")).alias("key"))
    frequent = {r.key for r in keys.groupBy("key").count().where(F.col("count") * FREQUENT_SHARE > n).collect()}
    assert frequent == {-5, -7}
    assert frequent <= {r.key for r in frequent_candidates(keys).collect()}


def test_repeated_and_null_ids_keep_one_row(spark):
    rows = [(1, "a", ""), (1, "a", ""), (None, "a", ""), (None, "b", ""), (None, "b", ""), (2, "c", "")]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert sorted((r.keep_id or 0, r.group_size) for r in got if r.kept) == [(0, 2), (1, 3), (2, 1)]


def test_normalised_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, " A", ""), (2, "a", "")], SCHEMA)
    assert {r.keep_id for r in exact_duplicates(docs, F.lower(F.trim("text"))).collect()} == {2}
    assert exact_duplicates(docs.where("false")).count() == 0
