"""Vector search jobs: exact results against SQL, and the guarantees of the approximate search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from spokeline.operators.vectors import BLOCK_ROWS, _blocks, nearest
from spokeline.plans import search
from tests.oracle import assert_same_rows, duckdb_result


@pytest.mark.parametrize(
    "job,sql",
    [(search.vector_search, search.VECTOR_SEARCH_SQL), (search.vector_search_filtered, search.VECTOR_SEARCH_FILTERED_SQL)],
    ids=["vector_search", "vector_search_filtered"],
)
def test_exact_search_matches_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_approximate_search_guarantees(spark, sf001):
    got = search.vector_search_approx(spark, sf001).toPandas()
    exact = duckdb_result(sf001, search.VECTOR_SEARCH_SQL)
    pairs = set(zip(got.query_id, got.vec_id))
    assert len(pairs) == len(got)
    assert len(pairs & set(zip(exact.query_id, exact.vec_id))) >= 0.9 * len(exact)
    assert set(got.query_id) == set(exact.query_id)
    vecs = {r.vec_id: np.array(r.embedding, dtype=np.float64) for r in
            spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    for q, v, s in zip(got.query_id, got.vec_id, got.score):
        a, b = vecs[q], vecs[v]
        assert abs(s - a @ b / (np.linalg.norm(a) * np.linalg.norm(b))) < 1e-6
    for _, g in got.groupby("query_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert (np.diff(g["score"].to_numpy()) <= 1e-12).all()


def test_equal_vectors_rank_by_id(spark):
    rng = np.random.default_rng(3)
    kinds = rng.normal(size=(6, 48))
    rows = [(i, [float(x) for x in kinds[i % 6]]) for i in range(240)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    queries = vectors.withColumnRenamed("vec_id", "q")
    hits = nearest(queries, vectors, 3, "q", ["vec_id"], exclude_same=("q", "vec_id"), block_rows=37).collect()
    found = {(h.q, h["rank"]): h.vec_id for h in hits}
    for q in range(240):
        same = [v for v in range(q % 6, 240, 6) if v != q]
        assert [found[q, r] for r in (1, 2, 3)] == same[:3]


def test_vectors_are_copied_to_few_blocks_however_many_there_are(spark):
    def blocks(n):
        rows = spark.range(n).withColumn("_group", F.lit(0))
        return _blocks(rows, rows, BLOCK_ROWS).first()

    assert blocks(20_000) == blocks(200_000)


def test_blocks_of_several_slices_find_all(spark):
    points = np.random.default_rng(8).normal(size=(18_000, 6))
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id bigint, embedding array<double>")
    queries = vectors.where("vec_id % 6 = 0").withColumnRenamed("vec_id", "q")
    hits = nearest(queries, vectors, 3, "q", ["vec_id"], exclude_same=("q", "vec_id")).toPandas()
    assert len(hits) == 9000
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    scores = unit[::6] @ unit.T
    scores[np.arange(3000), np.arange(0, 18_000, 6)] = -1
    want = np.argsort(-scores, axis=1)[:, :3]
    assert (hits.sort_values(["q", "rank"]).vec_id.to_numpy().reshape(-1, 3) == want).all()
