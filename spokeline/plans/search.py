"""Vector search jobs over the stored embeddings: exact, attribute-filtered and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.operators.vector_index import VectorIndex
from spokeline.operators.vectors import nearest
from spokeline.session import configure, new_work_dir
from spokeline.tables import read_table


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "embeddings")


def vector_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every vector, its ``k`` nearest other vectors by cosine similarity."""
    v = _embeddings(spark, data_dir)
    hits = nearest(
        v.withColumnRenamed("vec_id", "query_id"), v, k, "query_id", ["vec_id"],
        exclude_same=("query_id", "vec_id"),
    )
    return hits


def vector_search_filtered(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """As :func:`vector_search`, with candidates restricted to the query's label."""
    v = _embeddings(spark, data_dir)
    q = v.withColumnRenamed("vec_id", "query_id")
    return nearest(
        q, v, k, "query_id", ["vec_id"],
        group=(F.col("label"), F.col("label")),
        exclude_same=("query_id", "vec_id"),
    )


def vector_search_approx(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Approximate :func:`vector_search` through an inverted-file index, for large collections."""
    v = _embeddings(spark, data_dir)
    index = VectorIndex(spark, new_work_dir(spark, "vector_search_approx"), v.select("vec_id").schema)
    index.build(v)
    return index.search(v.withColumnRenamed("vec_id", "query_id"), "query_id", k, exclude_same=("query_id", "vec_id"))


_PAIRS_SQL = """
WITH v AS (
  SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)
), n AS (
  SELECT vec_id, label, e, sqrt(list_dot_product(e, e)) AS nrm FROM v
), u AS (SELECT * FROM n WHERE nrm > 0)
SELECT a.vec_id AS query_id, b.vec_id AS vec_id, list_dot_product(a.e, b.e) / (a.nrm * b.nrm) AS score
FROM u a JOIN u b ON a.vec_id <> b.vec_id {extra}
"""

_TOPK_SQL = """
SELECT query_id, rank, vec_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id ASC) AS rank
  FROM ({pairs}) p
) r WHERE rank <= 5
"""

VECTOR_SEARCH_SQL = _TOPK_SQL.format(pairs=_PAIRS_SQL.format(extra=""))
VECTOR_SEARCH_FILTERED_SQL = _TOPK_SQL.format(pairs=_PAIRS_SQL.format(extra="AND a.label = b.label"))
