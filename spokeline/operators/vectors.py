"""Exact nearest-neighbour search by cosine similarity, in blocks.

Exact search compares every query with every candidate of its group, but never emits the pairs:
queries and candidates of a group are hashed into blocks, each (query block, candidate block) pair is
co-grouped and scored in slices, each one matrix product in numpy, and only the best ``k`` candidates per query and
block leave the task. A final window keeps the best ``k`` per query over its blocks. A vector is shuffled once for
each block of the other side, so a group is cut into few blocks: enough to spread its work over many tasks, and more
only where a block would outgrow a task's memory.

Scores are computed in double precision as dot product over the product of norms; vectors that are
NULL, hold a NULL element or have zero norm are skipped. Ties break by the candidate key, ascending.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.operators.joins import broadcast_if_small

# Rows scored at once: a pair of slices is a SLICE_ROWS x SLICE_ROWS matrix of doubles (32 MiB at 2048).
SLICE_ROWS = 2048
# One pair of blocks holds about 1 / BLOCKS**2 of all comparisons, and a block at most about BLOCK_ROWS rows.
BLOCKS, BLOCK_ROWS = 8, 32768
# Hits of a slice of queries are cut to the best ones whenever there are so many.
HITS = 1 << 20
# A matrix product adds in an order that depends on the block; its scores differ by less than this.
ROUNDING = 1e-12
# Pairs scored at once when the best ones are scored again.
PAIR_SLICE = 1 << 15


def usable(vec: Column) -> Column:
    """True for a non-NULL vector with no NULL element and a non-zero norm."""
    return (
        vec.isNotNull()
        & (F.size(F.filter(vec, lambda x: x.isNull())) == 0)
        & (F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")) > 0)
    )


def _blocks(queries: DataFrame, candidates: DataFrame, block_rows: int) -> DataFrame:
    """Per group: query blocks ``_nqb`` and candidate blocks ``_ncb``.

    Each query is copied once per candidate block and each candidate once per query block. The number of blocks follows the
    group's share of all comparisons, not its rows, so the copies of a vector don't grow with the table until blocks are full.
    """
    qn = queries.groupBy("_group").agg(F.count(F.lit(1)).alias("_nq"))
    cn = candidates.groupBy("_group").agg(F.count(F.lit(1)).alias("_nc"))
    sizes = qn.join(cn, "_group").withColumn("_pairs", F.col("_nq").cast("double") * F.col("_nc"))
    share = F.col("_pairs") / F.col("_all_pairs")

    def blocks(n: str) -> Column:
        spread = F.least(F.ceil(BLOCKS * F.sqrt(share)), F.ceil(F.col(n) / F.lit(SLICE_ROWS)))
        return F.greatest(F.lit(1), spread, F.ceil(F.col(n) / F.lit(block_rows))).cast("int")

    sizes = sizes.crossJoin(sizes.agg(F.sum("_pairs").alias("_all_pairs")))
    return sizes.select("_group", blocks("_nq").alias("_nqb"), blocks("_nc").alias("_ncb"))


def _pair_scores(Q: np.ndarray, C: np.ndarray, qi: np.ndarray, ci: np.ndarray) -> np.ndarray:
    """Cosines of the pairs, summed in one order whatever the block, so that equal vectors score equal."""
    norms = [np.sqrt((m * m).sum(axis=1)) for m in (Q, C)]
    out = np.empty(len(qi))
    for low in range(0, len(qi), PAIR_SLICE):
        a, b = qi[low : low + PAIR_SLICE], ci[low : low + PAIR_SLICE]
        out[low : low + PAIR_SLICE] = (Q[a] * C[b]).sum(axis=1) / (norms[0][a] * norms[1][b])
    return out


def _slices(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[low : low + SLICE_ROWS] for low in range(0, len(rows), SLICE_ROWS)]


def _block_topk_fn(k: int, qkey: str, ckeys: list[str], self_pair: tuple[str, str] | None, out_cols,
                   payload: list[str] = ()):
    def best(hits: list[pd.DataFrame]) -> pd.DataFrame:
        hits = pd.concat(hits).sort_values([qkey, "score", *ckeys], ascending=[True, False, *[True] * len(ckeys)])
        return hits.groupby(qkey, sort=False).head(k)

    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({name: [] for name in out_cols})
        if q.empty or c.empty:
            return none
        Q, C = (np.array(side["_vec"].tolist(), dtype=np.float64) for side in (q, c))
        q_unit, c_unit = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (Q, C))
        q_cols, c_cols = ({name: side[name].to_numpy() for name in side.columns if name != "_vec"} for side in (q, c))
        # candidates to score at once, and the cell they lie in
        if "_cell" in c_cols:
            slices = [(part, cell) for cell, rows in c.groupby("_cell").indices.items() for part in _slices(rows)]
        else:
            slices = [(part, None) for part in _slices(np.arange(len(c)))]
        out = []
        for asking in _slices(np.arange(len(q))):
            if "_cells" in q_cols:
                visits = np.unpackbits(np.array([np.frombuffer(b, np.uint8) for b in q_cols["_cells"][asking]]), axis=1)
            # a score that each query has reached k times, from its first slice with so many candidates
            reached = np.full(len(asking), -np.inf)
            hits, n_hits = [], 0
            for ci, cell in slices:
                at = np.arange(len(asking)) if cell is None else np.flatnonzero(visits[:, cell])
                if not len(at):
                    continue
                qi = asking[at]
                S = q_unit[qi] @ c_unit[ci].T
                if self_pair is not None:
                    S[q_cols[self_pair[0]][qi][:, None] == c_cols[self_pair[1]][ci][None, :]] = -np.inf
                new = np.isneginf(reached[at])
                if k <= len(ci) and new.any():
                    reached[at[new]] = -np.partition(-S[new], k - 1, axis=1)[:, k - 1]
                # keeps every candidate tied at the boundary
                a, b = np.nonzero(S >= reached[at][:, None] - ROUNDING)
                finite = np.isfinite(S[a, b])
                a, b = qi[a[finite]], ci[b[finite]]
                found = {qkey: q_cols[qkey][a], "score": _pair_scores(Q, C, a, b)}
                hits.append(pd.DataFrame(found | {name: c_cols[name][b] for name in [*ckeys, *payload]}))
                n_hits += len(a)
                if n_hits > HITS:
                    hits = [best(hits)]
                    n_hits = len(hits[0])
            if hits:
                out.append(best(hits))
        return pd.concat(out)[list(out_cols)] if out else none

    return run


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_key: str,
    candidate_keys: list[str],
    query_vec: str = "embedding",
    candidate_vec: str = "embedding",
    group: tuple[Column, Column] | None = None,
    exclude_same: tuple[str, str] | None = None,
    block_rows: int = BLOCK_ROWS,
    payload: list[str] = (),
    cells: tuple[str, str] | None = None,
) -> DataFrame:
    """Top ``k`` candidates per query: ``query_key, rank, *candidate_keys, score, *payload``.

    ``group`` gives a (query, candidate) pair of columns that must be equal for a candidate to be
    considered; a NULL group matches nothing. ``exclude_same`` names a (query, candidate) column pair
    whose equal values are not a match (a vector is not its own neighbour). ``payload`` names
    candidate columns carried to the output, so callers need no join back to the candidates.
    ``cells`` names a query column of bits (binary) and a candidate column with a bit's number: only candidates whose bit is set
    are considered, and a query is still copied once for each block, not for each of its cells.
    """
    qg, cg = group if group is not None else (F.lit(0), F.lit(0))
    q_cells, c_cells = ([F.col(cells[0]).alias("_cells")], [F.col(cells[1]).alias("_cell")]) if cells else ([], [])
    q_extra = [exclude_same[0]] if exclude_same and exclude_same[0] != query_key else []
    c_extra = [exclude_same[1]] if exclude_same and exclude_same[1] not in candidate_keys else []
    q = queries.where(usable(F.col(query_vec))).select(
        query_key, *q_extra, *q_cells, qg.alias("_group"), F.col(query_vec).cast("array<double>").alias("_vec")
    ).where(F.col("_group").isNotNull())
    c = candidates.where(usable(F.col(candidate_vec))).select(
        *candidate_keys, *payload, *c_extra, *c_cells, cg.alias("_group"), F.col(candidate_vec).cast("array<double>").alias("_vec")
    ).where(F.col("_group").isNotNull())

    nb = broadcast_if_small(_blocks(q, c, block_rows))
    qb = q.join(nb, "_group").select(
        "*",
        F.pmod(F.xxhash64(F.col(query_key)), F.col("_nqb")).cast("int").alias("_qb"),
        F.explode(F.sequence(F.lit(0), F.col("_ncb") - 1)).alias("_cb"),
    ).drop("_nqb", "_ncb")
    cb = c.join(nb, "_group").select(
        "*",
        F.pmod(F.xxhash64(*[F.col(x) for x in candidate_keys]), F.col("_ncb")).cast("int").alias("_cb"),
        F.explode(F.sequence(F.lit(0), F.col("_nqb") - 1)).alias("_qb"),
    ).drop("_nqb", "_ncb")

    key_types = {f.name: f.dataType for f in candidates.schema.fields}
    qtype = queries.schema[query_key].dataType
    out_schema = T.StructType(
        [T.StructField(query_key, qtype), T.StructField("score", T.DoubleType())]
        + [T.StructField(x, key_types[x]) for x in [*candidate_keys, *payload]]
    )
    fn = _block_topk_fn(k, query_key, candidate_keys, exclude_same, out_schema.fieldNames(), list(payload))
    partial = (
        qb.groupBy("_group", "_qb", "_cb")
        .cogroup(cb.groupBy("_group", "_qb", "_cb"))
        .applyInPandas(fn, out_schema)
    )
    order = [F.col("score").desc(), *[F.col(x).asc() for x in candidate_keys]]
    w = Window.partitionBy(query_key).orderBy(*order)
    return (
        partial.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select(query_key, "rank", *candidate_keys, "score", *payload)
    )
