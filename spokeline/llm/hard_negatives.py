"""Hard negatives for contrastive training: rows of other labels that score close below an anchor's positives.

Anchors and rows meet in cells, each of one block of anchors and one part of the rows. A task holds a cell's anchors as a matrix and lets
its rows stream past. A first pass finds each anchor's positives. Since their scores bound the windows that negatives may lie
in, a second pass lets only a cell's best rows of each window leave its task. These scored pairs are shuffled by anchor and sorted
by (anchor, descending score, id), so one read in order opens a window at each positive and hands out the negatives that follow;
an anchor's pairs are never held together.

Scores are inner products of whole numbers, exact while they stay below 2**53.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.components import stored
from spokeline.session import new_work_dir

#: Anchors that a task holds at once, and rows that it scores at once.
ANCHOR_BLOCK, ROW_BLOCK = 4096, 1024
#: A part holds about this many times the square root of the number of rows, so parts grow both in size and in number.
PART_ROOTS = 32

PAIRS = "anchor_id bigint, score bigint, negative boolean, id bigint"
MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A row per vector; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(mask: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, row) positions of each anchor's ``k`` best masked scores; equal scores in the order of ids."""
    masked = np.where(mask, scores, -np.inf)
    if masked.shape[1] > k:
        last = -np.partition(-masked, k - 1, axis=1)[:, k - 1 : k]
        mask = mask & (masked >= last)
    a, r = np.nonzero(mask)
    order = np.lexsort((ids[r], -scores[a, r], a))
    return _first(a[order], k, r[order])


def _first(groups: np.ndarray, k: int, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The first ``k`` entries of each run of equal ``groups``."""
    start = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.empty(0, int)
    place = np.arange(len(groups)) - np.repeat(start, np.diff(np.r_[start, len(groups)]))
    return tuple(c[place < k] for c in (groups, *columns))


class _Best:
    """The ``k`` best (score, id) of each anchor among the rows that have passed."""

    def __init__(self, k: int):
        self.k, self.anchor, self.score, self.id = k, np.empty(0, int), np.empty(0), np.empty(0, np.int64)

    def add(self, mask: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        a, r = _best(mask, scores, ids, self.k)
        anchor, score, id = np.r_[self.anchor, a], np.r_[self.score, scores[a, r]], np.r_[self.id, ids[r]]
        order = np.lexsort((id, -score, anchor))
        self.anchor, self.score, self.id = _first(anchor[order], self.k, score[order], id[order])


def _cells(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Table, np.ndarray, Iterator]]:
    """Each cell's anchors, their matrix, and an iterator over (ids, labels, matrix) of its rows."""
    cell, anchors = None, []

    def runs():
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in ("block", "part", "side")])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for low, high in zip(np.r_[0, cuts], np.r_[cuts, len(keys)]):
                for at in range(low, high, ROW_BLOCK):
                    yield tuple(keys[low]), batch.slice(at, min(high - at, ROW_BLOCK))

    pending = runs()
    ahead = next(pending, None)

    def take(key) -> Iterator[pa.RecordBatch]:
        nonlocal ahead
        while ahead and ahead[0] == key:
            yield ahead[1]
            ahead = next(pending, None)

    while ahead:
        cell = ahead[0][:2]
        anchors = list(take((*cell, 0)))
        rows = (
            (b.column("id").to_numpy(), b.column("label").to_numpy(), _matrix(b.column("vector"), width)) for b in take((*cell, 1))
        )
        if anchors:
            table = pa.Table.from_batches(anchors).combine_chunks()
            yield table, _matrix(table.column("vector").combine_chunks(), width), rows
        for _ in rows:  # a cell without anchors has nothing to score
            pass


def _score(batches: Iterator[pa.RecordBatch], width: int, collect: Callable) -> Iterator[pa.RecordBatch]:
    for table, matrix, rows in _cells(batches, width):
        ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        for best, negative in collect(table, ((matrix @ m.T, i, labels[:, None] == l, ids[:, None] != i) for i, l, m in rows)):
            yield pa.RecordBatch.from_arrays(
                [ids[best.anchor], best.score.astype(np.int64), np.full(len(best.id), negative), best.id],
                names=["anchor_id", "score", "negative", "id"],
            )


def _positives(k: int) -> Callable:
    def collect(anchors: pa.Table, scored: Iterator) -> Iterator:
        best = _Best(k)
        for scores, ids, same, other in scored:
            best.add(same & other, scores, ids)
        yield best, False

    return collect


def _negatives(k: int, window: tuple[int, int]) -> Callable:
    def collect(anchors: pa.Table, scored: Iterator) -> Iterator:
        positives = _matrix(anchors.column("positives").combine_chunks(), max(map(len, anchors.column("positives")), default=0))
        # a positive's window is empty below 0, and the zeros that fill up short lists only let more rows pass
        best = [_Best(k) for _ in range(positives.shape[1])]
        for scores, ids, same, other in scored:
            for b, p in zip(best, positives.T):
                inside = (window[0] * p[:, None] <= 100 * scores) & (100 * scores <= window[1] * p[:, None])
                b.add(~same & inside, scores, ids)
        yield from ((b, True) for b in best)

    return collect


def _grid(anchors: DataFrame, rows: DataFrame, blocks: int, parts: int) -> DataFrame:
    """Anchors and rows in the order of their cells, each cell's anchors first."""
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    a = anchors.select(block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(0).alias("side"), "*")
    r = rows.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), part.alias("part"), F.lit(1).alias("side"), "*")
    both = a.unionByName(r, allowMissingColumns=True)
    return both.repartition(blocks * parts, "block", "part").sortWithinPartitions("block", "part", "side")


def _mine(batches: Iterator[pa.RecordBatch], k: int, window: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Negatives of each positive, from pairs sorted by anchor and descending score.

    A positive's window lies at or below its own score, so its negatives come after it.
    """
    anchor, last, open_windows = None, None, []
    for batch in batches:
        out = []
        for a, score, negative, id in zip(*(c.to_pylist() for c in batch.columns)):
            if a != anchor:
                anchor, last, open_windows = a, None, []
            if not negative:
                open_windows.append([id, score, 0])
            elif id != last:  # a row may have been sent for several windows
                last = id
                for w in open_windows:
                    if w[2] < k and window[0] * w[1] <= 100 * score <= window[1] * w[1]:
                        w[2] += 1
                        out.append((a, w[0], w[2], id, w[1], score))
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*out) if out else [[]] * len(types)
        names = [c.split()[0] for c in MINED.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each row where ``anchors`` holds and each of its positives, the best rows of other labels inside a window.

    ``vectors`` has ``vec_id, embedding, label``. Each component x counts as floor(``scale`` * x); a score is an inner product. An
    anchor's positives are its ``positives`` best other rows of its label. Its negatives for one of them are
    the ``negatives`` best rows of other labels whose score is ``window`` percent of the positive's. Equal scores come in the
    order of ids. Fewer rows are returned where there are fewer.

    Rows without id, label or vector, and those with a null or non-finite component, take no part. Of
    repeated ids the row with the largest (label, vector) counts. A shorter vector counts as if filled up with
    zeros. Empty tables, and labels with one row, give no result. Other columns aren't read.
    """
    path = new_work_dir(vectors.sparkSession, "hard_negatives")
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    usable = vectors.where(anchors.isNotNull() & F.col("label").isNotNull() & finite)
    row = F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector"), anchors.alias("anchor"))
    usable = usable.select(F.col("vec_id").cast("bigint").alias("id"), row.alias("v"))
    rows = stored(usable.where("id is not null").groupBy("id").agg(F.max("v").alias("v")).select("id", "v.*"), f"{path}/rows")
    n, n_anchors, width = rows.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("vector"))).first()
    parts, blocks = max(1, math.ceil(math.sqrt(n) / PART_ROOTS)), max(1, math.ceil(n_anchors / ANCHOR_BLOCK))
    queries, rows, width = rows.where("anchor").drop("anchor"), rows.drop("anchor"), width or 0

    def scored(queries: DataFrame, collect: Callable, name: str) -> DataFrame:
        grid = _grid(queries, rows, blocks, parts)
        return stored(grid.mapInArrow(lambda batches: _score(batches, width, collect), PAIRS), f"{path}/{name}")

    best = scored(queries, _positives(positives), "positives")
    pair = F.struct((-F.col("score")).alias("order"), "id", "score")
    best = best.groupBy("anchor_id").agg(F.slice(F.sort_array(F.collect_list(pair)), 1, positives).alias("best"))
    best = stored(best, f"{path}/best")
    queries = queries.join(best.select(F.col("anchor_id").alias("id"), F.col("best.score").cast("array<double>").alias("positives")), "id")
    near = scored(queries, _negatives(negatives, window), "negatives")
    opened = best.select("anchor_id", F.explode("best").alias("p")).select("anchor_id", "p.score", F.lit(False).alias("negative"), "p.id")
    pairs = near.unionByName(opened).repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return pairs.mapInArrow(lambda batches: _mine(batches, negatives, window), MINED)
