"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has a codebook of its own, and the product of both is a grid of cells. A vector is stored in the
cell of its two nearest codewords. Its near duplicates lie within a known distance, so the search visits
every cell whose border is no farther away; a duplicate beyond it is impossible, whatever the direction in which
the two differ. All vectors of visited cells are then compared exactly, so no link is lost.

Equal vectors are searched once. Cells are compared in blocks of bounded size, and a block gives each vector one row: how
many links it has there and the smallest vector of its group, never the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.components import connected_components, stored
from spokeline.session import new_work_dir

COSINE = 0.95
#: Added to the search distance for the rounding of border distances.
ROUNDING = 1e-6
#: Vectors that the codebooks are trained on, at most.
TRAINING_ROWS = 20_000
#: Vectors for each cell that the size of the codebooks aims at, and the most codewords of a half.
CELL_VECTORS, MOST_CODEWORDS = 1000, 64
#: Vectors of each side of a block.
BLOCK = 2048


def train_codebook(points: np.ndarray, size: int, rounds: int = 15) -> np.ndarray:
    """``size`` centres of ``points`` by k-means; fewer when there are fewer distinct points."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(7).permutation(len(centres))[:size]]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        count = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, points)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    out = (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)
    return np.maximum(out, 0)


def border_distances(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, and its squared distance to the border of every centre's cell."""
    far = _distances(points, centres)
    own = far.argmin(axis=1)
    apart = np.sqrt(_distances(centres, centres))[own]
    border = (far - far.min(axis=1, keepdims=True)) / (2 * np.maximum(apart, 1e-12))
    border[np.arange(len(points)), own] = 0
    return own, border**2


def _matrix(vectors: pa.Array) -> np.ndarray:
    width = len(vectors[0]) if len(vectors) else 0
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), width)


def _visits(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], reach: float) -> Iterator[pa.RecordBatch]:
    """Each vector's own cell, and the cells after it that its near duplicates may lie in."""
    for batch in batches:
        for low in range(0, len(batch), BLOCK):
            part = batch.slice(low, BLOCK)
            x = _matrix(part.column(2))
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            half = x.shape[1] // 2
            (own_a, far_a), (own_b, far_b) = (border_distances(p, b) for p, b in zip((x[:, :half], x[:, half:]), books))
            own = own_a * len(books[1]) + own_b
            far = (far_a[:, :, None] + far_b[:, None, :]).reshape(len(x), -1)
            # Both ends of a link see each other: only the one in the lower cell looks.
            row, cell = np.nonzero((far <= reach**2) & (np.arange(far.shape[1]) > own[:, None]))
            row, cell = np.r_[np.arange(len(x)), row], np.r_[own, cell]
            visitor = np.arange(len(row)) >= len(x)
            taken = part.take(pa.array(row))
            yield pa.record_batch(
                [pa.array(cell.astype(np.int32)), pa.array(visitor), *taken.columns],
                names=["cell", "visitor", "vec_id", "copies", "vector"],
            )


def _link_block(table: pa.Table, cosine: float) -> pa.Table:
    """Links of a block: each linked vector once, with its number of links and the least vector it connects to."""
    table = table.combine_chunks()
    vectors = _matrix(table["vector"].combine_chunks())
    ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
    side = table["side"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    if not len(left) or not len(right):
        left = right = np.zeros(0, np.int64)
    one, two = [], []
    for low in range(0, len(left), 256):
        part = left[low : low + 256]
        near = vectors[part] @ vectors[right].T >= cosine * norms[part][:, None] * norms[right]
        # In a block with itself every vector is on both sides.
        near &= (side[part][:, None] != 2) | (part[:, None] < right)
        a, b = np.nonzero(near)
        one.append(part[a])
        two.append(right[b])
    one, two = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (one, two))
    links = np.bincount(one, copies[two], minlength=len(ids)) + np.bincount(two, copies[one], minlength=len(ids))
    least = ids.copy()
    while True:
        low = np.minimum(least[one], least[two])
        new = least.copy()
        np.minimum.at(new, one, low)
        np.minimum.at(new, two, low)
        if (new == least).all():
            break
        least = new
    linked = links > 0
    return pa.table({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "least": least[linked]})


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked when their cosine, in double precision, reaches ``cosine``. ``component_id`` is the
    smallest vec_id that links lead to. Vectors that are null, empty or zero or hold null or non-finite values
    have no links. Vectors of different lengths are compared as if the shorter ended in zeros. Rows that repeat a vector
    are linked with each other. An empty table gives an empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    path = new_work_dir(spark, "vectors")
    value = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(sound & F.exists(value, lambda x: x != 0), F.lit(False))
    # Two independent 64-bit hashes stand for the vector's values.
    keys = [F.xxhash64(F.lit(k), "embedding").alias(f"key{k}") for k in (1, 2)]
    rows = vectors.select("vec_id", "embedding", sound.alias("sound"), *keys)
    first = (
        rows.where("sound and vec_id is not null")
        .groupBy("key1", "key2")
        .agg(F.min(F.struct("vec_id", "embedding")).alias("first"), F.count(F.lit(1)).alias("copies"))
    )
    first = stored(first.select("key1", "key2", "first.vec_id", "copies", "first.embedding"), f"{path}/distinct")
    total, width = first.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not total:
        alone = F.col("vec_id")
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone.alias("component_id"), F.lit(True).alias("kept"))
    full = F.when(F.size("embedding") == width, F.col("embedding")).otherwise(
        F.concat("embedding", F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), width - F.size("embedding"))))
    )
    full = first.select("vec_id", "copies", full.cast("array<double>").alias("vector"))

    sample = full.orderBy(F.xxhash64("vec_id")).limit(TRAINING_ROWS).toPandas()
    points = np.stack(sample["vector"].to_numpy())
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    size = int(np.clip(round((total / CELL_VECTORS) ** 0.5), 1, MOST_CODEWORDS))
    books = [train_codebook(p, size) for p in (points[:, : width // 2], points[:, width // 2 :])]
    # The distance of two unit vectors at the threshold.
    reach = (2 - 2 * cosine) ** 0.5 + ROUNDING

    # Codebooks and cells are so few that every task and the driver can hold them.
    visits = stored(
        full.mapInArrow(
            lambda batches: _visits(batches, books, reach),
            "cell int, visitor boolean, vec_id long, copies long, vector array<double>",
        ).withColumn("vector", F.col("vector").cast("array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>")),
        f"{path}/visits",
    )
    sizes = visits.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("visitor")) / BLOCK).cast("int").alias("own"),
        F.ceil(F.count_if("visitor") / BLOCK).cast("int").alias("others"),
    )
    # Blocks of a cell's own vectors meet each other and every block of visitors.
    placed = visits.join(F.broadcast(sizes), "cell").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.when(F.col("visitor"), F.col("others")).otherwise(F.col("own"))).cast("int")
    )
    columns = ("cell", "vec_id", "copies", "vector")
    own, others = placed.where("not visitor"), placed.where("visitor and own > 0")
    among = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("own") - 1))).select(
        *columns,
        F.least("block", "other").alias("a"),
        F.greatest("block", "other").alias("b"),
        F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side"),
    )
    stay = own.where("others > 0").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    stay = stay.select(*columns, F.col("block").alias("a"), (-1 - F.col("other")).alias("b"), F.lit(0).alias("side"))
    come = others.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("own") - 1)))
    come = come.select(*columns, F.col("other").alias("a"), (-1 - F.col("block")).alias("b"), F.lit(1).alias("side"))
    blocks = among.unionByName(stay).unionByName(come).groupBy("cell", "a", "b")
    linked = blocks.applyInArrow(lambda table: _link_block(table, cosine), "vec_id long, links long, least long")
    linked = stored(linked, f"{path}/links")

    groups = connected_components(linked.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    counts = linked.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = first.select("key1", "key2", "vec_id", "copies").join(counts, "vec_id", "left")
    found = found.join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "key1",
        "key2",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.lit(True).alias("sound"),
    )
    out = rows.select("vec_id", "sound", "key1", "key2").join(found, ["key1", "key2", "sound"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
