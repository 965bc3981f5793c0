"""Near-duplicate documents: weighted MinHash signatures, banding, and exact multiset verification.

A document is the multiset of its five-word windows. Two documents are linked when the weighted
Jaccard similarity of their multisets (sum of minima over sum of maxima) reaches the threshold, and a
class is a connected group of links.

Signatures follow BagMinHash: every window owns a Poisson process of points (time, component, weight
position) over discretised weights, arranged as dyadic weight intervals [0, 1), [1, 2), [2, 4), ... A
document sees the points below its own count of the window, and component ``j`` of the signature is
the earliest point it sees there. Two documents agree on a component with probability equal to their
weighted Jaccard similarity. Points come in order of time, so a window is done once its next
point is later than everything the signature still needs.

Candidates share a band of components. Exact copies are collapsed first. Within a band bucket each
document is compared with centres of the bucket, not with every other member. Members that stay
in different classes after that are compared inside their block, which gives one link for each two classes that it joins.

The larger a corpus is, the more unlike texts share a bucket by chance. So an outline, a small part of the signature, travels
first, then the whole signature of texts whose outlines agree. Only texts whose signatures agree too are read again and moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.components import connected_components, stored
from spokeline.llm.text_words import find_words, mix, row_slices, shingles
from spokeline.operators.joins import broadcast_if_small
from spokeline.session import new_work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5
# Members of one block of a bucket. A task holds two blocks at once, with about 8 bytes for each word.
BLOCK_MEMBERS = 1024
# Points of the signature processes that are drawn at once.
DRAWN = 1 << 15
# Standard errors by which a signature may underrate a pair before the texts are not compared.
SLACK = 4.0
# Components of a signature. The bands use the first of them; all serve the estimate.
COMPONENTS = 1024
# Components of an outline, the last of the signature, and the standard errors by which it may underrate a pair.
OUTLINE = 128
OUTLINE_SLACK = 5.0

_SEED = np.uint64(0x9E3779B97F4A7C15)


def _counted(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs with their counts."""
    key = mix(value + mix(row.astype(np.uint64) + _SEED))
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else order
    return row[order[first]], value[order[first]], np.diff(np.r_[first, len(key)])


def _uniform(x: np.ndarray) -> np.ndarray:
    """Uniform numbers in (0, 1] from the upper bits of hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


def bag_signatures(row: np.ndarray, value: np.ndarray, rows: int, size: int) -> np.ndarray:
    """Weighted MinHash signatures, (rows, size) 64-bit point identities; rows without values are zero."""
    row, value, count = _counted(row, value)
    best = np.full((rows, size), np.inf)
    mark = np.zeros((rows, size), np.uint64)
    # One process for each dyadic weight interval that the count reaches.
    depth = np.ceil(np.log2(count)).astype(np.int64) + 1
    each = np.repeat(np.arange(len(row)), depth)
    level = np.arange(len(each)) - np.repeat(np.cumsum(depth) - depth, depth)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1.0, 2.0 ** (level - 1))
    row, seen = row[each], count[each].astype(np.float64)
    seed = mix(value[each] + (level + 1).astype(np.uint64) * _SEED)
    time, done = np.zeros(len(row)), 0
    while len(row):
        # The fewer processes are left, the more points of each are drawn at once.
        points = int(np.clip(DRAWN // len(row), 1, 256))
        state = mix(seed[:, None] + np.arange(done + 1, done + points + 1, dtype=np.uint64) * _SEED)
        gaps = np.log(_uniform(state)) / -width[:, None]
        gaps[:, 0] += time
        times = np.cumsum(gaps, axis=1)
        other = mix(state ^ _SEED)
        slot = ((other >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        spot = low[:, None] + width[:, None] * ((other & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32)
        cell = row[:, None] * size + slot.astype(np.int64)
        hit = np.flatnonzero((spot < seen[:, None]) & (times < best.reshape(-1)[cell]))
        # The earliest of several new points in one cell is written last.
        hit = hit[np.argsort(-times.reshape(-1)[hit], kind="stable")]
        best.reshape(-1)[cell.reshape(-1)[hit]] = times.reshape(-1)[hit]
        mark.reshape(-1)[cell.reshape(-1)[hit]] = state.reshape(-1)[hit]
        time, done = times[:, -1], done + points
        alive = time < best.max(axis=1)[row]
        row, seen, seed, time = row[alive], seen[alive], seed[alive], time[alive]
        low, width = low[alive], width[alive]
    return mark


def _band_keys(marks: np.ndarray, bands: int) -> np.ndarray:
    marks = marks.reshape(len(marks), bands, -1)
    out = np.tile(np.arange(bands, dtype=np.uint64), (len(marks), 1))
    for k in range(marks.shape[2]):
        out = mix((out ^ marks[:, :, k]) + _SEED)
    return out.view(np.int64)


def _sign(
    batches: Iterator[pa.RecordBatch], bands: int, band_rows: int, words: int, components: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *others, texts = batch.columns
        for low, high in row_slices(texts):
            part = texts.slice(low, high - low)
            row, value = shingles(find_words(part), len(part), words)
            marks = bag_signatures(row, value, len(part), components)
            keys = _band_keys(marks[:, : bands * band_rows], bands)
            filled = np.bincount(row, minlength=len(part)) > 0
            ends = np.r_[0, np.cumsum(filled * bands)].astype(np.int32)
            yield pa.record_batch(
                [
                    *[c.slice(low, high - low) for c in others],
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled].reshape(-1))),
                    pa.array([m.tobytes() for m in marks.astype(np.uint8)], pa.binary()),
                    pa.array([m.tobytes() for m in marks[:, -OUTLINE:].astype(np.uint8)], pa.binary()),
                ],
                names=["row", "doc", "id", "digest", "bands", "sketch", "outline"],
            )


def _least_share(similarity: float, components: int, slack: float) -> float:
    """The share of equal components below which a pair of this similarity hardly ever falls."""
    return similarity - slack * (similarity * (1 - similarity) / components) ** 0.5


def _outlines(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Outlines as an array with a row for each."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8).reshape(len(values), len(values[0]) if values else 0)


def _alike(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, outline_a, outline_b) whose outlines agree in a share ``least``."""
    for batch in batches:
        if len(batch):
            same = _outlines(batch.column(2)) == _outlines(batch.column(3))
            yield batch.select(["a", "b"]).filter(pa.array(same.mean(axis=1) >= least))


def _runs(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The first row of each run of rows with equal (bucket, low, high)."""
    runs = np.column_stack([rows.column(c).to_numpy() for c in ("bucket", "low", "high")])
    return np.flatnonzero(np.r_[True, (runs[1:] != runs[:-1]).any(axis=1)])


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted batches as tables that end where a run of equal (bucket, low, high) ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if len(batch):
            rows = pa.Table.from_batches([*held, batch])
            last = int(_runs(rows)[-1])
            if last:
                yield rows.slice(0, last)
            held = rows.slice(last).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _with_partners(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Keep the members of each group whose marks agree in a share ``least`` with those of a member of another class.

    A group is a run of equal (bucket, low, high); if it holds two blocks, partners are of different blocks. Where the
    rows have their ``bands``, two members are partners only in the bucket of their first common band.
    """
    for rows in _whole_runs(batches):
        first = _runs(rows)
        size = np.diff(np.r_[first, len(rows)])
        end = np.repeat(first + size, size)
        low, high, classes, block = (rows.column(c).to_numpy() for c in ("low", "high", "class", "block"))
        marks = _outlines(rows.column("marks"))
        banded = "bands" in rows.column_names
        if banded:
            bucket, keys = rows.column("bucket").to_numpy(), pc.list_flatten(rows.column("bands")).to_numpy().reshape(len(rows), -1)
        found = np.zeros(len(rows), bool)
        # all groups at once: every member with the next one, then with the one after that
        at, step = np.arange(len(rows)), 1
        while len(at := at[at + step < end[at]]):
            apart = (classes[at] != classes[at + step]) & ((low[at] == high[at]) | (block[at] != block[at + step]))
            a = at[apart]
            if banded:
                a = a[keys[a, (keys[a] == keys[a + step]).argmax(axis=1)] == bucket[a]]
            a = a[(marks[a] == marks[a + step]).mean(axis=1) >= least]
            found[a] = found[a + step] = True
            step += 1
        yield from rows.select(["bucket", "low", "high", "id", "class", "block"]).filter(pa.array(found)).to_batches()


def _window_counts(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """(id, windows, counts): each text's distinct word windows in ascending order, and how often they occur."""
    for batch in batches:
        ids, texts = batch.columns
        for low, high in row_slices(texts):
            part = texts.slice(low, high - low)
            row, value, count = _counted(*shingles(find_words(part), len(part), words))
            order = np.lexsort((value, row))
            cuts = np.searchsorted(row[order], np.arange(1, len(part)))
            columns = [[x.tobytes() for x in np.split(c[order], cuts)] for c in (value, count.astype(np.int32))]
            yield pa.record_batch([ids.slice(low, high - low), *(pa.array(c, pa.binary()) for c in columns)], names=["id", "windows", "counts"])


def _join_classes(group: pa.Table, least: float, similarity: float) -> Iterator[tuple[int, int]]:
    """Links (a, b) that join the classes of a group's members, one for each join.

    Members in different classes whose sketches agree in a share ``least`` are compared by all their word windows. A group holds one
    or two blocks of a bucket; with two, only members of different blocks are compared. Of the buckets that a pair
    shares, only that of its first common band compares it.
    """
    ids, block = group.column("id").to_numpy(), group.column("block").to_numpy()
    bucket = group.column("bucket")[0].as_py()
    marks = np.stack([np.frombuffer(m, np.uint8) for m in group.column("sketch").to_pylist()])
    keys = np.stack([np.array(k, np.int64) for k in group.column("bands").to_pylist()])
    windows = [np.frombuffer(w, np.uint64) for w in group.column("windows").to_pylist()]
    counts = [np.frombuffer(c, np.int32) for c in group.column("counts").to_pylist()]
    total = np.array([c.sum() for c in counts])
    classes = np.unique(group.column("class").to_numpy(), return_inverse=True)[1]
    largest = np.bincount(classes).argmax()
    crossing = block.min() != block.max()
    # two members of the largest class are never compared, so the others look for partners
    for k in np.flatnonzero(classes != largest):
        near = classes != classes[k]
        if crossing:
            near &= block != block[k]
        near = np.flatnonzero(near)
        near = near[np.minimum(total[near], total[k]) >= similarity * np.maximum(total[near], total[k]) - 1e-9]
        near = near[np.count_nonzero(marks[near] == marks[k], axis=1) >= least * marks.shape[1]]
        near = near[keys[near, (keys[near] == keys[k]).argmax(axis=1)] == bucket]
        for j in near:
            if classes[j] == classes[k]:
                continue
            at = np.searchsorted(windows[k], windows[j])
            at[at == len(windows[k])] = 0
            same = windows[k][at] == windows[j]
            shared = np.minimum(counts[k][at], counts[j])[same].sum()
            if shared >= similarity * (total[k] + total[j] - shared) - 1e-9:
                classes[classes == classes[j]] = classes[k]
                yield int(ids[k]), int(ids[j])


def _group_links(batches: Iterator[pa.RecordBatch], least: float, similarity: float) -> Iterator[pa.RecordBatch]:
    """The links of each run of rows with equal (bucket, low, high)."""
    key, held = None, []

    def links(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = list(_join_classes(pa.Table.from_batches(held), least, similarity)) if held else []
        return pa.record_batch([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    for batch in batches:
        runs = np.column_stack([batch.column(c).to_numpy() for c in ("bucket", "low", "high")])
        cuts = np.flatnonzero((runs[1:] != runs[:-1]).any(axis=1)) + 1
        for low, high in zip(np.r_[0, cuts], np.r_[cuts, len(runs)]):
            if tuple(runs[low]) != key:
                yield links(held)
                key, held = tuple(runs[low]), []
            held.append(batch.slice(low, high - low))
    yield links(held)


def _similar(batches: Iterator[pa.RecordBatch], similarity: float, words: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, text_a, text_b) whose multisets of word windows are similar enough."""
    for batch in batches:
        text_a, text_b = batch.column(2), batch.column(3)
        keep = np.zeros(len(batch), bool)
        both = pc.binary_join_element_wise(text_a.fill_null(""), text_b.fill_null(""), "")
        for low, high in row_slices(both):
            n = high - low
            row_a, value_a = shingles(find_words(text_a.slice(low, n)), n, words)
            total = np.bincount(row_a, minlength=n).astype(np.int64)
            row_a, value_a, count_a = _counted(row_a, value_a)
            row_b, value_b = shingles(find_words(text_b.slice(low, n)), n, words)
            total += np.bincount(row_b, minlength=n)
            row_b, value_b, count_b = _counted(row_b, value_b)
            key = np.r_[mix(value_a + mix(row_a.astype(np.uint64))), mix(value_b + mix(row_b.astype(np.uint64)))]
            row, count = np.r_[row_a, row_b], np.r_[count_a, count_b]
            order = np.argsort(key)
            same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
            left, right = order[same], order[same + 1]
            shared = np.bincount(row[left], np.minimum(count[left], count[right]), minlength=n)
            keep[low:high] = (total > 0) & (shared >= similarity * (total - shared) - 1e-9)
        keep = pa.array(keep)
        yield pa.record_batch([batch.column(0).filter(keep), batch.column(1).filter(keep)], names=["a", "b"])


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    components: int = COMPONENTS,
) -> DataFrame:
    """(id, text_md5, class_id, kept) for every row of ``docs``; ``kept`` marks one
    row of each class.

    ``class_id`` is the smallest id of the class. Ids are whole numbers. Texts that are equal are one
    class whatever their length. A text of one to four words is one window, so it is linked only to texts
    of the same words. A null text is an empty one; texts without words are not near duplicates of anything
    but their exact copies. Texts are linked whatever their ids: null and repeated ids change no class, and a
    class without any id has a null ``class_id``. The kept row has the smallest id. An empty table gives an
    empty result; other columns are ignored.

    With 25 bands of 5 components a pair at similarity 0.8 shares a band with probability 0.99995.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "near_duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    digest = F.md5(F.coalesce("text", F.lit("")))
    # Stands for a text together with its document's id. A distinct text is linked under that of its first row.
    key = F.xxhash64(F.col("doc").isNull(), "doc", digest)
    texts = texts.select("doc", key.alias("id"), digest.alias("digest"), "text")
    signed = stored(
        texts.select(F.monotonically_increasing_id().alias("row"), "*").mapInArrow(
            lambda batches: _sign(batches, bands, band_rows, shingle_words, components),
            "row long, doc long, id long, digest string, bands array<long>, sketch binary, outline binary",
        ),
        f"{path}/signatures",
    )
    first = F.min(F.struct(F.col("doc").isNull().alias("no_doc"), "doc", "row", "id"))
    copies = stored(signed.groupBy("digest").agg(first.alias("first")).select("digest", "first.*"), f"{path}/copies")
    distinct = signed.join(copies.select("row"), "row", "left_semi").select("id", "bands", "outline")
    distinct = stored(distinct, f"{path}/distinct")

    # Rows that repeat both id and text have one key; their text is compared once.
    repeated = signed.groupBy("id").count().where("count > 1").select("id")
    repeated = stored(repeated.join(copies, "id", "left_semi"), f"{path}/repeated")
    texts = texts.select("id", "text")
    if not repeated.isEmpty():
        again = texts.join(repeated, "id", "left_semi").dropDuplicates(["id"])
        texts = texts.join(repeated, "id", "left_anti").unionByName(again)

    members = (
        distinct.select("id", F.posexplode("bands").alias("band", "bucket"))
        # A fixed pattern of bits for each band gives every band its own order of ids, so that a document
        # meets several centres.
        .withColumn("place", F.col("id").bitwiseXOR(F.xxhash64("band")))
        .select("bucket", "id", "place", "band")
    )
    centres = (
        members.groupBy("bucket", "band")
        .agg(F.min("place").alias("centre"), F.max("place").alias("last"))
        .where("centre != last")
    )
    shared = stored(
        members.join(centres, ["bucket", "band"]).select(
            "bucket", "id", F.col("centre").bitwiseXOR(F.xxhash64("band")).alias("centre")
        ),
        f"{path}/buckets",
    )

    def outlines(ids: DataFrame) -> DataFrame:
        return distinct.select("id", "outline").join(broadcast_if_small(ids.distinct()), "id", "left_semi")

    least_outline = _least_share(similarity, min(OUTLINE, components), OUTLINE_SLACK)

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = stored(pairs, f"{path}/{name}-candidates")
        near = outlines(pairs.select(F.explode(F.array("a", "b")).alias("id")))
        outline_a, outline_b = (near.select(F.col("id").alias(c), F.col("outline").alias(f"outline_{c}")) for c in "ab")
        pairs = pairs.join(outline_a, "a").join(outline_b, "b").select("a", "b", "outline_a", "outline_b")
        pairs = stored(pairs.mapInArrow(lambda batches: _alike(batches, least_outline), "a long, b long"), f"{path}/{name}-pairs")
        compared = texts.join(
            broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()), "id", "left_semi"
        )
        side_a = compared.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        side_b = compared.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        both = pairs.join(side_a, "a").join(side_b, "b").select("a", "b", "text_a", "text_b")
        return stored(
            both.mapInArrow(lambda batches: _similar(batches, similarity, shingle_words), "a long, b long"),
            f"{path}/{name}-links",
        )

    # First the centre that comes first among a document's buckets: one comparison for each document.
    nearest = shared.groupBy("id").agg(F.min("centre").alias("centre")).where("id != centre")
    links = verified(nearest.select(F.col("id").alias("a"), F.col("centre").alias("b")), "first")
    found = connected_components(links)

    def in_classes(found: DataFrame) -> DataFrame:
        return shared.join(found, "id", "left").withColumn("class", F.coalesce("component", "id")).drop("component")

    # Then every bucket's own centre, where the two are still in different classes.
    centre_class = found.select(F.col("id").alias("centre"), F.col("component").alias("centre_class"))
    apart = (
        in_classes(found)
        .where("id != centre")
        .join(centre_class, "centre", "left")
        .where("class != coalesce(centre_class, centre)")
    )
    links = links.unionByName(verified(apart.select(F.col("id").alias("a"), F.col("centre").alias("b")), "centre"))
    found = connected_components(links)

    # Last, all members of a bucket that are still in different classes.
    left = in_classes(found)
    mixed = left.groupBy("bucket").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.count(F.lit(1)).alias("members")
    ).where("low != high")
    blocks = mixed.select("bucket", F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    left = stored(left.select("bucket", "id", "class").join(blocks, "bucket"), f"{path}/mixed")
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    groups = left.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "class", "block"
    )
    least = _least_share(similarity, components, SLACK)

    def grouped(members: DataFrame) -> DataFrame:
        return members.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")

    def partners(marked: DataFrame, least: float, name: str) -> DataFrame:
        member = "bucket long, low int, high int, id long, class long, block int"
        return stored(grouped(marked).mapInArrow(lambda batches: _with_partners(batches, least), member), f"{path}/{name}")

    def sketches(ids: DataFrame) -> DataFrame:
        found = signed.select("row", "id", "sketch", "bands").join(ids, "id", "left_semi")
        return found.join(copies.select("row"), "row", "left_semi").drop("row")

    # Outlines first, then whole sketches, then word windows: each is larger, and fewer members need it.
    groups = partners(groups.join(outlines(left.select("id")).withColumnRenamed("outline", "marks"), "id"), least_outline, "partners")
    ids = broadcast_if_small(groups.select("id").distinct())
    groups = partners(groups.join(sketches(ids).withColumnRenamed("sketch", "marks"), "id"), least, "close-partners")
    ids = broadcast_if_small(groups.select("id").distinct())
    counted = "id long, windows binary, counts binary"
    compared = texts.join(ids, "id", "left_semi").mapInArrow(lambda batches: _window_counts(batches, shingle_words), counted)
    counted = stored(compared, f"{path}/windows")
    groups = grouped(groups.join(sketches(ids), "id").join(counted, "id"))
    rest = groups.mapInArrow(lambda batches: _group_links(batches, least, similarity), "a long, b long")
    links = links.unionByName(stored(rest, f"{path}/rest-links"))
    found = connected_components(links)

    classed = copies.join(found, "id", "left").withColumn("class", F.coalesce("component", "id"))
    classed = stored(classed.select("digest", "class", "no_doc", "doc", "row"), f"{path}/classes")
    kept = classed.groupBy("class").agg(F.min(F.struct("no_doc", "doc", "digest", "row")).alias("kept"))
    classes = classed.select("digest", "class").join(kept, "class")
    classes = classes.select("digest", F.col("kept.doc").alias("class_id"), F.col("kept.row").alias("kept_row"))
    return signed.join(classes, "digest").select(
        F.col("doc").alias(id_column),
        F.col("digest").alias("text_md5"),
        "class_id",
        (F.col("row") == F.col("kept_row")).alias("kept"),
    )
