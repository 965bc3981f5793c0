"""Exact duplicates: rows whose texts are identical, found by their SHA-256 digests.

A few texts can make up a large share of a corpus, and a shuffle by digest would send each of them to one task. A
frequent-items sketch (Misra-Gries counters, merged over all tasks) therefore names the digests that may be frequent. Their
true counts and kept rows are then computed exactly, and those that are frequent are broadcast, so that their copies are
decided where they lie. Only the digests that remain are shuffled, and none of them has more than one in
``FREQUENT_SHARE`` of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.llm.components import stored
from spokeline.session import new_work_dir

#: A digest is frequent above this share (1 in N) of all rows, so at most N digests are ever broadcast.
FREQUENT_SHARE = 1024
#: Counters of the sketch. It finds every digest above about 5 in this number of all rows, well below a frequent one.
COUNTERS = 8192
#: Sketches are merged in this many groups before the last merge.
SKETCH_GROUPS = 64


def frequent_candidates(keys: DataFrame) -> DataFrame:
    """(key) for the column ``key`` (bigint): all that fill more than 1 in ``FREQUENT_SHARE`` rows, and maybe others."""
    part = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("part")
    sketches = keys.groupBy(part).agg(F.expr(f"approx_top_k_accumulate(key, {COUNTERS})").alias("sketch"))
    # grouped, since no sketch at all can't be merged
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {COUNTERS})").alias("sketch"))
    return merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {COUNTERS})")).alias("top")).select("top.item").toDF("key")


def exact_duplicates(docs: DataFrame, text: Column | None = None, id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``text`` is the text to compare (the column ``text`` as it is by default; pass an expression to normalise it first) and
    ``id`` names the id column. Of the rows with one text, the one with the largest id is kept. Null counts as the empty
    text. Null ids are smaller than all others; of repeated ids with one text, one row is kept. An
    empty table gives an empty result. Other columns, whatever their names, aren't read.
    """
    path = new_work_dir(docs.sparkSession, "exact_duplicates")
    sha = F.sha2(F.coalesce(F.col("text") if text is None else text, F.lit("")), 256)
    rows = stored(
        docs.select(F.col(id).alias("doc_id"), F.unhex(sha).alias("digest")).withColumn("row", F.monotonically_increasing_id()),
        f"{path}/digests",
    )
    # ids may repeat; the row number tells their rows apart
    place = F.struct("doc_id", "row")
    key = F.xxhash64("digest").alias("key")
    total = rows.count()
    counted = (
        rows.join(F.broadcast(frequent_candidates(rows.select(key))), key == F.col("key"), "left_semi")
        .groupBy("digest")
        .agg(F.max(place).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    )
    frequent = stored(counted.where(F.col("group_size") * FREQUENT_SHARE > total), f"{path}/frequent")
    at_place = rows.join(F.broadcast(frequent), "digest")
    same_text = Window.partitionBy("digest")
    shuffled = (
        rows.join(F.broadcast(frequent), "digest", "left_anti")
        .withColumn("keep", F.max(place).over(same_text))
        .withColumn("group_size", F.count(F.lit(1)).over(same_text))
    )
    return at_place.unionByName(shuffled).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
