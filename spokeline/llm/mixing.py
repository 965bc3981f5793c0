"""Mixing sources to target weights.

The mix takes a budget of words from every source. Within a source the documents stand in a random order given
by a hash, range-partitioned into slices. Sums per slice find the slice in which the budget is reached, and running sums inside it the
document. Each document then compares its own place with that cut, so only keys and sizes are ever shuffled. A source with less text
than its target starts again from its first document, and the last pass is cut. Everything is a DataFrame
expression, and the same input gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.llm.components import stored
from spokeline.operators.joins import broadcast_if_small
from spokeline.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Words in the mix for each word of the corpus.
SHARE = 1.5
#: A source is passed over at most so many times.
PASSES = 2
#: About so many documents stand in a slice of the hash range.
SLICE_ROWS = 1 << 16


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources share ``SHARE`` of all words by weight. A source stops at ``PASSES`` times its size, and what it
    can't use goes to the others by weight. That is a common level of words per weight, up to which
    every source fills; sorted by the level at which they stop, running sums find it.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    ranked = (
        ranked.withColumn("weight", F.get(weights, ((F.col("rank") - 1) % len(WEIGHTS)).cast("int")))
        .withColumn("most", F.lit(float(PASSES)) * F.col("source_size"))
        .withColumn("stop", F.col("most") / F.col("weight"))
    )
    everything = Window.partitionBy()
    before = Window.orderBy("stop", "rank").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("stop", "rank").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if all sources that stop earlier are full and this one isn't.
    level = (
        SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    levels = ranked.withColumn("level", level)
    first = F.when(F.col("level") <= F.col("stop"), F.struct("stop", "rank"))
    common = F.min_by("level", first).over(everything)
    return levels.select(
        "source",
        "source_size",
        F.least("most", F.coalesce(common, F.col("stop")) * F.col("weight")).alias("target"),
    )


def mix_sources(docs: DataFrame, seed: int = 0, whole: bool = False) -> DataFrame:
    """``docs`` as struct ``row``, with ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` is the number of words, ``taken`` how many words of the document the mix holds, repeats counted:
    whole passes over the source, and in the last pass the part below the budget. With ``whole``, the
    document at the cut is taken when at least half of it lies below the budget. Null and empty texts have size 0
    and nothing is taken of them. Null is a source of its own, after all others. Repeated rows have one place and
    share what is taken there. An empty table gives an empty result; columns of any name
    pass through inside ``row``.
    """
    path = new_work_dir(docs.sparkSession, "mixing")
    text, key = F.col("row.text"), F.xxhash64("row.doc_id", "row.text", F.lit(seed))
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row")).select("row", F.col("row.source").alias("source"), size.alias("size"), key.alias("key"))
    sizes = stored(rows.select("source", "size", "key"), f"{path}/sizes")
    # the upper bits of the hash give the slice, about SLICE_ROWS documents each
    slice = F.shiftrightunsigned("key", 64 - max(4, (sizes.count() // SLICE_ROWS).bit_length()))
    slices = stored(sizes.groupBy("source", slice.alias("slice")).agg(F.sum("size").alias("words")), f"{path}/slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes).withColumn("last_pass", budget - F.col("passes") * F.col("source_size"))
    targets = stored(targets, f"{path}/targets")

    def reaching(parts: DataFrame, order: str, left: str) -> DataFrame:
        """Of each source's ``parts`` in their order, the one in which ``left`` words are reached, with the words before it."""
        before = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        placed = parts.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        known = targets.select(F.col("source").alias("s"), "last_pass")
        placed = placed.join(known, F.col("source").eqNullSafe(F.col("s"))).withColumn("rest", F.expr(left) - F.col("before"))
        return placed.where("0 <= rest and rest < words")

    cut = reaching(slices, "slice", "last_pass").select(F.col("source").alias("s"), F.col("slice").alias("cut_slice"), F.col("rest").alias("left"))
    cut = stored(cut, f"{path}/cut_slices")
    inside = sizes.join(broadcast_if_small(cut), F.col("source").eqNullSafe(F.col("s")) & (slice == F.col("cut_slice")))
    inside = inside.groupBy("source", "key", "cut_slice", "left").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("copies"))
    cuts = reaching(inside, "key", "left").select("source", "cut_slice", F.col("key").alias("cut_key"), F.floor(F.col("rest") / F.col("copies")).alias("rest"))
    cuts = targets.join(cuts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
    cuts = stored(cuts.drop("s", "last_pass").withColumnRenamed("source", "s"), f"{path}/cuts")

    # without a cut, which only an empty source lacks, nothing is taken
    place, cut_place = F.struct(slice, "key"), F.struct("cut_slice", "cut_key")
    part = F.when(place < cut_place, F.col("size")).when(place == cut_place, F.col("rest")).otherwise(0)
    if whole:
        part = F.when(2 * part >= F.col("size"), F.col("size")).otherwise(0)
    return rows.join(broadcast_if_small(cuts), F.col("source").eqNullSafe(F.col("s"))).select(
        "row", "size", "source_size", "target", (F.col("passes") * F.col("size") + part).cast("long").alias("taken")
    )
