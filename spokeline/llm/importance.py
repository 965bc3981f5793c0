"""Quality selection by importance resampling.

Two generative models over hashed word pairs and single words are compared: one of the target text (documents
labelled good) and one of the raw corpus (every document). The logarithm of their ratio is a document's importance
weight, and a sample without replacement in proportion to the weights is the top k of weight plus
Gumbel noise. The text is read as runs of letters and digits and runs of punctuation; a word
equal to the one before it is read as a repeat mark, so that any stuttering text looks alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.components import stored
from spokeline.llm.text_words import SPACE, find_runs, hash_runs, mix, row_slices, text_buffers
from spokeline.session import new_work_dir

#: Buckets of the hashed n-gram models.
BUCKETS = 1 << 14
#: Labelled documents that the target model is fitted on, at most.
LABELLED_ROWS = 100_000
#: One labelled good document of so many is held out of the target model and serves to set the sample size.
HELD_OUT = 5
#: Steps in which weights are counted, for each unit of their inverse hyperbolic sine.
STEPS = 100
#: Scale of the Gumbel noise against the log weights; 1 is plain proportional sampling.
TEMPERATURE = 0.02

_KINDS = np.full(256, 2, np.int8)
_KINDS[128:] = 1
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
_KINDS[SPACE] = 0
_SEED = np.uint64(0xD6E8FEB86659FD93)


def gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and model bucket of every single token and every pair of neighbours."""
    data, bounds = text_buffers(texts)
    start, end = find_runs(_KINDS[data], bounds)
    row = np.searchsorted(bounds, start, side="right") - 1
    token = hash_runs(data, start, end)
    pair = mix((token[:-1] ^ _SEED) * _SEED + token[1:])
    pair[token[:-1] == token[1:]] = _SEED
    inside = row[:-1] == row[1:]
    grams = np.r_[token, pair[inside]]
    return np.r_[row, row[1:][inside]], (grams % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket of the task: its grams in the target documents and in all documents."""
    target, raw = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for low, high in row_slices(batch.column(0)):
            row, bucket = gram_buckets(batch.column(0).slice(low, high - low))
            good = batch.column(1).slice(low, high - low).to_numpy(zero_copy_only=False)
            raw += np.bincount(bucket, minlength=BUCKETS)
            target += np.bincount(bucket[good[row]], minlength=BUCKETS)
    yield pa.record_batch(
        [pa.array(np.arange(BUCKETS)), pa.array(target), pa.array(raw)], names=["bucket", "target", "raw"]
    )


def _held_out(doc_id: str = "doc_id") -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(5)), F.lit(HELD_OUT)) == 0


def fit_ratio(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> np.ndarray:
    """Log ratio of the two models for each bucket.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1: good). The raw model counts
    every document; the target model at most ``labelled_rows`` good ones, chosen by a hash of their id. Without
    good documents all ratios are zero.
    """
    good = labels.where("quality = 1 and doc_id is not null").where(~_held_out()).select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows).withColumn("good", F.lit(True))
    counts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(good), "doc_id", "left")
        .select("text", F.coalesce("good", F.lit(False)).alias("good"))
        .mapInArrow(_count, "bucket long, target long, raw long")
        .groupBy("bucket")
        .agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))
        .toPandas()  # one row for each bucket
        .sort_values("bucket")
    )
    if not len(counts) or not counts["target"].sum():
        return np.zeros(BUCKETS)
    target, raw = (counts[c].to_numpy(float) + 1.0 for c in ("target", "raw"))
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def log_weight(text: Column, ratio: np.ndarray) -> Column:
    """The log importance weight of a text; 0 for null and empty ones."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for low, high in row_slices(texts):
            row, bucket = gram_buckets(texts.slice(low, high - low))
            out[low:high] = np.bincount(row, ratio[bucket], minlength=high - low)
        return pa.array(out)

    return weigh(text)


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a double column, by counting ever finer bins; no row leaves its task."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return float("inf")
    above = 0
    while low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)) if width else F.lit(0)
        counts = (
            values.where(F.col(column).between(low, high))
            .groupBy(place.alias("place"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
            .orderBy(F.desc("place"))
            .collect()  # one row for each bin
        )
        for r in counts:
            if above + r.n >= k:
                break
            above += r.n
        if (r.low, r.high) == (low, high):
            return low
        low, high = r.low, r.high
    return low


def weight_floor(weights: DataFrame) -> float:
    """The weight that best parts good documents from bad ones, for rows (log_weight, good).

    The good ones are held out of the target model, so each stands for ``HELD_OUT``. The cut lies in the middle of
    the gap with the fewest errors, and in the lowest of equals. Without bad documents it lies as far below
    the lowest good one as the median lies above it, and without good ones nothing is cut.
    """
    steps = (
        weights.groupBy(F.floor(F.asinh("log_weight") * STEPS).alias("step"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"), F.min("log_weight").alias("low"), F.max("log_weight").alias("high"))
        .toPandas()  # a few thousand rows at most
        .sort_values("step")
    )
    good, bad, low, high = (steps[c].to_numpy() for c in ("good", "bad", "low", "high"))
    if not good.sum():
        return -np.inf
    if not bad.sum():
        median = low[np.searchsorted(np.cumsum(good), good.sum() / 2)]
        return 2 * low[0] - median
    # Errors of a cut below each step: good documents under it and bad ones above.
    errors = HELD_OUT * (np.cumsum(good) - good) + bad[::-1].cumsum()[::-1]
    best = int(errors.argmin())
    return (high[best - 1] + low[best]) / 2 if best else -np.inf


def resample(docs: DataFrame, labels: DataFrame, sample_size: int | None = None) -> DataFrame:
    """``docs`` as struct ``row``, with ``log_weight``, ``sample_key`` and ``kept``.

    ``sample_size`` rows with the largest keys are kept. By default that is the number of documents whose
    weight reaches the cut between held-out good and labelled bad documents, so that clean documents stay however
    many there are. Null and empty texts have weight 0
    and take part like any other; rows equal in id and text have equal keys and stay or go together. An empty
    table gives an empty result. Other columns of any name pass through inside ``row``.
    """
    ratio = fit_ratio(docs, labels)
    noise = (F.xxhash64("doc_id", "text", F.lit(17)) / 2.0**64 + 0.5) * (1 - 2.0**-40) + 2.0**-41
    scored = docs.select(
        F.struct("*").alias("row"), log_weight(F.col("text"), ratio).alias("log_weight"), noise.alias("noise")
    ).withColumn("sample_key", F.col("log_weight") - TEMPERATURE * F.log(-F.log("noise")))
    scored = stored(scored.drop("noise"), new_work_dir(docs.sparkSession, "importance") + "/scored")
    if sample_size is None:
        judged = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
        judged = judged.where((F.col("quality") == 0) | (F.col("quality") == 1) & _held_out())
        weights = scored.select(F.col("row.doc_id").alias("doc_id"), "log_weight").join(judged, "doc_id")
        floor = weight_floor(weights.select("log_weight", (F.col("quality") == 1).alias("good")))
        sample_size = scored.where(F.col("log_weight") >= floor).count()
    least = kth_largest(scored, "sample_key", sample_size)
    return scored.withColumn("kept", F.col("sample_key") >= least)
