"""The training corpus pipeline: from raw documents to packed sequences.

``STAGES`` lists (name, function) in order. Each function takes ``(spark, docs, data_dir)`` and returns the documents
that go on, with the columns of ``docs``; the last returns packed pieces. Between stages the result
is written as Parquet and read again, so a lost executor never costs more than one stage.

Every stage accepts null and empty texts, null sources, repeated rows and further columns of any name, and gives an empty result
for an empty table. Texts without words are near duplicates of each other only, equal rows stay or go together except where one
of a group is kept, and the mix takes no document without words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.components import stored
from spokeline.llm.importance import resample
from spokeline.llm.jobs import tokenizer_file
from spokeline.llm.mixing import mix_sources
from spokeline.llm.near_dedup import near_duplicates
from spokeline.llm.packing import pack_documents
from spokeline.llm.secret_scan import find_secrets, mask_spans
from spokeline.operators.joins import broadcast_if_small
from spokeline.session import new_work_dir
from spokeline.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that resemble the labelled good text."""
    return resample(docs, read_table(spark, data_dir, "labels")).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each class of near duplicates."""
    classes = near_duplicates(docs)
    key = F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text_md5")
    groups = classes.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("copies"), F.bool_or("kept").alias("kept"))
    # Most rows stay as they are. The keys of the others are few, so the texts need not be moved to meet them.
    others = stored(groups.where("copies > 1 or not kept"), new_work_dir(spark, "near_duplicates") + "/others")
    text_md5 = F.md5(F.coalesce("text", F.lit("")))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").isNull(), "doc_id", text_md5).alias("key"))
    once = rows.join(broadcast_if_small(others.select("key")), "key", "left_anti")
    repeated = others.where("copies > 1 and kept").select("key")
    if repeated.isEmpty():
        return once.select("row.*")
    again = rows.join(broadcast_if_small(repeated), "key", "left_semi").dropDuplicates(["key"])
    return once.unionByName(again).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    found = find_secrets(docs)
    text = mask_spans(F.col("row.text"), F.col("spans"))
    masked = found.select("row", text.alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast(docs.schema["n_chars"].dataType)}
    return masked.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the numbers that the mix of sources asks for: left out, once, or repeated."""
    mixed = mix_sources(docs, whole=True).withColumn("times", F.try_divide("taken", "size").cast("int"))
    return mixed.where("times > 0").select("row", F.explode(F.expr("sequence(1, times)"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents with their sequence and offset."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_classifier", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``; returns the packed pieces."""
    path = new_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
