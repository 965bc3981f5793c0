"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding, label). Tokenizer files are read from the folder
that the environment variable ``TOKENIZER_DIR`` names, on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.exact_dedup import exact_duplicates
from spokeline.llm.importance import resample
from spokeline.llm.mixing import mix_sources
from spokeline.llm.near_dedup import near_duplicates
from spokeline.llm.packing import pack_documents
from spokeline.llm.quality_rules import judge_quality
from spokeline.llm.secret_scan import KINDS, count_kind, find_secrets, spans_text
from spokeline.llm.token_counts import count_tokens
from spokeline.llm.token_files import read_token_files, write_token_files
from spokeline.llm.vector_dedup import link_vectors
from spokeline.llm.web_archive import read_archives, write_archives
from spokeline.session import new_work_dir
from spokeline.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their place in training sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the base rules, and the verdict of all rules together."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = judge_quality(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *[f"counts.{c}" for c in counts], "base_failed", "kept", "good_probability")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance weight against the labelled good text, and whether the sample keeps it."""
    sampled = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return sampled.select("row.doc_id", "log_weight", "sample_key", "kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: how many of each known pattern, and where all of them lie."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s.kind < len(KINDS) - 1)
    counts = [count_kind(F.col("spans"), k).alias(f"n_{kind}") for k, kind in enumerate(KINDS[:-1])]
    return found.select(
        "row.doc_id", *counts, F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in words, its source's target, and how many of its words the mix takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates, and the one document that each class keeps."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "kept")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the one kept of its text, and how many documents share the text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read every document back through the index."""
    path = new_work_dir(spark, "token_files") + "/files"
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_files(spark, path)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is over 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read every record back."""
    path = new_work_dir(spark, "web_archive") + "/files"
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near duplicates and the group that they form."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
