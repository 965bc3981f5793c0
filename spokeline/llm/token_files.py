"""Token files: raw id payloads with a minimal perfect hash index.

A token file is one shard of the corpus. It starts with the ids of its documents in ascending order of their keys,
unsigned little-endian numbers of two or four bytes, each document closed by id 0. A footer follows: the index, its
size in eight bytes, and one more 0 id. The index is a minimal perfect hash of the keys (levels of bit arrays in
which each key owns a bit that no other key of its level hits); a key's slot holds a fingerprint that tells foreign
keys apart, and the place of its document. A look-up reads one slot and the ids it points to.

Spark's text writer puts the bytes on disk, with id 0 as line separator, so that files commit like any other output
and live wherever Spark can write.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.llm.components import stored
from spokeline.llm.text_words import mix, row_slices
from spokeline.llm.word_tokens import word_encoder
from spokeline.operators.joins import broadcast_if_small
from spokeline.session import new_work_dir

#: Text of a shard, in bytes, on average.
SHARD_BYTES = 16 << 20
#: The key that stands for null.
NULL_KEY = -(2**63)
#: Bits of a level for each key that is left.
LOAD = 2

_HEAD = struct.Struct("<4sqqqi")
_SEED = np.uint64(0x9E3779B97F4A7C15)


def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.array([level + 1], np.uint64) * _SEED) % np.uint64(size)).astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ _SEED) >> np.uint64(32)).astype(np.uint32)


class KeyIndex(NamedTuple):
    """A minimal perfect hash of distinct 64-bit keys with a fingerprint per slot."""

    levels: list[np.ndarray]
    fingerprints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> tuple[KeyIndex, np.ndarray]:
        """The index of ``keys`` (distinct uint64) and each key's slot."""
        levels, slots, left, used = [], np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        while len(left):
            size = LOAD * len(left) + 1
            bit = _bits(keys[left], len(levels), size)
            alone = np.bincount(bit, minlength=size) == 1
            own = alone[bit]
            slots[left[own]] = used + np.cumsum(alone)[bit[own]] - 1
            used += int(alone.sum())
            levels.append(alone)
            left = left[~own]
        fingerprints = np.zeros(len(keys), np.uint32)
        fingerprints[slots] = _fingerprints(keys)
        return cls(levels, fingerprints), slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, or -1 for a key that isn't in the index (but for one foreign key in 2**32)."""
        out, left, used = np.full(len(keys), -1), np.arange(len(keys)), 0
        for number, level in enumerate(self.levels):
            bit = _bits(keys[left], number, len(level))
            own = level[bit]
            out[left[own]] = used + np.cumsum(level)[bit[own]] - 1
            used += int(level.sum())
            left = left[~own]
        found = out >= 0
        found[found] = self.fingerprints[out[found]] == _fingerprints(keys[found])
        return np.where(found, out, -1)


def _footer(shard: int, width: int, keys: np.ndarray, sizes: np.ndarray) -> bytes:
    """The index of documents with these keys (ascending) and sizes in ids."""
    distinct, first, rows = np.unique(keys, return_index=True, return_counts=True)
    index, slots = KeyIndex.build(distinct.view(np.uint64))
    start = np.cumsum(sizes) - sizes
    places = np.zeros((len(distinct), 2), "<i8")  # by slot: the key's first document and how many it has
    places[slots] = np.stack([first, rows], axis=1)
    parts = [_HEAD.pack(b"TOKS", shard, len(keys), len(distinct), len(index.levels))]
    parts += [struct.pack("<q", len(level)) + np.packbits(level).tobytes() for level in index.levels]
    parts += [index.fingerprints.astype("<u4").tobytes(), places.tobytes()]
    parts += [np.stack([keys, start, sizes]).astype("<i8").tobytes()]
    body = b"".join(parts)
    return body + struct.pack("<qi", len(body), width)


class TokenShard:
    """Keyed access to the bytes of one token file."""

    def __init__(self, content: bytes, width: int) -> None:
        """``width``: bytes of an id, as the file was written."""
        end = len(content) - width
        size, stored_width = struct.unpack("<qi", content[end - 12 : end])
        if stored_width != width:
            raise ValueError(f"the file has ids of {stored_width} bytes")
        at = end - 12 - size
        self.payload, self.width = memoryview(content)[:at], width
        mark, self.number, documents, distinct, levels = _HEAD.unpack_from(content, at)
        if mark != b"TOKS":
            raise ValueError("not a token file")
        at += _HEAD.size
        bits = []
        for _ in range(levels):
            (n,) = struct.unpack_from("<q", content, at)
            packed = np.frombuffer(content, np.uint8, -(-n // 8), at + 8)
            bits.append(np.unpackbits(packed, count=n).astype(bool))
            at += 8 + len(packed)
        self.index = KeyIndex(bits, np.frombuffer(content, "<u4", distinct, at))
        at += 4 * distinct
        self.places = np.frombuffer(content, "<i8", 2 * distinct, at).reshape(-1, 2)
        at += 16 * distinct
        self.keys, self.starts, self.sizes = np.frombuffer(content, "<i8", 3 * documents, at).reshape(3, -1)

    def documents(self, keys: np.ndarray) -> list[range]:
        """Numbers of the documents under each key: usually one, none for a foreign key."""
        slots = self.index.find(keys.astype(np.int64).view(np.uint64))
        places = self.places[slots].tolist() if len(self.places) else [(0, 0)] * len(keys)
        return [range(a, a + n) if s >= 0 else range(0) for s, (a, n) in zip(slots.tolist(), places)]

    def ids(self, document: int) -> np.ndarray:
        """The ids of a document, its closing 0 included."""
        return np.frombuffer(
            self.payload, f"<u{self.width}", self.sizes[document], self.starts[document] * self.width
        )


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, width: int) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer, width)
    keys, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in batches:
        for low, high in row_slices(batch.column(1)):
            coded = encoder.encode(batch.column(1).slice(low, high - low))
            keys.append(batch.column(0).slice(low, high - low).to_numpy())
            sizes.append(np.array([len(c) // width + 1 for c in coded], np.int64))
            yield pa.record_batch([pa.array(coded, pa.binary())], names=["line"])
    if len(keys) > 1:
        footer = _footer(TaskContext.get().partitionId(), width, np.concatenate(keys), np.concatenate(sizes))
        yield pa.record_batch([pa.array([footer], pa.binary())], names=["line"])


def write_token_files(docs: DataFrame, tokenizer: str, path: str, width: int = 2, shard_bytes: int = SHARD_BYTES) -> None:
    """Encode every text and write token files to ``path``, in ascending order of doc_id.

    ``width`` is 2 for vocabularies of up to 65,536 ids, else 4. Null ids come first, under the key ``NULL_KEY``; null
    texts are empty. Documents that repeat an id lie side by side under one key.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // shard_bytes))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_KEY)).alias("key")
    # Texts travel to their shard before they are encoded: they are shorter than their ids.
    ordered = docs.select(key, "text").repartitionByRange(shards, "key").sortWithinPartitions("key")
    lines = ordered.mapInArrow(lambda batches: _encode(batches, tokenizer, width), "line binary")
    lines.select(F.col("line").cast("string")).write.option("lineSep", "\0" * width).option(
        "maxRecordsPerFile", 0
    ).text(path)


def read_token_files(spark: SparkSession, path: str, width: int = 2) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the token files below ``path``.

    ``start`` counts the ids of all documents before it; the checksum is that of the ids as unsigned little-endian
    32-bit numbers. Every document is fetched through the index.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard = TokenShard(content.as_py(), width)
                keys = np.unique(shard.keys)
                found = [d for places in shard.documents(keys) for d in places]
                sums = [zlib.crc32(shard.ids(d).astype("<u4").tobytes()) for d in found]
                columns = [shard.keys[found], shard.starts[found], shard.sizes[found], sums]
                columns = [pa.array(np.asarray(c, np.int64)) for c in columns]
                columns.append(pa.array(np.full(len(found), shard.number)))
                yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "shard"])

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    rows = stored(
        files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, shard long"),
        new_work_dir(spark, "token_files") + "/documents",
    )
    # Running totals over blocks of shards, then inside each block.
    block = F.floor(F.col("shard") / 1024)
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n")).withColumn("block", block)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = totals.groupBy("block").agg(F.sum("n").alias("n"))
    blocks = blocks.select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("block_first"))
    inside = Window.partitionBy("block").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.withColumn("first", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(blocks, "block")
    firsts = firsts.select("shard", (F.col("first") + F.col("block_first")).alias("first"))
    return rows.join(broadcast_if_small(firsts), "shard").select(
        F.when(F.col("doc_id") != NULL_KEY, F.col("doc_id")).alias("doc_id"),
        (F.col("first") + F.col("start")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
