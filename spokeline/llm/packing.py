"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared lengths). Pieces go in
decreasing order into the open sequence that fits best under every capacity: the one with the largest weighted
dot product of piece and residual capacities, or the one that leaves the smallest weighted residual norm.

What a piece needs depends on its length alone, so the best fit is worked out on the number of pieces of each
length (at most one entry per token of a sequence, however large the corpus) and gives layouts: so many
sequences that hold pieces of these lengths. Every piece then finds its sequence from its rank among the pieces of
its length. The corpus is packed as a whole, not partition by partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.llm.components import stored
from spokeline.llm.text_words import row_slices
from spokeline.llm.word_tokens import word_encoder
from spokeline.operators.joins import broadcast_if_small
from spokeline.session import new_work_dir

TOKENS = 2048
END_ID = 0


def best_fit(
    counts: np.ndarray, tokens: int, documents: int, attention: int, rule: str = "norm"
) -> list[tuple[int, int, int, int, int]]:
    """Layout slots (length, pieces, first sequence, sequences, offset) for ``counts[length]`` pieces.

    A slot puts one piece at ``offset`` into each of ``sequences`` sequences from ``first sequence`` on. Raises
    ValueError when a single piece breaks a capacity.
    """
    full = np.array([tokens, documents, attention], float)
    lengths = np.flatnonzero(counts)[::-1]
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / full
    if (needs > 1).any():
        raise ValueError("a piece is larger than an empty sequence")
    # A capacity weighs as much as the corpus uses of it.
    weights = (needs * counts[lengths][:, None]).sum(axis=0)
    weights /= max(weights.sum(), 1e-300)
    slots: list[tuple[int, int, int, int, int]] = []
    # Groups of sequences with equal contents: residual capacities, first sequence, number, tokens used.
    rest, groups = np.zeros((0, 3)), np.zeros((0, 3), np.int64)
    made = 0
    for length, need in zip(lengths.tolist(), needs):
        left = int(counts[length])
        while left:
            fits = np.flatnonzero((rest >= need - 1e-12).all(axis=1))
            if not len(fits):
                # As many new sequences as this length fills by itself.
                each = max(1, int(np.floor((1 / need).min() + 1e-9)))
                fresh = -(-left // each)
                rest = np.r_[rest, np.ones((1, 3))]
                groups = np.r_[groups, [[made, fresh, 0]]]
                made += fresh
                continue
            after = rest[fits] - need
            score = (weights * rest[fits] * need).sum(axis=1) if rule == "dot" else -(weights * after**2).sum(axis=1)
            for at in fits[np.argsort(-score, kind="stable")].tolist():
                first, number, used = groups[at].tolist()
                taken = min(left, number)
                slots.append((length, taken, first, taken, used))
                if taken < number:
                    rest = np.r_[rest, rest[at : at + 1]]
                    groups = np.r_[groups, [[first + taken, number - taken, used]]]
                rest[at] -= need
                groups[at] = first, taken, used + length
                left -= taken
                if not left or (rest[at] >= need - 1e-12).all():
                    break  # the fuller sequences fit best now
        open_still = rest[:, 0] >= (1 - 1e-9) / tokens
        rest, groups = rest[open_still], groups[open_still]
    return slots


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, tokens: int) -> Iterator[pa.RecordBatch]:
    """Pieces of each document with their rank among the task's pieces of the same length."""
    encoder, task = word_encoder(tokenizer), TaskContext.get().partitionId()
    seen = np.zeros(tokens + 1, np.int64)
    end = END_ID.to_bytes(4, "little")
    for batch in batches:
        for low, high in row_slices(batch.column(1)):
            ids = batch.column(0).slice(low, high - low)
            rows, numbers, starts, sizes, sums, ranks = [], [], [], [], [], []
            for row, coded in enumerate(encoder.encode(batch.column(1).slice(low, high - low))):
                coded += end
                for number, at in enumerate(range(0, len(coded), 4 * tokens)):
                    piece = coded[at : at + 4 * tokens]
                    size = len(piece) // 4
                    rows.append(row)
                    numbers.append(number)
                    starts.append(at // 4)
                    sizes.append(size)
                    sums.append(zlib.crc32(piece))
                    ranks.append(seen[size])
                    seen[size] += 1
            columns = [ids.take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (starts, sizes, sums, ranks)]
            columns.append(pa.array(np.full(len(rows), task), pa.int64()))
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "task_rank", "task"]
            )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    tokens: int = TOKENS,
    documents: int | None = None,
    attention: int | None = None,
    rule: str = "norm",
) -> DataFrame:
    """Each piece of each document with its sequence and its offset there.

    ``docs`` has doc_id and text; ``tokenizer`` is the path of a tokenizers JSON file that every executor can
    read. A document is its ids and one end id; only those longer than ``tokens`` are cut. ``documents``
    and ``attention`` bound the pieces and the sum of squared lengths of a sequence, and bind nothing by
    default. A null or empty text is a piece of one token. Repeated rows and null ids are packed like any
    other; an empty table gives an empty result; other columns are ignored.
    """
    path = new_work_dir(docs.sparkSession, "packing")
    pieces = stored(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _cut(batches, tokenizer, tokens),
            "doc_id long, piece int, start long, length long, ids_crc32 long, task_rank long, task long",
        ),
        f"{path}/pieces",
    )
    by_task = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), f"{path}/counts")
    counts = np.zeros(tokens + 1, np.int64)
    for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row for each length
        counts[r.length] = r.n
    slots = best_fit(counts, tokens, documents or tokens, attention or tokens**2, rule)
    table = np.array(sorted(slots, key=lambda s: s[0]), np.int64).reshape(-1, 5)
    before = np.cumsum(table[:, 1]) - table[:, 1]  # pieces of shorter lengths and earlier slots
    shorter = np.r_[0, np.cumsum(counts)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = shorter[length] + rank
            slot = np.searchsorted(before, at, side="right") - 1
            sequence = table[slot, 2] + at - before[slot]
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.record_batch(
                [*kept, pa.array(sequence), pa.array(table[slot, 4])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    ranked = pieces.join(broadcast_if_small(firsts), ["length", "task"]).withColumn(
        "rank", F.col("first") + F.col("task_rank")
    )
    return ranked.drop("first", "task_rank", "task").mapInArrow(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
